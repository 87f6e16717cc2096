"""Column expressions shared by the domain analyses (built-in Spark functions only)."""
