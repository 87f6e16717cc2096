"""Reading raw tables with declared schemas and writing domain tables."""
