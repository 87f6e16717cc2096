"""Reusable DataFrame shapes: size-checked lookups, top-k, shares, sequences and state over time."""
