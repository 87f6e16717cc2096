"""Joins to small lookup tables, broadcast only behind a size check.

Menus, pizza lookups and plan lists are small and do not grow with the business, but the
code never assumes it: the lookup's row count is checked (reading at most ``max_rows + 1``
rows) before it is broadcast, and a lookup beyond the bound takes the ordinary shuffle join
that adaptive execution plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every executor.
DEFAULT_MAX_ROWS = 100_000


# And the most text or numbers, as JSON characters, that it may hold.
DEFAULT_MAX_CHARS = 32_000_000


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_chars: int = DEFAULT_MAX_CHARS) -> bool:
    """True when ``df`` is within both bounds now (reads no more than ``max_rows + 1`` rows).

    Checked on every call: a lookup that has grown since is no longer broadcast.
    """
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(F.to_json(F.struct("*")))).alias("c")).first()
    return found["n"] <= max_rows and (found["c"] or 0) <= max_chars


def small_lookup(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is within bound, else unchanged."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
