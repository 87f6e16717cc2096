"""Pre-aggregate repeated rows and expand them again.

Fact tables here carry meaning in repeated rows (two equal sale rows are two units).  Jobs
that must return one row per unit first collapse equal keys into a count, do their joins and
windows on the much smaller counted table, and only then expand each count back into rows.
The expansion works in chunks so a single heavily repeated key never builds one huge array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows produced from one generated array at most.
CHUNK = 4096


def count_units(df: DataFrame, keys: list[str], name: str = "units") -> DataFrame:
    """One row per distinct ``keys`` value with the number of input rows holding it."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def expand_units(df: DataFrame, count_col: str = "units", chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish) and drop the count."""
    n = F.col(count_col).cast("bigint")
    full_chunks = F.floor(n / chunk).cast("bigint")
    sizes = F.transform(
        F.sequence(F.lit(0).cast("bigint"), full_chunks),
        lambda i: F.when(i < full_chunks, F.lit(chunk)).otherwise(F.pmod(n, F.lit(chunk))).cast("int"),
    )
    cols = [c for c in df.columns if c != count_col]
    with_sizes = df.where(n > 0).select(*cols, F.explode(sizes).alias("_chunk"))
    return with_sizes.where(F.col("_chunk") > 0).select(
        *cols, F.explode(F.array_repeat(F.lit(True), F.col("_chunk"))).alias("_unit")
    ).drop("_unit")
