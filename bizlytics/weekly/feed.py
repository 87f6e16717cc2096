"""What a re-sent weekly feed changed, and a stored table brought up to date by these changes.

Rows of the feed have no key and repeats carry meaning, so deliveries are compared as multisets:
equal rows collapse to a count on each side, and only rows with unequal counts are changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.operators.units import expand_units
from bizlytics.sources.merge import read_current, write_version
from bizlytics.sources.tables import reuse


def changes(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs: the feed's columns, copies_before and copies_now.

    Values are compared exactly, NULL equal to NULL.  One aggregation over both deliveries, no join.
    """
    columns = newer.columns
    sides = earlier.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_now")).union(newer.select(*columns, F.lit(0), F.lit(1)))
    copies = sides.groupBy(*columns).agg(F.sum("_before").alias("copies_before"), F.sum("_now").alias("copies_now"))
    return copies.where("copies_before != copies_now")


def apply_changes(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` with every change made: rows gone, come, and repeated as often as in the newer delivery."""
    columns = stored.columns
    more = changed.select(*columns, (F.col("copies_now") - F.col("copies_before")).alias("_copies"))
    copies = stored.withColumn("_copies", F.lit(1).cast("bigint")).union(more).groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return expand_units(copies, "_copies")


def update_feed(spark: SparkSession, table_dir: str, newer: DataFrame) -> DataFrame:
    """Bring the table stored in ``table_dir`` to the ``newer`` delivery and return the changes made.

    The table gets a new version only if something changed, so a second run with the same delivery does nothing.
    """
    stored = read_current(spark, table_dir)
    stored = newer.limit(0) if stored is None else stored
    changed = reuse(changes(stored, newer))
    if not changed.isEmpty():
        write_version(apply_changes(stored, changed), table_dir)
    return changed
