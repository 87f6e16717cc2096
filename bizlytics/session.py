"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and coalesces shuffle partitions from runtime sizes and
splits skewed join partitions; timestamps are read without a zone and reported in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bizlytics", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
