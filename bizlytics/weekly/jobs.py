"""Weekly retail sales jobs: each reads ``weekly_sales`` from a data folder and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlytics.sources.tables import dataset_key, read_table, store_table, work_dir
from bizlytics.weekly import analyses as a


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.clean(read_table(spark, data_dir, "weekly_sales"))


def clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean weekly sales table partitioned by calendar_year, replacing any earlier one."""
    target = f"{out_dir or work_dir(spark, 'weekly', dataset_key(data_dir))}/clean_weekly_sales"
    return store_table(_rows(spark, data_dir), target, partition_by=["calendar_year"]).select(*a.CLEAN_COLUMNS)


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.weekdays(_rows(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.missing_weeks(_rows(spark, data_dir))


def yearly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.yearly_transactions(_rows(spark, data_dir))


def region_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.region_month_sales(_rows(spark, data_dir))


def platform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.platform_transactions(_rows(spark, data_dir))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.platform_share(_rows(spark, data_dir))


def demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.demographic_share(_rows(spark, data_dir))


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.segment_contribution(_rows(spark, data_dir))


def transaction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.transaction_size(_rows(spark, data_dir))


def period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.period_split(_rows(spark, data_dir))


def impact_4w(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.impact(_rows(spark, data_dir), weeks=4)


def impact_12w(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.impact(_rows(spark, data_dir), weeks=12)


def yearly_impact_4w(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.yearly_impact(_rows(spark, data_dir), weeks=4)


def yearly_impact_12w(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.yearly_impact(_rows(spark, data_dir), weeks=12)


def impact_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.impact_balanced(_rows(spark, data_dir))


def yearly_impact_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.yearly_impact_balanced(_rows(spark, data_dir))


def impact_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.impact_by_dimension(_rows(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.sales_forecast(spark, _rows(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.sales_cube(_rows(spark, data_dir))


def region_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.region_weekly_growth(_rows(spark, data_dir))
