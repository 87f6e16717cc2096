"""Restaurant loyalty jobs: each reads the raw tables from a data folder and returns a result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds ``dish_sales.parquet``,
``menu.parquet`` and ``members.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.loyalty import analyses as a
from bizlytics.operators.lookup import small_lookup
from bizlytics.sources.loads import LoadStep, flag_unknown, run_load
from bizlytics.sources.tables import dataset_key, read_table, work_dir


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "dish_sales"),
        read_table(spark, data_dir, "menu"),
        read_table(spark, data_dir, "members"),
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.customer_spend(sales, menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.visit_days(read_table(spark, data_dir, "dish_sales"))


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.first_items(sales, menu)


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.top_item(sales, menu)


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.favourite_items(sales, menu)


def first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.first_after_join(*_tables(spark, data_dir))


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.last_purchase(*_tables(spark, data_dir), side="after")


def last_purchase_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.last_purchase(*_tables(spark, data_dir), side="before")


def pre_join_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.pre_join_spend(*_tables(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.points(sales, menu)


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.promo_points(*_tables(spark, data_dir))


def member_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.member_ledger(*_tables(spark, data_dir))


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.member_ranking(*_tables(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_summary(*_tables(spark, data_dir))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.heavy_customers(read_table(spark, data_dir, "dish_sales"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.customer_segments(sales, menu)


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load menu, sales and members into domain tables under ``out_dir`` and report flagged rows.

    Flags: a sale with a NULL date or product, or a product absent from the menu; a member
    with a NULL join date; a menu row with a NULL price.
    """
    out_dir = out_dir or work_dir(spark, "loyalty", dataset_key(data_dir))
    sales, menu, members = _tables(spark, data_dir)
    checked_sales = flag_unknown(sales, "product_id", small_lookup(menu.select("product_id")), "product_id")
    sale_fault = F.col("order_date").isNull() | F.col("product_id").isNull() | F.col("_unknown_product_id")
    return run_load(
        spark,
        [
            LoadStep("menu", menu, f"{out_dir}/menu", F.col("price").isNull()),
            LoadStep("dish_sales", sales, f"{out_dir}/sales", sale_fault, checked_sales),
            LoadStep("members", members, f"{out_dir}/members", F.col("join_date").isNull()),
        ],
    )


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.dish_pairs(sales, menu)


def join_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.join_uplift(*_tables(spark, data_dir))


def dish_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, menu, _ = _tables(spark, data_dir)
    return a.dish_suggestions(sales, menu)
