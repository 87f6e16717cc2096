"""Weekly retail sales analyses.

The raw feed (``weekly_sales``) sends day-first text dates and compact segment codes.
``clean`` turns them into calendar and customer attributes with one projection (no
shuffle), and every analysis starts from that projection, so Spark fuses the parsing into
the scan stage of each query.  Repeated rows are re-sent slices that must be added up,
so nothing is de-duplicated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bizlytics.functions.dates import day_first_date, padded_weekday
from bizlytics.functions.numbers import rounded_ratio, truncated_ratio
from bizlytics.operators.ranking import with_total

BASELINE = dt.date(2020, 6, 15)

CLEAN_COLUMNS = [
    "week_date", "week_num", "month_num", "calendar_year", "region", "platform", "segment", "age_band",
    "demographic", "customer_type", "transactions", "sales", "avg_transactions",
]

# Age band by the last character of a segment code, demographic by the first.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _lookup(code: Column, mapping: dict[str, str]) -> Column:
    expr = F.lit("Unknown")
    for key, label in sorted(mapping.items(), reverse=True):
        expr = F.when(code == F.lit(key), F.lit(label)).otherwise(expr)
    return expr


def clean(weekly_sales: DataFrame, exact: bool = False) -> DataFrame:
    """The feed with a parsed week date, ISO week, month, year, age band, demographic and average size.

    Segment 'null' becomes 'Unknown' (a real NULL stays NULL); avg_transactions is sales
    divided by transactions truncated toward zero, shown with 2 places (``exact=True``
    rounds the true ratio to 2 places instead).
    """
    average = rounded_ratio("sales", "transactions", 2) if exact else truncated_ratio("sales", "transactions")
    parsed = weekly_sales.withColumn("_week_date", day_first_date("week_date"))
    week_date = F.col("_week_date")
    seg = F.col("segment")
    return parsed.select(
        week_date.alias("week_date"),
        F.weekofyear(week_date).cast("int").alias("week_num"),
        F.month(week_date).cast("int").alias("month_num"),
        F.year(week_date).cast("int").alias("calendar_year"),
        "region",
        "platform",
        F.when(seg == "null", F.lit("Unknown")).otherwise(seg).alias("segment"),
        _lookup(F.substring(seg, -1, 1), AGE_BANDS).alias("age_band"),
        _lookup(F.substring(seg, 1, 1), DEMOGRAPHICS).alias("demographic"),
        "customer_type",
        "transactions",
        "sales",
        average.cast("decimal(20,2)").alias("avg_transactions"),
    )


def weekdays(rows: DataFrame) -> DataFrame:
    """Distinct weekday names of the week dates, lower case padded to 9 -> day_name."""
    return rows.select(padded_weekday("week_date").alias("day_name")).distinct()


def missing_weeks(rows: DataFrame, last_week: int = 52) -> DataFrame:
    """Week numbers 1..``last_week`` found in no year; empty when any week number is NULL.

    The distinct week numbers (at most 54 values) are gathered in one aggregate and the
    candidates are generated from it, so no join is needed -> week_number.
    """
    seen = rows.agg(
        F.collect_set("week_num").alias("_seen"),
        F.max(F.col("week_num").isNull().cast("int")).alias("_has_null"),
    )
    candidates = seen.select("_seen", "_has_null", F.explode(F.sequence(F.lit(1), F.lit(last_week))).alias("week_number"))
    return candidates.where(
        (F.coalesce(F.col("_has_null"), F.lit(0)) == 0) & ~F.array_contains("_seen", F.col("week_number"))
    ).select(F.col("week_number").cast("int"))


def yearly_transactions(rows: DataFrame) -> DataFrame:
    """Transactions per calendar year -> calendar_year, total_transactions."""
    return rows.groupBy("calendar_year").agg(F.sum("transactions").cast("bigint").alias("total_transactions"))


def region_month_sales(rows: DataFrame) -> DataFrame:
    """Sales per region and month number, years merged -> region, month_num, total_sales."""
    return rows.groupBy("region", "month_num").agg(F.sum("sales").cast("bigint").alias("total_sales"))


def platform_transactions(rows: DataFrame) -> DataFrame:
    """Transactions per platform -> platform, total_transaction_count."""
    return rows.groupBy("platform").agg(F.sum("transactions").cast("bigint").alias("total_transaction_count"))


def platform_share(rows: DataFrame, platform: str = "Retail") -> DataFrame:
    """Monthly percent of sales on ``platform`` (2 places) and the rest of the sales.

    -> calendar_year, month_num, retail_sales, total_sales, retail_sales_percent, shopify_sales_percent.
    """
    sums = rows.groupBy("calendar_year", "month_num").agg(
        F.sum(F.when(F.col("platform") == platform, F.col("sales"))).cast("bigint").alias("retail_sales"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    )
    pct = rounded_ratio("retail_sales", "total_sales", 2, scale=100).cast("decimal(10,2)")
    return sums.select(
        "calendar_year", "month_num", "retail_sales", "total_sales",
        pct.alias("retail_sales_percent"),
        (F.lit(100) - pct).cast("decimal(10,2)").alias("shopify_sales_percent"),
    )


def demographic_share(rows: DataFrame) -> DataFrame:
    """Yearly percent of sales from families (2 places) with unknown demographics left out; couples the rest.

    -> calendar_year, families_sales_percent, couples_sales_percent.
    """
    known = rows.where(F.col("demographic") != "Unknown")
    sums = known.groupBy("calendar_year").agg(
        F.sum(F.when(F.col("demographic") == "Families", F.col("sales"))).alias("_f"),
        F.sum("sales").alias("_t"),
    )
    pct = rounded_ratio("_f", "_t", 2, scale=100).cast("decimal(10,2)")
    return sums.select(
        "calendar_year",
        pct.alias("families_sales_percent"),
        (F.lit(100) - pct).cast("decimal(10,2)").alias("couples_sales_percent"),
    )


def segment_contribution(rows: DataFrame, platform: str = "Retail") -> DataFrame:
    """Each (age band, demographic) share of ``platform`` sales, 2 places -> age_band, demographic, sales_percent."""
    sums = rows.where(F.col("platform") == platform).groupBy("age_band", "demographic").agg(F.sum("sales").alias("_s"))
    with_all = with_total(sums, "_s", "_t")
    return with_all.select(
        "age_band", "demographic", rounded_ratio("_s", "_t", 2, scale=100).cast("decimal(10,2)").alias("sales_percent")
    ).orderBy(F.desc_nulls_last("sales_percent"), "age_band", "demographic")


def transaction_size(rows: DataFrame, exact: bool = False) -> DataFrame:
    """Summed sales over summed transactions per year and platform, truncated -> calendar_year, platform, avg_transaction_size.

    ``exact=True`` rounds the ratio to 2 places instead of truncating it.
    """
    sums = rows.groupBy("calendar_year", "platform").agg(F.sum("sales").alias("_s"), F.sum("transactions").alias("_t"))
    size = rounded_ratio("_s", "_t", 2) if exact else truncated_ratio("_s", "_t")
    return sums.select("calendar_year", "platform", size.cast("decimal(20,2)").alias("avg_transaction_size"))


def period_split(rows: DataFrame, baseline=BASELINE) -> DataFrame:
    """Clean rows labelled 'before' or 'after' the baseline date (NULL for a NULL date)."""
    b = F.lit(_date(baseline))
    period = F.when(F.col("week_date") < b, "before").when(F.col("week_date") >= b, "after")
    return rows.select(*CLEAN_COLUMNS, period.alias("period"))


def _change(before: Column, after: Column) -> Column:
    return F.when(before != 0, (after - before).cast("double") / before * 100)


def impact(rows: DataFrame, baseline=BASELINE, weeks: int = 4, balanced: bool = False) -> DataFrame:
    """Sales in the ``weeks`` weeks up to and from the baseline week within its year, as the source counts them.

    Both closed ranges include the baseline week -> before_sales, after_sales, percent_change.
    ``balanced=True`` uses ``weeks`` weeks per side with the baseline week in 'after' and adds
    sales_change.
    """
    b = _date(baseline)
    if balanced:
        out = impact_balanced(rows.where(F.col("calendar_year") == b.year), baseline, (weeks,))
        return out.select("before_sales", "after_sales", "sales_change", "percent_change")
    span = dt.timedelta(weeks=weeks)
    in_year = rows.where(F.col("calendar_year") == b.year)
    sums = in_year.agg(
        F.sum(F.when(F.col("week_date").between(F.lit(b - span), F.lit(b)), F.col("sales"))).cast("bigint").alias("before_sales"),
        F.sum(F.when(F.col("week_date").between(F.lit(b), F.lit(b + span)), F.col("sales"))).cast("bigint").alias("after_sales"),
    )
    return sums.select("before_sales", "after_sales", _change(F.col("before_sales"), F.col("after_sales")).alias("percent_change"))


def impact_balanced(rows: DataFrame, baseline=BASELINE, weeks: Sequence[int] = (4, 12)) -> DataFrame:
    """Sales over N weeks before the baseline and N weeks from it (baseline week in 'after'), per N.

    -> weeks, before_sales, after_sales, sales_change, percent_change.
    """
    b = _date(baseline)
    aggs = []
    for n in weeks:
        span = dt.timedelta(weeks=n)
        before = F.col("week_date").between(F.lit(b - span), F.lit(b - dt.timedelta(days=1)))
        after = F.col("week_date").between(F.lit(b), F.lit(b + span - dt.timedelta(days=1)))
        aggs += [
            F.sum(F.when(before, F.col("sales"))).cast("bigint").alias(f"b{n}"),
            F.sum(F.when(after, F.col("sales"))).cast("bigint").alias(f"a{n}"),
        ]
    sums = rows.agg(*aggs)
    per_n = F.explode(
        F.array(*[F.struct(F.lit(n).alias("weeks"), F.col(f"b{n}").alias("before_sales"), F.col(f"a{n}").alias("after_sales")) for n in weeks])
    )
    out = sums.select(per_n.alias("_r")).select("_r.*")
    return out.select(
        F.col("weeks").cast("int"),
        "before_sales",
        "after_sales",
        (F.col("after_sales") - F.col("before_sales")).alias("sales_change"),
        _change(F.col("before_sales"), F.col("after_sales")).alias("percent_change"),
    )


def yearly_impact(rows: DataFrame, baseline=BASELINE, weeks: int = 4, balanced: bool = False) -> DataFrame:
    """Per year, sales in week numbers w-(weeks-1)..w-1 against w..w+weeks (w = the baseline's ISO week).

    As the source counts them, the sides cover weeks-1 and weeks+1 weeks.
    -> calendar_year, before_sales, after_sales, percent_change.  ``balanced=True`` compares
    w-weeks..w-1 with w..w+weeks-1 and adds sales_change.
    """
    if balanced:
        out = yearly_impact_balanced(rows, baseline, (weeks,))
        return out.select("calendar_year", "before_sales", "after_sales", "sales_change", "percent_change")
    w = _date(baseline).isocalendar()[1]
    wk = F.col("week_num")
    sums = rows.groupBy("calendar_year").agg(
        F.sum(F.when(wk.between(w - (weeks - 1), w - 1), F.col("sales"))).cast("bigint").alias("before_sales"),
        F.sum(F.when(wk.between(w, w + weeks), F.col("sales"))).cast("bigint").alias("after_sales"),
    )
    return sums.select(
        "calendar_year", "before_sales", "after_sales", _change(F.col("before_sales"), F.col("after_sales")).alias("percent_change")
    )


def yearly_impact_balanced(rows: DataFrame, baseline=BASELINE, weeks: Sequence[int] = (4, 12)) -> DataFrame:
    """Per year and N, sales in week numbers w-N..w-1 against w..w+N-1 (w = the baseline's ISO week).

    -> calendar_year, weeks, before_sales, after_sales, sales_change, percent_change.
    """
    w = _date(baseline).isocalendar()[1]
    wk = F.col("week_num")
    aggs = []
    for n in weeks:
        aggs += [
            F.sum(F.when(wk.between(w - n, w - 1), F.col("sales"))).cast("bigint").alias(f"b{n}"),
            F.sum(F.when(wk.between(w, w + n - 1), F.col("sales"))).cast("bigint").alias(f"a{n}"),
        ]
    sums = rows.where(F.col("calendar_year").isNotNull()).groupBy("calendar_year").agg(*aggs)
    per_n = F.explode(
        F.array(*[F.struct(F.lit(n).alias("weeks"), F.col(f"b{n}").alias("before_sales"), F.col(f"a{n}").alias("after_sales")) for n in weeks])
    )
    out = sums.select("calendar_year", per_n.alias("_r")).select("calendar_year", "_r.*")
    return out.select(
        "calendar_year",
        F.col("weeks").cast("int"),
        "before_sales",
        "after_sales",
        (F.col("after_sales") - F.col("before_sales")).alias("sales_change"),
        _change(F.col("before_sales"), F.col("after_sales")).alias("percent_change"),
    )


DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def impact_by_dimension(rows: DataFrame, baseline=BASELINE, weeks: int = 12, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Sales before and after the baseline (N weeks each, balanced) per value of each dimension.

    -> dimension, value, before_sales, after_sales, percent_change.
    """
    b = _date(baseline)
    span = dt.timedelta(weeks=weeks)
    before = F.col("week_date").between(F.lit(b - span), F.lit(b - dt.timedelta(days=1)))
    after = F.col("week_date").between(F.lit(b), F.lit(b + span - dt.timedelta(days=1)))
    windowed = rows.where(before | after).select(
        F.when(before, F.col("sales")).alias("_b"),
        F.when(after, F.col("sales")).alias("_a"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])).alias("_d"),
    )
    sums = windowed.groupBy("_d.dimension", "_d.value").agg(
        F.sum("_b").cast("bigint").alias("before_sales"), F.sum("_a").cast("bigint").alias("after_sales")
    )
    return sums.select(
        "dimension", "value", "before_sales", "after_sales", _change(F.col("before_sales"), F.col("after_sales")).alias("percent_change")
    )


def region_weekly_growth(rows: DataFrame) -> DataFrame:
    """Weekly sales per region and platform against the week before and the same week a year earlier.

    The year-earlier week is the one 52 weeks (364 days) back, so weekdays line up.  Growth is
    ``100 * (sales - earlier) / earlier`` rounded half away from zero to 2 places, NULL when the
    earlier week is absent, has no sales or sold 0.  Rows without a readable date are left out.
    The feed is summed per week first, so the window runs over one row per week and group.
    -> region, platform, week_date, sales, prev_week_sales, wow_growth_percent,
    prev_year_sales, yoy_growth_percent.
    """
    weekly = rows.where(F.col("week_date").isNotNull()).groupBy("region", "platform", "week_date").agg(
        F.sum("sales").cast("bigint").alias("sales")
    )
    by_day = Window.partitionBy("region", "platform").orderBy(F.unix_date("week_date"))

    def back(days: int) -> Column:
        return F.max("sales").over(by_day.rangeBetween(-days, -days))

    earlier = weekly.select("*", back(7).alias("prev_week_sales"), back(364).alias("prev_year_sales"))
    return earlier.select(
        "region", "platform", "week_date", "sales",
        "prev_week_sales",
        _growth("sales", "prev_week_sales").alias("wow_growth_percent"),
        "prev_year_sales",
        _growth("sales", "prev_year_sales").alias("yoy_growth_percent"),
    )


def _growth(now: str, before: str) -> Column:
    return rounded_ratio(F.col(now) - F.col(before), F.col(before), 2, scale=100)


def sales_forecast(spark: SparkSession, rows: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast weekly sales per region for the ``horizon`` weeks after the latest week in the feed.

    Per region, a least-squares trend line is fitted to the weekly sales totals of its whole
    history, so every region gets a forecast (the fit uses Spark's mergeable co-moment aggregates), and
    extended week by week.  -> region, week_date, weeks_ahead, forecast_sales.
    """
    weekly = rows.where(F.col("week_date").isNotNull()).groupBy("region", "week_date").agg(F.sum("sales").alias("_s"))
    latest = weekly.agg(F.max("week_date")).scalar()
    dated = weekly.withColumn("_t", (F.datediff("week_date", latest) / 7).cast("double"))
    fit = dated.groupBy("region").agg(
        F.covar_pop("_t", "_s").alias("_cxy"),
        F.var_pop("_t").alias("_vx"),
        F.avg("_t").alias("_mx"),
        F.avg("_s").alias("_my"),
    )
    slope = F.coalesce(F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")), F.lit(0.0))
    line = fit.select("region", slope.alias("_b"), (F.col("_my") - slope * F.col("_mx")).alias("_a"))
    ahead = line.select("region", "_a", "_b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    return ahead.select(
        "region",
        F.date_add(latest, F.col("weeks_ahead") * 7).alias("week_date"),
        F.col("weeks_ahead").cast("int"),
        (F.col("_a") + F.col("_b") * F.col("weeks_ahead")).alias("forecast_sales"),
    )


CUBE_COLUMNS = ("region", "platform", "age_band", "demographic", "customer_type")


def sales_cube(rows: DataFrame, columns: Sequence[str] = CUBE_COLUMNS) -> DataFrame:
    """Yearly sales and transactions for every combination of any of ``columns``; NULL there means all values.

    A missing value in the feed counts as 'Unknown', so it never looks like a subtotal.  The feed is
    summed once to its finest combinations, and only those few rows are summed again for every subset.
    -> calendar_year, the columns, sales, transactions.
    """
    sums = [F.sum("sales").cast("bigint").alias("sales"), F.sum("transactions").cast("bigint").alias("transactions")]
    known = rows.select("calendar_year", *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in columns], "sales", "transactions")
    finest = known.groupBy("calendar_year", *columns).agg(*sums)
    subsets = [["calendar_year", *chosen] for n in range(len(columns) + 1) for chosen in combinations(columns, n)]
    return finest.groupingSets(subsets, "calendar_year", *columns).agg(*sums)
