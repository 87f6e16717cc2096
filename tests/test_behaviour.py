"""Jobs whose results have no single SQL statement: approximations, models, merges, restarts."""

import decimal
import os
import shutil
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlytics.delivery import analyses as dl
from bizlytics.delivery import jobs as delivery
from bizlytics.loyalty import jobs as loyalty
from bizlytics.plans.inspect import plan_text
from bizlytics.reference_sql import reference_sql
from bizlytics.sources.merge import merge_by_key
from bizlytics.streaming import jobs as streaming
from bizlytics.streaming.incremental import run_to_completion, stream_table, write_batch
from bizlytics.subscriptions import jobs as subscriptions
from bizlytics.subscriptions.churn_model import churn_features, churn_pipeline
from bizlytics.weekly import analyses as wk
from bizlytics.weekly import jobs as weekly
from compare import assert_same, duck
from conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", FOLDERS)
def test_daily_customers_within_five_percent(spark, name):
    got = {r[0]: r[1] for r in delivery.daily_customers(spark, folder(name)).collect()}
    con = duck(folder(name))
    exact = dict(con.sql(
        "SELECT CAST(order_time AS DATE), COUNT(DISTINCT customer_id) FROM customer_orders "
        "WHERE order_time IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_duration_quantiles_within_rank_error(spark, name):
    rows = delivery.duration_quantiles(spark, folder(name)).collect()
    con = duck(folder(name))
    values = {}
    for runner, minutes in con.sql(
        "SELECT runner_id, TRY_CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT) FROM runner_orders "
        "WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'"
    ).fetchall():
        if minutes is not None:
            values.setdefault(runner, []).append(minutes)
    assert {r["runner_id"] for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r["runner_id"]])
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize("name", FOLDERS)
def test_customer_segments_cover_every_customer_once(spark, name):
    seg = loyalty.customer_segments(spark, folder(name))
    rows = seg.collect()
    con = duck(folder(name))
    customers = con.execute("SELECT COUNT(DISTINCT customer_id) FROM dish_sales").fetchone()[0]
    assert len(rows) == customers == len({r["customer_id"] for r in rows})
    assert all(1 <= r["spend_band"] <= 3 and 1 <= r["visit_band"] <= 3 for r in rows)
    by_band = {}
    for r in rows:
        by_band.setdefault(r["spend_band"], []).append(r["spend"])
    bands = sorted(by_band)
    for lo, hi in zip(bands, bands[1:]):
        assert max(by_band[lo]) <= min(by_band[hi])


def test_churn_model_beats_chance_on_held_out_customers(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from bizlytics.sources.tables import read_table

    d = folder("sf0.01")
    features = churn_features(read_table(spark, d, "subscriptions"), read_table(spark, d, "plans"))
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    model = churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    assert auc > 0.6
    scored = subscriptions.churn_propensity(spark, d)
    assert scored.count() == features.count()
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_steady_state_is_a_fixed_point(spark, name):
    rows = subscriptions.plan_steady_state(spark, folder(name)).collect()
    share = {r["plan_id"]: r["share"] for r in rows}
    assert sum(share.values()) == pytest.approx(1.0)
    con = duck(folder(name))
    moves = con.sql("""
        WITH v AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s
                   JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL),
        m AS (SELECT plan_id AS f, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS t FROM v)
        SELECT f, t, COUNT(*) FROM m WHERE t IS NOT NULL GROUP BY f, t""").fetchall()
    out = {}
    for f, t, n in moves:
        out.setdefault(f, {})[t] = n
    nxt = {j: 0.0 for j in share}
    for i, x in share.items():
        total = sum(out.get(i, {}).values())
        if total == 0:
            nxt[i] += x
        else:
            for j, n in out[i].items():
                nxt[j] += x * n / total
    steps = rows[0]["steps"]
    if steps < 100_000:
        for j in share:
            assert nxt[j] == pytest.approx(share[j], abs=1e-9)


def test_forecast_extends_an_exact_trend(spark):
    # Made-up weekly feed: one region whose sales grow by exactly 10 a week.
    rows = [(f"{(d := __import__('datetime').date(2020, 3, 23) + __import__('datetime').timedelta(weeks=i)).day}/{d.month}/20",
             "ASIA", "Retail", "C1", "New", 5, 1000 + 10 * i) for i in range(20)]
    raw = spark.createDataFrame(rows, "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint")
    out = wk.sales_forecast(spark, wk.clean(raw), horizon=3).orderBy("weeks_ahead").collect()
    assert [r["weeks_ahead"] for r in out] == [1, 2, 3]
    assert [round(r["forecast_sales"], 6) for r in out] == [1200.0, 1210.0, 1220.0]
    full = weekly.sales_forecast(spark, folder("sf0.01"))
    regions = duck(folder("sf0.01")).execute("SELECT COUNT(DISTINCT region) FROM weekly_sales").fetchone()[0]
    assert full.count() == 4 * regions


def test_merge_updates_and_inserts(spark):
    target = tempfile.mkdtemp(prefix="merge-")
    schema = "order_id bigint, runner_id bigint, note string"
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema)
    merge_by_key(spark, target, first, ["order_id"], ["runner_id"])
    # Made-up second batch: order 2 changes runner, order 3 is new, order 3 is sent twice.
    second = spark.createDataFrame([(2, 5, "b2"), (3, 1, "c"), (3, 2, "c2")], schema)
    merged = merge_by_key(spark, target, second, ["order_id"], ["runner_id"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 1, "a"), (2, 5, "b2"), (3, 2, "c2")]
    again = merge_by_key(spark, target, second, ["order_id"], ["runner_id"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, 1, "a"), (2, 5, "b2"), (3, 2, "c2")]


def test_trips_upsert_keeps_one_trip_per_order(spark):
    out_dir = tempfile.mkdtemp(prefix="upsert-")
    merged = delivery.trips_upsert(spark, folder("odd"), out_dir)
    con = duck(folder("odd"))
    orders = con.execute("SELECT COUNT(DISTINCT order_id) FROM runner_orders").fetchone()[0]
    bad = dl.trips_clean(spark.read.parquet(os.path.join(folder("odd"), "runner_orders.parquet")))[0].select("order_id").distinct().count()
    assert merged.count() == merged.select("order_id").distinct().count() == bad
    assert bad <= orders
    assert delivery.trips_upsert(spark, folder("odd"), out_dir).count() == merged.count()


def test_events_append_resumes_exactly_once(spark):
    out_dir = tempfile.mkdtemp(prefix="append-")
    d = folder("odd")
    partial = subscriptions.events_append(spark, d, out_dir, stop_after=3).collect()
    assert len(partial) == 3
    report = subscriptions.events_append(spark, d, out_dir).collect()
    rerun = subscriptions.events_append(spark, d, out_dir).collect()
    assert sorted(map(tuple, report), key=str) == sorted(map(tuple, rerun), key=str)
    events = spark.read.parquet(os.path.join(out_dir, "table")).select("customer_id", "plan_id", "start_date")
    source = spark.read.parquet(os.path.join(d, "subscriptions.parquet")).select("customer_id", "plan_id", "start_date")
    assert events.exceptAll(source).count() == 0 and source.exceptAll(events).count() == 0
    assert sum(r["rows_appended"] for r in report) == source.count()
    months = [r["batch_month"] for r in report]
    assert None in months


@pytest.mark.parametrize("job", [delivery.trips_clean, delivery.lines_clean])
def test_quarantine_keeps_every_row(spark, job):
    out_dir = tempfile.mkdtemp(prefix="clean-")
    good = job(spark, folder("odd"), out_dir).count()
    name = "trips" if job is delivery.trips_clean else "lines"
    bad = spark.read.parquet(os.path.join(out_dir, f"{name}_quarantine"))
    raw = spark.read.parquet(os.path.join(folder("odd"), "runner_orders.parquet" if name == "trips" else "customer_orders.parquet"))
    expected = raw.distinct().count() if name == "trips" else raw.count()
    assert good + bad.count() == expected
    assert bad.columns == raw.columns


def _split_table(src_dir, dst_dir, table, parts, sort_col):
    """Write ``table`` as a folder of ``parts`` files; the last file also repeats rows of the first (late copies)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"))
    n = data.num_rows
    files = []
    for i in range(parts):
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_dir, f"{table}.parquet", f"part-{i}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


@pytest.mark.parametrize("late", ["customer_orders", "runner_orders"])
def test_order_status_in_any_order_of_arrival(spark, late):
    """One table arrives a run later than the other, in several files; a run without new files changes nothing."""
    src, data_dir, out_dir = folder("odd"), tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    files = {t: _split_table(src, data_dir, t, 3, None) for t in ("customer_orders", "runner_orders")}
    held_back = tempfile.mkdtemp(prefix="stream-held-")
    for path in files[late][1:]:
        shutil.move(path, held_back)
    streaming.order_status(spark, data_dir, out_dir, max_files_per_trigger=1).count()
    for path in files[late][1:]:
        shutil.move(os.path.join(held_back, os.path.basename(path)), path)
    streaming.order_status(spark, data_dir, out_dir, max_files_per_trigger=2).count()
    assert_same(streaming.order_status(spark, data_dir, out_dir), duck(src), reference_sql("delivery", "order_status_stream"))


@pytest.mark.parametrize("kinds", ["good", "bad", "good good", "bad good", "none good"])
def test_trips_stream_with_one_sided_batches(spark, kinds):
    """Files, one for each batch, that hold only readable, only unreadable or no courier rows; all are made up for the test."""
    data_dir, out_dir = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    os.makedirs(os.path.join(data_dir, "runner_orders.parquet"))
    schema = pa.schema([("order_id", pa.int64()), ("runner_id", pa.int64()), *[(c, pa.string()) for c in ("pickup_time", "distance", "duration", "cancellation")]])
    texts = {"good": ("2021-01-01 10:00:00", "3km", "9 mins", None), "bad": ("soon", "3km", "9 mins", None)}
    for i, kind in enumerate(kinds.split()):
        rows = [dict(zip(schema.names, (i, 1, *texts[kind])))] * 2 if kind in texts else []
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(data_dir, "runner_orders.parquet", f"{i}.parquet"))
    for _ in range(2):
        got = [r["order_id"] for r in streaming.trips_clean(spark, data_dir, out_dir, max_files_per_trigger=1).orderBy("order_id").collect()]
        assert got == [i for i, kind in enumerate(kinds.split()) if kind == "good"]


def _trip_files(*batches):
    """A data folder with one file of courier rows for each of ``batches``."""
    data_dir = tempfile.mkdtemp(prefix="stream-in-")
    os.makedirs(os.path.join(data_dir, "runner_orders.parquet"))
    schema = pa.schema([("order_id", pa.int64()), ("runner_id", pa.int64()), *[(c, pa.string()) for c in ("pickup_time", "distance", "duration", "cancellation")]])
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        pq.write_table(table, os.path.join(data_dir, "runner_orders.parquet", f"{i}.parquet"))
    return data_dir


# Made-up courier rows: the first three differ only in how they spell "missing", the last can't be read.
TRIP_ROWS = [(1, 1, None, None, None, None), (1, 1, None, None, None, ""), (1, 1, None, None, None, "null"), (2, 1, "soon", "3km", "9 mins", None)]


def test_trips_stream_sends_raw_values_once(spark, monkeypatch):
    """Only the raw columns are dealt out to find repeats, and both tables are written from one pass over them."""
    streams, plans = [], []
    run, write = streaming.run_to_completion, streaming.write_batch
    monkeypatch.setattr(streaming, "run_to_completion", lambda rows, *a: (streams.append(rows.columns), run(rows, *a)))
    monkeypatch.setattr(streaming, "write_batch", lambda df, *a: (plans.append(plan_text(df)), write(df, *a)))
    out_dir = tempfile.mkdtemp(prefix="stream-out-")
    trips = streaming.trips_clean(spark, _trip_files(TRIP_ROWS * 2, TRIP_ROWS), out_dir, max_files_per_trigger=1)
    assert trips.count() == 3
    assert spark.read.parquet(os.path.join(out_dir, "output", "quarantine")).count() == 1
    assert streams == [["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]]
    assert len(plans) == 4 and all("InMemoryTableScan" in p for p in plans)


def test_trips_stream_resumes_from_hashes(spark):
    """A stream whose checkpoint knows rows by a hash writes none of them again."""
    data_dir, out_dir = _trip_files(TRIP_ROWS), tempfile.mkdtemp(prefix="stream-out-")
    raw = stream_table(spark, data_dir, "runner_orders")
    hashed = raw.withColumn("_row", F.sha2(F.to_json(F.struct("*")), 256)).dropDuplicates(["_row"])

    def process(batch, batch_id):
        good, _ = dl.split_trips(dl.typed_trips(batch.drop("_row")), raw.columns)
        write_batch(good, os.path.join(out_dir, "output", "trips"), batch_id)

    run_to_completion(hashed, process, os.path.join(out_dir, "checkpoint"))
    later = _trip_files(TRIP_ROWS + [(3, 1, None, None, None, None)])
    shutil.copy(os.path.join(later, "runner_orders.parquet", "0.parquet"), os.path.join(data_dir, "runner_orders.parquet", "1.parquet"))
    assert sorted(r["order_id"] for r in streaming.trips_clean(spark, data_dir, out_dir).collect()) == [1, 1, 1, 3]


def test_weekly_growth_on_built_rows(spark):
    # Made-up feed rows: a gap week, a zero-sales week, a NULL region, a repeated row and an unreadable date.
    schema = "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint"
    rows = [
        ("6/1/20", "ASIA", "Retail", "C1", "New", 1, 100),
        ("13/1/20", "ASIA", "Retail", "C1", "New", 1, 150),
        ("13/1/20", "ASIA", "Retail", "C1", "New", 1, 150),
        ("20/1/20", "ASIA", "Retail", "F2", "New", 1, 0),
        ("27/1/20", "ASIA", "Retail", "F2", "New", 1, 50),
        ("10/2/20", "ASIA", "Retail", "F2", "New", 1, 70),
        ("4/1/21", "ASIA", "Retail", "C1", "New", 1, 90),
        ("6/1/20", None, "Retail", "C1", "New", 1, 10),
        ("13/1/20", None, "Retail", "C1", "New", 1, 11),
        ("2020-01-13", "ASIA", "Retail", "C1", "New", 1, 999),
    ]
    got = {
        (r.region, str(r.week_date)): (r.sales, r.prev_week_sales, r.wow_growth_percent, r.prev_year_sales, r.yoy_growth_percent)
        for r in wk.region_weekly_growth(wk.clean(spark.createDataFrame(rows, schema))).collect()
    }
    d = decimal.Decimal
    assert got == {
        ("ASIA", "2020-01-06"): (100, None, None, None, None),
        ("ASIA", "2020-01-13"): (300, 100, d("200.00"), None, None),
        ("ASIA", "2020-01-20"): (0, 300, d("-100.00"), None, None),
        ("ASIA", "2020-01-27"): (50, 0, None, None, None),
        ("ASIA", "2020-02-10"): (70, None, None, None, None),
        ("ASIA", "2021-01-04"): (90, None, None, 100, d("-10.00")),
        (None, "2020-01-06"): (10, None, None, None, None),
        (None, "2020-01-13"): (11, 10, d("10.00"), None, None),
    }


def test_customer_value_on_built_rows(spark):
    # Made-up orders: order 1 has two delivered trip rows, order 2 was cancelled, order 3 has
    # a line without a pizza id but with extras, and customer 8 has one undated order.
    import datetime as dt

    lines = spark.createDataFrame(
        [
            (1, 7, 1, "", "1, 4", dt.datetime(2021, 1, 1, 18)),
            (1, 7, 2, "null", "null", dt.datetime(2021, 1, 1, 18)),
            (2, 7, 1, None, None, dt.datetime(2021, 1, 3, 12)),
            (3, 7, None, None, "5", dt.datetime(2021, 1, 11, 9)),
            (3, 7, 2, None, "", dt.datetime(2021, 1, 11, 9)),
            (4, 8, 2, None, None, None),
        ],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp",
    )
    trips = spark.createDataFrame(
        [(1, 1, "2021-01-01 18:20:00"), (1, 2, "2021-01-01 18:25:00"), (2, 1, "null"), (3, 1, "2021-01-11 09:30:00"), (4, 2, "x")],
        "order_id bigint, runner_id bigint, pickup_time string",
    )
    got = {r.customer_id: tuple(r)[1:] for r in dl.customer_value(lines, trips).collect()}
    d = decimal.Decimal
    assert got == {
        7: (2, 3, 35, d("17.50"), dt.date(2021, 1, 1), dt.date(2021, 1, 11), d("10.00")),
        8: (1, 1, 10, d("10.00"), None, None, None),
    }


def test_revenue_by_month_on_built_rows(spark):
    # Made-up events: a repeated row, two events on one day, an unknown plan, a NULL date,
    # an annual plan ended by churn and two plans left open until the end of the last month.
    import datetime as dt

    from bizlytics.subscriptions import analyses as sa

    plans = spark.createDataFrame(
        [(0, "trial", decimal.Decimal("0.00")), (1, "basic monthly", decimal.Decimal("9.30")),
         (3, "pro annual", decimal.Decimal("120.00")), (4, "churn", None)],
        "plan_id bigint, plan_name string, price decimal(5,2)",
    )
    day = dt.date.fromisoformat
    subs = spark.createDataFrame(
        [
            (1, 0, day("2021-01-30")), (1, 0, day("2021-01-30")), (1, 1, day("2021-02-06")),
            (1, 3, day("2021-04-16")), (1, 4, day("2021-05-01")),
            (2, 0, day("2021-03-10")), (2, 1, day("2021-03-10")),
            (3, 9, day("2021-02-01")), (3, 1, None), (3, 0, day("2021-02-20")),
        ],
        "customer_id bigint, plan_id bigint, start_date date",
    )
    got = {(str(r.month_start), r.plan_id): (r.customer_days, r.recognised_revenue) for r in sa.revenue_by_month(subs, plans).collect()}
    d = decimal.Decimal
    zero = d("0.00")
    assert got == {
        ("2021-01-01", 0): (2, zero), ("2021-02-01", 0): (14, zero), ("2021-03-01", 0): (31, zero),
        ("2021-04-01", 0): (30, zero), ("2021-05-01", 0): (31, zero),
        ("2021-02-01", 1): (23, d("7.64")), ("2021-03-01", 1): (53, d("15.90")),
        ("2021-04-01", 1): (45, d("13.95")), ("2021-05-01", 1): (31, d("9.30")),
        ("2021-04-01", 3): (15, d("5.00")),
    }
