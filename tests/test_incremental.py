"""Stored summaries, feed updates and published sessions over several batches; built rows are made up for the test."""

import collections
import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bizlytics.delivery import jobs as delivery
from bizlytics.loyalty import analyses as loyalty
from bizlytics.sources.merge import read_current
from bizlytics.streaming import jobs as streaming
from bizlytics.streaming.incremental import read_batches
from bizlytics.weekly import feed
from compare import duck
from conftest import data_root


def split_lines(name: str, parts: int) -> str:
    """A data folder whose order lines lie in ``parts`` files."""
    data_dir = tempfile.mkdtemp(prefix="lines-")
    lines = pq.read_table(os.path.join(data_root(), name, "customer_orders.parquet"))
    os.makedirs(os.path.join(data_dir, "customer_orders.parquet"))
    for i in range(parts):
        pq.write_table(lines.slice(i * lines.num_rows // parts, -(-lines.num_rows // parts)), os.path.join(data_dir, "customer_orders.parquet", f"{i}.parquet"))
    return data_dir


def test_active_customers_from_summaries(spark):
    data_dir, out_dir = split_lines("sf0.1", 3), tempfile.mkdtemp(prefix="summaries-")
    got = {r[0]: r[1] for r in streaming.active_customers(spark, data_dir, out_dir, max_files_per_trigger=1).collect()}
    con = duck(os.path.join(data_root(), "sf0.1"))
    con.execute("CREATE TABLE d AS SELECT DISTINCT customer_id AS c, CAST(order_time AS DATE) AS d FROM customer_orders WHERE order_time IS NOT NULL")
    exact = dict(con.sql("SELECT x.d, COUNT(DISTINCT d.c) FROM (SELECT DISTINCT d FROM d) x JOIN d ON d.d BETWEEN x.d - 27 AND x.d GROUP BY x.d").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= max(2, 0.05 * n) for day, n in exact.items())
    first, last = dt.date(2020, 3, 5), dt.date(2021, 2, 1)
    summaries = streaming.customer_summaries(spark, data_dir, out_dir)
    n = con.execute("SELECT COUNT(DISTINCT c) FROM d WHERE d BETWEEN ? AND ?", [first, last]).fetchone()[0]
    assert abs(streaming.customers_between(summaries, first, last).first()[0] - n) <= 0.05 * n
    assert streaming.customers_between(summaries, last, first).first()[0] == 0


@pytest.mark.parametrize("delay", [0, 2 * 10**6])
def test_closed_sessions_open_and_late_lines_add_up(spark, delay):
    data_dir, out_dir = split_lines("odd", 4), tempfile.mkdtemp(prefix="closed-")
    run = lambda: streaming.closed_sessions(spark, data_dir, out_dir, max_files_per_trigger=1, delay_minutes=delay).collect()
    closed = run()
    assert sorted(run()) == sorted(closed)
    rest = {name: read_batches(spark, os.path.join(out_dir, "output", name), streaming.LINE) for name in ("late", "open")}
    open_lines = rest["open"].where("_batch = 3").count()
    timed = spark.read.parquet(os.path.join(data_dir, "customer_orders.parquet")).where("order_time IS NOT NULL").count()
    assert sum(r["lines"] for r in closed) + open_lines + rest["late"].count() == timed
    assert len({(r["customer_id"], r["session_start"]) for r in closed}) == len(closed)
    by_customer = collections.defaultdict(list)
    for r in closed:
        by_customer[r["customer_id"]].append((r["session_start"], r["session_end"]))
    for own in by_customer.values():
        own.sort()
        assert all(b[0] - a[1] > dt.timedelta(minutes=30) for a, b in zip(own, own[1:]))
    if delay:  # nothing is late and nothing closed: the lines span fewer minutes
        assert not closed and rest["late"].isEmpty()
    else:
        assert closed and not rest["late"].isEmpty()


def test_one_batch_of_sessions_equals_the_batch_job(spark):
    folder = os.path.join(data_root(), "odd")
    closed = {tuple(r)[:5] for r in streaming.closed_sessions(spark, folder, tempfile.mkdtemp(prefix="closed-")).collect()}
    every = {tuple(r) for r in delivery.customer_sessions(spark, folder).select("customer_id", "session_start", "session_end", "orders", "pizzas").collect()}
    newest = max(r[2] for r in every)
    assert closed == {r for r in every if r[2] < newest - dt.timedelta(days=1, minutes=30)}


FEED = "week_date string, region string, sales bigint"


def test_feed_update(spark):
    table = tempfile.mkdtemp(prefix="feed-")
    one = [("6/4/20", "ASIA", 5)] * 3 + [("6/4/20", "asia", None), (None, None, None), ("6/4/20", "USA", 7)]
    two = [("6/4/20", "ASIA", 5)] * 5 + [("6/4/20", "asia", None), (None, None, None), (None, None, None), ("6/4/20", "USA", 8)]
    rows = lambda df: collections.Counter(map(tuple, df.collect()))
    for delivery_rows in (one, two, two, [], one):
        before = read_current(spark, table)
        held = rows(before) if before is not None else collections.Counter()
        changed = feed.update_feed(spark, table, spark.createDataFrame(delivery_rows, FEED))
        now = collections.Counter(delivery_rows)
        assert {tuple(r) for r in changed.collect()} == {(*k, held[k], now[k]) for k in held | now if held[k] != now[k]}
        assert rows(read_current(spark, table)) == now
    assert len(os.listdir(table)) == 4


def test_dish_suggestions(spark):
    """Buyers of a and b mostly buy c too; d stands alone, and nobody bought e."""
    bought = {"u": "ab", "v": "abc", "w": "abc", "x": "ac", "y": "d", "z": "abcd", "all": "abcd"}
    sales = spark.createDataFrame([(c, dt.date(2021, 1, 1), ord(p)) for c, own in bought.items() for p in own * 2], "customer_id string, order_date date, product_id bigint")
    menu = spark.createDataFrame([(ord(p), p, 1) for p in "abcde"], "product_id bigint, product_name string, price int")
    got = collections.defaultdict(list)
    for r in loyalty.dish_suggestions(sales, menu, n=2).orderBy("customer_id", "place").collect():
        got[r["customer_id"]].append((r["dish"], round(r["score"], 3)))
    buyers = {p: {c for c, own in bought.items() if p in own} for p in "abcd"}
    like = lambda p, q: len(buyers[p] & buyers[q]) / (len(buyers[p]) * len(buyers[q])) ** 0.5
    for c, own in bought.items():
        scores = {p: round(sum(like(p, q) for q in own), 3) for p in buyers if p not in own}
        assert got[c] == sorted(((p, s) for p, s in scores.items() if s), key=lambda x: (-x[1], x[0]))[:2]
