"""Stored tables: appends and merges that lose, skip and double nothing."""

import datetime as dt

from bizlytics.operators.lookup import is_bounded
from bizlytics.sources.batches import append_in_batches
from bizlytics.sources.merge import merge_by_key, read_current
from pyspark.sql import functions as F


def _events(spark, *days):
    return spark.createDataFrame([(i, dt.date(*d)) for i, d in enumerate(days)], "id long, day date")


def test_append_takes_new_months_and_late_rows_and_repeats_none(spark, tmp_path):
    run = lambda df: {r["batch_key"]: r["rows_appended"] for r in append_in_batches(spark, df, F.trunc("day", "month"), str(tmp_path), "month").collect()}
    first = _events(spark, (2021, 1, 5), (2021, 2, 5))
    assert run(first) == run(first) == {"2021-01-01": 1, "2021-02-01": 1}
    more = _events(spark, (2021, 1, 5), (2021, 2, 5), (2021, 3, 1), (2021, 1, 9))
    assert run(more) == {"2021-01-01": 2, "2021-02-01": 1, "2021-03-01": 1}
    assert sorted(r["id"] for r in spark.read.parquet(f"{tmp_path}/table").collect()) == [0, 1, 2, 3]


def test_merge_keeps_earlier_rows_after_an_unfinished_version(spark, tmp_path):
    row = lambda k, v: spark.createDataFrame([(k, v)], "k long, v long")
    merge_by_key(spark, str(tmp_path), row(1, 10), ["k"], ["v"])
    (tmp_path / "v-00000002-ab").mkdir()  # a merge that stopped before it was complete
    merge_by_key(spark, str(tmp_path), row(2, 20), ["k"], ["v"])
    assert sorted(map(tuple, read_current(spark, str(tmp_path)).collect())) == [(1, 10), (2, 20)]


def test_lookup_that_grew_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "t")
    for n, small in ((1, True), (1000, False)):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert is_bounded(spark.read.parquet(path), 5) is small
