"""Results stay right when one key holds about a third of a table's rows.

The input is the small odd copy of the tables with made-up extra rows: one restaurant
customer, one delivery customer and order, one group of repeated courier rows, one
subscriber and one sales region are inflated until each holds roughly a third of its table.
"""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bizlytics.catalog import JOBS
from bizlytics.reference_sql import all_reference_sql
from compare import TABLES, assert_same, duck
from conftest import data_root


def _inflate(table: pa.Table, mask, copies: int) -> pa.Table:
    hot = table.filter(mask)
    return pa.concat_tables([table] + [hot] * copies)


@pytest.fixture(scope="module")
def skewed():
    src = os.path.join(data_root(), "odd")
    dst = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))

    def rewrite(name, column, pick, target_share=0.33):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        value = pick(table)
        mask = pc.equal(table[column], pa.scalar(value, table.schema.field(column).type))
        hot = pc.sum(mask.cast(pa.int64())).as_py() or 1
        copies = max(1, int(target_share * table.num_rows / ((1 - target_share) * hot)))
        pq.write_table(_inflate(table, mask, copies), os.path.join(dst, f"{name}.parquet"))

    rewrite("dish_sales", "customer_id", lambda t: "CU00000001")
    rewrite("customer_orders", "order_id", lambda t: t["order_id"][0].as_py())
    rewrite("runner_orders", "order_id", lambda t: t["order_id"][1].as_py())
    rewrite("subscriptions", "customer_id", lambda t: t["customer_id"][0].as_py())
    rewrite("weekly_sales", "region", lambda t: t["region"][0].as_py())
    return dst


CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_under_skew(spark, skewed, name, sql):
    con = duck(skewed)
    assert_same(JOBS[name](spark, skewed), con, sql)
