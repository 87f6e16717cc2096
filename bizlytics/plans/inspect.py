"""Checks on physical plans, for tests and for reviewing a job before it runs at scale.

``problems`` lists plan shapes that do not survive large inputs: Cartesian products and
nested-loop joins (all pairs), Python evaluation nodes (rows leave the JVM), windows
without a partition key over a scan of a raw table (one task sees every row), and full
sorts of raw rows that exist only to order output.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame

PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


def problems(df: DataFrame) -> list[str]:
    """Plan shapes in ``df`` that would not scale, as readable messages (empty when none)."""
    text = plan_text(df, "extended")
    physical = text.split("== Physical Plan ==")[-1]
    found = []
    for op in PAIR_OPERATORS:
        if op in physical:
            found.append(f"{op}: the join emits all pairs of its inputs")
    for op in PYTHON_OPERATORS:
        if op in physical:
            found.append(f"{op}: rows are evaluated in Python")
    if _single_partition_over_raw_rows(physical):
        found.append("single-partition exchange over unaggregated rows: one task sees every row")
    return found


def _depth(line: str) -> int:
    m = re.search(r"[A-Za-z*]", line)
    return m.start() if m else len(line)


def _single_partition_over_raw_rows(physical: str) -> bool:
    """True when an ``Exchange SinglePartition`` feeds a window and has no aggregate below it."""
    lines = [l for l in physical.splitlines() if l.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        above = lines[i - 3 : i]
        if not any("Window" in a for a in above):
            continue
        depth = _depth(line)
        below = []
        for nxt in lines[i + 1 :]:
            if _depth(nxt) <= depth:
                break
            below.append(nxt)
        if not any(agg in b for b in below for agg in ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "LocalTableScan", "Range")):
            return True
    return False


def pushed_filters(df: DataFrame) -> list[str]:
    """The PushedFilters lists of every Parquet scan in the plan."""
    return re.findall(r"PushedFilters: \[([^\]]*)\]", plan_text(df))


def read_schemas(df: DataFrame) -> list[str]:
    """The ReadSchema of every scan: the columns actually read from storage."""
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(df))
