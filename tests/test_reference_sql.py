"""Every job with reference SQL gives the same rows as that SQL run in DuckDB."""

import os

import pytest

from bizlytics.catalog import JOBS
from bizlytics.reference_sql import all_reference_sql
from compare import assert_same, duck

from conftest import data_root

CASES = sorted(all_reference_sql().items())
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    root = data_root()
    return {f: duck(os.path.join(root, f)) for f in FOLDERS if os.path.isdir(os.path.join(root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, connections, folder, name, sql):
    if folder not in connections:
        pytest.skip(f"no {folder} data")
    job = JOBS[name]
    df = job(spark, os.path.join(data_root(), folder))
    assert_same(df, connections[folder], sql)
