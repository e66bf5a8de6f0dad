"""Every report with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from delaylens.plans import jobs
from delaylens.plans.sql import available, expected_sql
from tests.compare import assert_same_rows, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), expected_sql(name))
