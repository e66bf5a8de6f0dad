"""Workbooks are published once each, also after a run that stopped part-way."""

from __future__ import annotations

import pytest
from delaylens.plans import jobs
from delaylens.plans.jobs import DelayTables
from delaylens.sources.raw import WORKBOOK_TABLE, read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_workbook_is_decoded(spark, sf001):
    names = {r.path.rsplit("/", 1)[-1] for r in read_table(spark, sf001, WORKBOOK_TABLE).select("path").collect()}
    assert {r.source_file for r in jobs.workbook_scan(spark, sf001).collect() if r.rows} == names
