"""Every job with reference SQL returns exactly what the SQL returns, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rxledger.plans.sql import available

from .reference import compare, run_job, run_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, scratch, folder, name):
    root = f"{data_root}/{folder}"
    result = run_job(spark, name, root, scratch)
    cols, rows = run_sql(name, root)
    assert compare(result, cols, rows) == []
