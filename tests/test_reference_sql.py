"""Each job against its reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from chargewise.plans import (
    cost_jobs,
    report,
    runs,
)
from tests.conftest import data_root
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_credit_run_rate_mid_month(spark, folder):
    from datetime import date

    from chargewise.plans.sql_parts import DEFAULT_PARAMS_SQL

    data_dir = os.path.join(data_root(), folder)
    sql = cost_jobs.CREDIT_RUN_RATE_SQL.replace(DEFAULT_PARAMS_SQL, "p AS (SELECT DATE '2026-06-17' AS as_of)")
    got = cost_jobs.credit_run_rate(spark, data_dir, as_of=date(2026, 6, 17))
    assert got.where("projected_credits <> mtd_credits").count() > 0
    assert_same_rows(got, data_dir, sql, rel=1e-12, abs_tol=0)
