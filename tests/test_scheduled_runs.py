"""Scheduled runs in one plan against the same reports run one after another over a shared cache."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from chargewise.plans.report import consolidated_report
from chargewise.plans.runs import resolve_report_periods, scheduled_report_runs
from chargewise.session import new_state_dir
from tests.tables import write_tables

GB = 2**30
LOADED = datetime(2024, 3, 20, 1, 0)
DATABASES = [
    ("Prod-Ire", 1, "ACME_PRD_ALPHA", 120),
    ("Prod-Ire", 2, "ACME_UAT_BETA", 40),
    ("Prod-Ire", 3, "ACME_DEV_GAMMA", 8),
    ("Nonprod-Nv", 6, "ACME_PRD_ALPHA", 1000),
]


def _storage():
    # Made-up usage for the test: every database every day, except BETA on 5 March.
    rows = []
    day = date(2024, 2, 1)
    while day <= date(2024, 3, 14):
        for account, db_id, name, gb in DATABASES:
            if name == "ACME_UAT_BETA" and day == date(2024, 3, 5):
                continue
            rows.append((account, db_id, name, day, (gb + day.day % 3) * GB, GB // 2, LOADED))
        day += timedelta(days=1)
    return rows


def _metering():
    spec = [
        ("Prod-Ire", "ACME_PRD_SPM_ALPHA", datetime(2024, 2, 10, 3), "12.345"),
        ("Prod-Ire", "ACME_PRD_INT_ALPHA", datetime(2024, 3, 6, 4), "3.5"),
        ("Prod-Ire", "ACME_UAT_SPM_BETA", datetime(2024, 3, 2, 5), "0.995"),
        ("Prod-Ire", "ACME_DEV_INT_GAMMA", datetime(2024, 2, 20, 6), "7"),
        ("Nonprod-Nv", "ACME_PRD_SPM_ALPHA", datetime(2024, 3, 8, 7), "100"),
    ]
    return [
        (a, i, w, t, t + timedelta(minutes=30), Decimal(c), Decimal("0"), LOADED) for i, (a, w, t, c) in enumerate(spec)
    ]


def _folder(spark, tmp_path):
    folder = str(tmp_path / "scheduled")
    tables = [
        ("Prod-Ire", 10, "ACME_PRD_ALPHA", "PUBLIC", "USERS", "BASE TABLE", "users_a", datetime(2023, 1, 1)),
        ("Prod-Ire", 11, "ACME_UAT_BETA", "PUBLIC", "USERS", "BASE TABLE", "users_b", datetime(2023, 1, 1)),
        ("Prod-Ire", 12, "ACME_DEV_GAMMA", "PUBLIC", "GONE", "BASE TABLE", "no_such_table", datetime(2023, 1, 1)),
        ("Nonprod-Nv", 13, "ACME_PRD_ALPHA", "PUBLIC", "USERS", "BASE TABLE", "users_a", datetime(2023, 1, 1)),
    ]
    runs = [
        (1, datetime(2024, 3, 5, 9), "M", None, None, "True", '["ACME_PRD_ALPHA"]'),
        (2, datetime(2024, 3, 12, 9), "W", None, None, "True", None),
        (3, datetime(2024, 3, 14, 9), "C", "2024-3-1", "2024-03-10", "False", None),
        (4, datetime(2024, 3, 14, 9), "C", "2024-03-10", "2024-03-01", "True", None),
    ]
    write_tables(
        spark,
        folder,
        {
            "accounts": [("Prod-Ire", "ACC1", "aws", datetime(2020, 1, 1)), ("Nonprod-Nv", "ACC2", "aws", datetime(2020, 1, 1))],
            "database_catalog": [(a, i, n, "SYSADMIN", datetime(2023, 1, 1), None, None) for a, i, n, _ in DATABASES],
            "scope_list": [("Prod-Ire", "ACME_UAT_BETA")],
            "table_catalog": tables,
            "storage_history": _storage(),
            "warehouse_metering": _metering(),
            "ratio_cache": [("Nonprod-Nv", "ACME_PRD_ALPHA", Decimal("2.50"), "measured", datetime(2024, 1, 2))],
            "report_runs": runs,
        },
    )
    # Made-up user tables for the test: what the catalog locations point at.
    users = [(i, f"user {i}", None if i % 4 == 0 else f"u{i}@example.test") for i in range(30)]
    spark.createDataFrame(users, "id int, name string, email string").write.parquet(os.path.join(folder, "users_a.parquet"))
    spark.createDataFrame(users[:7], "id int, name string, email string").write.parquet(os.path.join(folder, "users_b.parquet"))
    return folder


def _rows(df, run_id=None):
    return sorted(
        (run_id if run_id is not None else r["run_id"], r["report_date"], r["account_id"], r["customer"], r["account_type"],
         r["database_name"], r["avg_daily_uncompressed_gb"], r["avg_daily_storage_gb"], r["spm_credits"], r["int_credits"],
         r["cost"])
        for r in df.collect()
    )


def test_scheduled_runs_equal_runs_one_after_another(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    periods = {r["run_id"]: r for r in resolve_report_periods(spark, folder).collect()}
    assert periods[4]["status"] == "invalid"
    deny = {1: ["ACME_PRD_ALPHA"], 2: [], 3: []}

    cache_dir = new_state_dir(spark, "test-scheduled-cache")
    expected = []
    for run_id in (1, 2, 3):
        p = periods[run_id]
        report = consolidated_report(
            spark, folder, as_of=p["as_of"], start=p["start_date"], end=p["end_date"],
            all_databases=p["all_databases"], deny_list=deny[run_id], cache_dir=cache_dir,
        )
        expected += _rows(report, run_id)

    got = _rows(scheduled_report_runs(spark, folder))
    assert got == sorted(expected)
    by_run = {run_id: {(r[2], r[5]) for r in got if r[0] == run_id} for run_id in (1, 2, 3)}
    # Run 1 denies ALPHA and cannot size GAMMA; BETA has no snapshot that day.
    assert by_run[1] == {("ACC2", "ACME_PRD_ALPHA")}
    # Run 2 measures Prod ALPHA and BETA; GAMMA stays rejected.
    assert by_run[2] == {("ACC1", "ACME_PRD_ALPHA"), ("ACC1", "ACME_UAT_BETA"), ("ACC2", "ACME_PRD_ALPHA")}
    # Run 3 is list mode: only the listed account runs, and every cached database of it is reported.
    assert by_run[3] == {("ACC1", "ACME_PRD_ALPHA"), ("ACC1", "ACME_UAT_BETA")}
