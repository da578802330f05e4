"""A small hand-computed report: pricing, rounding, attribution and exclusions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from chargewise.operators.ratios import ratio_from_sizes
from chargewise.operators.storage import current_storage, snapshot_storage
from chargewise.plans.report import consolidated_report
from chargewise.sources.tables import Tables
from tests.tables import write_tables

GB = 2**30
LOADED = datetime(2024, 2, 8, 1, 0)
AS_OF = date(2024, 2, 7)


def _storage():
    # Made-up usage for the test: (account, id, name, {day: (active GB, failsafe GB)}).
    spec = [
        ("Prod-Ire", 1, "ACME_PRD_ALPHA", {"01-31": (999, 0), "02-01": (90, 10), "02-02": (110, 10), "02-07": (120, 5)}),
        ("Prod-Ire", 2, "ACME_UAT_BETA", {"02-01": (30, 0), "02-07": (40, 0)}),
        ("Prod-Ire", 3, "ACME_DEV_GAMMA", {"02-01": (8, 0), "02-02": (8, 0), "02-07": (0, 0)}),
        ("Prod-Ire", 4, "ACME_PRD_DELTA", {"02-01": (20, 0)}),
        ("Prod-Ire", 5, "ACME_PRD_EPS", {"02-01": (10, 0), "02-07": (10, 0)}),
        ("Nonprod-Nv", 6, "ACME_PRD_ALPHA", {"02-01": (1000, 0), "02-02": (1000, 0), "02-07": (1000, 0)}),
    ]
    rows = []
    for account, db_id, name, days in spec:
        for day, (active, failsafe) in days.items():
            month, dom = (int(x) for x in day.split("-"))
            rows.append((account, db_id, name, date(2024, month, dom), active * GB, failsafe * GB, LOADED))
    return rows


def _metering():
    rows = [
        ("Prod-Ire", "ACME_PRD_SPM_ALPHA", datetime(2024, 2, 1, 0, 0), "10.25"),
        ("Prod-Ire", "ACME_PRD_SPM_ALPHA", datetime(2024, 2, 2, 23, 0), "4.75"),
        ("Prod-Ire", "ACME_PRD_SPM_ALPHA", datetime(2024, 2, 3, 0, 0), "99"),
        ("Prod-Ire", "ACME_PRD_INT_ALPHA", datetime(2024, 2, 1, 12, 0), "2.5"),
        ("Prod-Ire", "ACME_DEV_INT_GAMMA", datetime(2024, 2, 2, 6, 0), "1.005"),
        ("Prod-Ire", "ADHOC_WH", datetime(2024, 2, 1, 9, 0), "50"),
        ("Nonprod-Nv", "ACME_PRD_SPM_ALPHA", datetime(2024, 2, 1, 0, 0), "100"),
    ]
    return [
        (a, i, w, t, t.replace(minute=30), Decimal(c), Decimal("0"), LOADED) for i, (a, w, t, c) in enumerate(rows)
    ]


def _catalog():
    names = [(a, i, n) for a, i, n, *_ in {(r[0], r[1], r[2]) for r in _storage()}]
    return [(a, i, n, "SYSADMIN", datetime(2023, 1, 1), None, None) for a, i, n in names]


def _folder(spark, tmp_path):
    cache = [
        ("Prod-Ire", "ACME_UAT_BETA", Decimal("3.10"), "imported", datetime(2024, 1, 1)),
        ("Prod-Ire", "ACME_PRD_ALPHA", Decimal("4.00"), "measured", datetime(2024, 1, 2)),
        ("Prod-Ire", "ACME_DEV_GAMMA", Decimal("6.00"), "zero_compressed", datetime(2024, 1, 2)),
        ("Prod-Ire", "ACME_PRD_DELTA", Decimal("7.00"), "no_snapshot", datetime(2024, 1, 2)),
        ("Nonprod-Nv", "ACME_PRD_ALPHA", Decimal("2.00"), "measured", datetime(2024, 1, 2)),
    ]
    tables = [("Prod-Ire", 100, "ACME_PRD_EPS", "PUBLIC", "T1", "BASE TABLE", "missing/t1", datetime(2023, 1, 1))]
    return write_tables(
        spark,
        str(tmp_path / "golden"),
        {
            "accounts": [("Prod-Ire", "ACC1", "aws", datetime(2020, 1, 1)), ("Nonprod-Nv", "ACC2", "aws", datetime(2020, 1, 1))],
            "database_catalog": _catalog(),
            "table_catalog": tables,
            "storage_history": _storage(),
            "warehouse_metering": _metering(),
            "ratio_cache": cache,
        },
    )


def test_ratios_from_injected_sizes(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    snap = snapshot_storage(current_storage(Tables(spark, folder).storage_history), AS_OF)
    sizes = spark.createDataFrame(
        [("Prod-Ire", "ACME_PRD_ALPHA", Decimal("500.00")), ("Prod-Ire", "ACME_DEV_GAMMA", Decimal("6.00")),
         ("Prod-Ire", "ACME_PRD_DELTA", Decimal("7.00")), ("Nonprod-Nv", "ACME_PRD_ALPHA", Decimal("2000.00"))],
        "account_key string, database_name string, size_gb decimal(18,2)",
    )
    got = {(r["account_key"], r["database_name"]): (r["ratio"], r["ratio_status"]) for r in ratio_from_sizes(sizes, snap).collect()}
    assert got == {
        ("Prod-Ire", "ACME_PRD_ALPHA"): (Decimal("4.00"), "measured"),
        ("Prod-Ire", "ACME_DEV_GAMMA"): (Decimal("6.00"), "zero_compressed"),
        ("Prod-Ire", "ACME_PRD_DELTA"): (Decimal("7.00"), "no_snapshot"),
        ("Nonprod-Nv", "ACME_PRD_ALPHA"): (Decimal("2.00"), "measured"),
    }


def test_golden_report(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    report = consolidated_report(spark, folder, as_of=AS_OF, start=date(2024, 2, 1), end=date(2024, 2, 2))
    got = sorted(
        (r["account_id"], r["customer"], r["account_type"], r["database_name"], r["avg_daily_uncompressed_gb"],
         r["avg_daily_storage_gb"], r["spm_credits"], r["int_credits"], r["cost"], r["report_date"])
        for r in report.collect()
    )
    D = Decimal
    assert got == [
        ("ACC1", "ALPHA", "PRD", "ACME_PRD_ALPHA", 440.0, D("110.00"), D("15.00"), D("2.50"), D("64.13"), AS_OF),
        ("ACC1", "BETA", "UAT", "ACME_UAT_BETA", 46.5, D("15.00"), D("0.00"), D("0.00"), D("0.35"), AS_OF),
        ("ACC1", "GAMMA", "DEV", "ACME_DEV_GAMMA", 48.0, D("8.00"), D("0.00"), D("1.01"), D("3.74"), AS_OF),
        ("ACC2", "ALPHA", "PRD", "ACME_PRD_ALPHA", 2000.0, D("1000.00"), D("100.00"), D("0.00"), D("375.00"), AS_OF),
    ]
