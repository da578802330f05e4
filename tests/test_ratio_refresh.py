"""Which cached ratios are due for a fresh measurement, on small hand-built tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from chargewise.plans.catalog_jobs import ratio_refresh_candidates
from tests.tables import write_tables

LOADED = datetime(2024, 3, 11, 1, 0)
RESTATED = datetime(2024, 3, 12, 1, 0)


def _storage():
    # Made-up usage for the test: (id, name, day, active bytes, failsafe bytes, loaded at).
    spec = [
        (1, "ACME_PRD_GROWN", date(2024, 3, 1), 100, 0, LOADED),
        (1, "ACME_PRD_GROWN", date(2024, 3, 10), 120, 10, LOADED),
        (2, "ACME_PRD_STEADY", date(2024, 2, 20), 5, 0, LOADED),  # before the measurement: not the baseline
        (2, "ACME_PRD_STEADY", date(2024, 3, 2), 100, 0, LOADED),
        (2, "ACME_PRD_STEADY", date(2024, 3, 10), 900, 0, LOADED),  # restated below, so this load is not current
        (2, "ACME_PRD_STEADY", date(2024, 3, 10), 110, 0, RESTATED),
        (2, "ACME_PRD_STEADY", date(2024, 3, 10), 110, 0, RESTATED),  # exact repeat
        (3, "ACME_PRD_FALLBACK", date(2024, 3, 1), 10, 0, LOADED),
        (3, "ACME_PRD_FALLBACK", date(2024, 3, 10), 10, 0, LOADED),
        (4, "ACME_PRD_ZERO", date(2024, 3, 1), 0, 0, LOADED),
        (4, "ACME_PRD_ZERO", date(2024, 3, 10), 50, None, LOADED),  # null failsafe: the day adds nothing
        (5, "ACME_PRD_NEWTAB", date(2024, 3, 1), 40, 0, LOADED),
        (5, "ACME_PRD_NEWTAB", date(2024, 3, 10), 40, 0, LOADED),
    ]
    return [("Prod-Ire", i, n, d, a, f, at) for i, n, d, a, f, at in spec]


def _cache():
    return [
        ("Prod-Ire", "ACME_PRD_GROWN", Decimal("2.00"), "measured", datetime(2024, 3, 1, 8, 0)),
        ("Prod-Ire", "ACME_PRD_STEADY", Decimal("3.00"), "measured", datetime(2024, 2, 25, 8, 0)),
        ("Prod-Ire", "ACME_PRD_STEADY", Decimal("9.00"), "measured", datetime(2024, 3, 5, 8, 0)),  # later copy: ignored
        ("Prod-Ire", "ACME_PRD_FALLBACK", Decimal("0.01"), "no_snapshot", datetime(2024, 3, 1, 8, 0)),
        ("Prod-Ire", "ACME_PRD_ZERO", Decimal("1.50"), "measured", datetime(2024, 3, 1, 8, 0)),
        ("Prod-Ire", "ACME_PRD_NEWTAB", Decimal("4.00"), "imported", datetime(2024, 3, 1, 8, 0)),
        ("Prod-Ire", "ACME_PRD_GONE", Decimal("5.00"), "measured", datetime(2024, 3, 1, 8, 0)),
    ]


def _tables():
    def table(i, db, created):
        return ("Prod-Ire", i, db, "PUBLIC", f"T{i}", "BASE TABLE", "tenant_contacts", created)

    return [
        table(1, "ACME_PRD_NEWTAB", datetime(2024, 1, 1)),
        table(2, "ACME_PRD_NEWTAB", datetime(2024, 3, 4)),
        table(3, "ACME_PRD_NEWTAB", datetime(2024, 3, 5)),
        table(4, "ACME_PRD_STEADY", datetime(2024, 2, 26)),  # after the first saved copy was measured
        table(5, "ACME_PRD_GROWN", datetime(2024, 3, 1, 8, 0)),  # at the measurement instant: not new
    ]


def test_refresh_reasons(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path / "data"),
        {"storage_history": _storage(), "ratio_cache": _cache(), "table_catalog": _tables()},
    )
    rows = {r["database_name"]: r for r in ratio_refresh_candidates(spark, folder).collect()}
    assert set(rows) == {"ACME_PRD_GROWN", "ACME_PRD_STEADY", "ACME_PRD_FALLBACK", "ACME_PRD_ZERO", "ACME_PRD_NEWTAB", "ACME_PRD_GONE"}

    grown = rows["ACME_PRD_GROWN"]
    assert (grown["baseline_date"], grown["baseline_bytes"], grown["current_bytes"]) == (date(2024, 3, 1), 100, 130)
    assert abs(grown["change"] - 0.3) < 1e-12
    assert (grown["new_tables"], grown["reasons"], grown["refresh"]) == (0, ["size_changed"], True)

    steady = rows["ACME_PRD_STEADY"]
    assert steady["ratio"] == Decimal("3.00")
    assert (steady["baseline_date"], steady["baseline_bytes"], steady["current_bytes"]) == (date(2024, 3, 2), 100, 110)
    assert (steady["new_tables"], steady["reasons"], steady["refresh"]) == (1, ["new_tables"], True)

    fallback = rows["ACME_PRD_FALLBACK"]
    assert (fallback["change"], fallback["reasons"], fallback["refresh"]) == (0.0, ["fallback_ratio"], True)

    zero = rows["ACME_PRD_ZERO"]
    assert (zero["baseline_bytes"], zero["current_bytes"], zero["change"]) == (0, None, None)
    assert (zero["reasons"], zero["refresh"]) == ([], False)

    newtab = rows["ACME_PRD_NEWTAB"]
    assert (newtab["new_tables"], newtab["reasons"], newtab["refresh"]) == (2, ["new_tables"], True)

    gone = rows["ACME_PRD_GONE"]
    assert (gone["baseline_date"], gone["current_bytes"], gone["reasons"], gone["refresh"]) == (None, None, [], False)
