"""Close names equal those that comparing all pairs finds."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from chargewise.operators.name_matching import close_names
from chargewise.plans.warehouse_names import stray_warehouse_matches
from chargewise.schemas import DATABASE_CATALOG, WAREHOUSE_METERING


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain(name: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in name.strip(" "))


def test_no_close_pair_is_missing(spark):
    draw = random.Random(4)
    names = ["", " ", "a", "É_x", "é_x", None]
    names += ["".join(draw.choice("abÀ_B ") for _ in range(draw.randint(1, 9))) for _ in range(150)]
    left = [(draw.choice("xy"), name) for name in names]
    right = [(draw.choice(["x", "y", None]), name) for name in names[::-1]]
    for distance in (1, 2):
        found = close_names(
            spark.createDataFrame(left, "account string, name string"), spark.createDataFrame(right, "account string, other string"),
            "account", "name", "other", distance,
        )
        expected = {
            (account, a, b, edit_distance(plain(a), plain(b)))
            for account, a in left for other, b in right
            if account == other and a is not None and b is not None and edit_distance(plain(a), plain(b)) <= distance
        }
        got = [tuple(row) for row in found.collect()]
        assert len(got) == len(set(got)) > 100 and set(got) == expected


def test_remainders_are_never_broadcast(spark):
    names = spark.createDataFrame([("x", "ABCD")], "account string, name string")
    plan = close_names(names, names.withColumnRenamed("name", "other"), "account", "name", "other")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_credits_of_misspelled_warehouses(spark):
    at = datetime(2024, 1, 1)

    def used(name: str, credits: str | None) -> tuple:
        return ("Prod-Ire", 1, name, at, at, credits and Decimal(credits), None, at)

    # Made-up warehouses: one is spelled right, one is of another kind.
    rows = [used("ACME_PRD_SPM_ALPHA", "9"), used("acme_PRD_SMP_ALPHA", "1.5"), used("acme_PRD_SMP_ALPHA", "1.5"), used("ETL_LOADER", "3"), used("ACME_PRD_INT_ALPH ", None)]
    catalog = [("Prod-Ire", 1, "ACME_PRD_ALPHA", None, at, None, None), ("Prod-Ire", 2, "ACME_PRD_ALPHA", None, at, None, None)]
    found = stray_warehouse_matches(spark.createDataFrame(rows, WAREHOUSE_METERING), spark.createDataFrame(catalog, DATABASE_CATALOG))
    assert sorted(map(tuple, found.collect())) == [
        ("Prod-Ire", "ACME_PRD_INT_ALPH ", "ACME_PRD_INT_ALPHA", "ACME_PRD_ALPHA", 1, Decimal("0E-9")),
        ("Prod-Ire", "acme_PRD_SMP_ALPHA", "ACME_PRD_SPM_ALPHA", "ACME_PRD_ALPHA", 2, Decimal("1.500000000")),
    ]
