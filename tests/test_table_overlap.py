"""Overlaps from sketches against exact ones."""

from __future__ import annotations

from itertools import combinations

import pytest

from chargewise.plans import table_overlap
from chargewise.plans.table_overlap import overlapping_tables


@pytest.mark.parametrize("sketch", [512, 16_384])
def test_overlaps_match_exact_ones(spark, monkeypatch, sketch):
    monkeypatch.setattr(table_overlap, "SKETCH_ROWS", sketch)
    spans = {"a": (0, 4000), "b": (0, 4000), "c": (400, 4000), "d": (1900, 4000), "e": (3000, 4000), "f": (0, 3), "g": (0, 2), "z": (5, 5), "y": (5, 5)}
    tables = {name: spark.range(*span).selectExpr("IF(id = 7, NULL, id) AS id", "map('k', id) AS cells") for name, span in spans.items()}
    tables["b"] = tables["b"].unionByName(tables["b"].limit(50)).repartition(3).select("cells", "id")  # repeated rows, other order
    tables["other"] = tables["a"].withColumnRenamed("id", "number")
    tables["text"] = tables["a"].selectExpr("CAST(id AS string) AS id", "cells")
    found = {(row.table_a, row.table_b): row for row in overlapping_tables(spark, tables).collect()}
    for a, b in combinations(sorted(spans), 2):
        first, second = set(range(*spans[a])), set(range(*spans[b]))
        exact = len(first & second) / max(len(first | second), 1)
        if exact >= 0.53:
            assert found[a, b].overlap == pytest.approx(exact, rel=0.15 if sketch == 512 else 1e-12)
            assert found[a, b].identical == (exact == 1)
        elif exact < 0.45:
            assert (a, b) not in found
    assert not [pair for pair in found if "other" in pair or "text" in pair]
