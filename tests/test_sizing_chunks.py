"""Sizing many locations chunk by chunk gives the same rows as one plan."""

from __future__ import annotations

import os

from chargewise.operators import sizing
from chargewise.operators.sizing import distinct_locations, location_chunks, location_sizes
from chargewise.sources.tables import Tables
from tests.conftest import data_root


def test_location_chunks_cover_each_location_once():
    chunks = location_chunks(["b", "a", "c", "a", "d", "e"], 2)
    assert chunks == [["a", "b"], ["c", "d"], ["e"]]
    assert location_chunks([], 2) == []


def test_chunked_sizes_equal_one_plan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    locations = distinct_locations(Tables(spark, folder).table_catalog) + ["no_such_table", "../outside"]
    one = sorted(tuple(r) for r in location_sizes(spark, folder, locations).collect())
    chunked = sorted(tuple(r) for r in location_sizes(spark, folder, locations, per_job=1).collect())
    assert one == chunked
    assert len(one) == len(set(locations))
    assert {r[0]: r[1] for r in one}["no_such_table"] is False


def test_first_rows_by_groups_of_partitions(spark, monkeypatch):
    table = spark.range(3000).selectExpr("IF(id % 9 = 0, NULL, id % 50) AS a", "map('k', id) AS b", "id AS c").repartition(20)
    plain = sizing.first_rows(table, 400).collect()
    monkeypatch.setattr(sizing, "SCAN_GROUPS", 3)
    assert sizing.first_rows(table, 400).collect() == plain and len(plain) == 400
