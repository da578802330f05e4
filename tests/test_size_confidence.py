"""Random samples that don't depend on how a table is stored, and intervals that hold its size."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargewise.functions.rowtext import row_text_length
from chargewise.plans import size_confidence
from chargewise.plans.size_confidence import drawn_rows, size_interval


def interval(table, seed: int = 1):
    return size_interval(table, table.count(), 100, seed).first()


def test_intervals_hold_the_size(spark, monkeypatch):
    monkeypatch.setattr(size_confidence, "_COPIES_AT_ONCE", 7)
    # Half of the rows are copies of two long ones.
    table = spark.range(4000).selectExpr("IF(id < 2000, id, id % 2) AS id", "repeat('x', int(IF(id < 2000, id % 90, 300 + id % 2))) AS word").cache()
    exact = table.agg(F.sum(row_text_length(table.schema))).first()[0]
    first = interval(table)
    assert first == interval(table.repartition(5).orderBy(F.desc("word")))
    assert drawn_rows(table, 4000, 100).count() == 100
    held = [row.low_bytes <= exact <= row.high_bytes for row in (interval(table, seed) for seed in range(12))]
    assert sum(held) >= 10
    assert 0.6 * 0.392 * 4000 * 140 < first.high_bytes - first.low_bytes < 1.5 * 0.392 * 4000 * 140  # rows deviate by about 140


def test_small_and_empty_tables(spark):
    small = spark.range(60).selectExpr("id % 3 AS id", "map('k', id % 3) AS cells")
    exact = small.agg(F.sum(row_text_length(small.schema)).cast("double")).first()[0]
    row = interval(small)
    assert (row.total_rows, row.table_bytes, row.low_bytes, row.high_bytes) == (60, exact, exact, exact)
    assert tuple(interval(small.limit(0))) == (0, None, None, None)
