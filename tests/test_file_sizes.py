"""Sizes kept file by file equal a full measurement after any change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chargewise.functions.rowtext import row_text_length
from chargewise.plans import file_sizes
from chargewise.plans.file_sizes import update_table_size


def write_file(spark, folder, name: str, first: int, last: int) -> None:
    """One Parquet file of made-up rows under the given name."""
    staged = f"{folder}-{name}-{first}-{last}"
    spark.range(first, last).selectExpr("id", "repeat('é', int(id % 7)) AS word").coalesce(1).write.parquet(staged)
    part = next(file for file in os.listdir(staged) if file.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{staged}/{part}", f"{folder}/{name}.parquet")


def full_size(spark, folder) -> tuple:
    table = spark.read.parquet(folder)
    return table.agg(F.count("*"), F.coalesce(F.sum(row_text_length(table.schema)), F.lit(0)).cast("double")).first()


def test_only_changed_files_are_read(spark, tmp_path):
    folder, state = str(tmp_path / "a+table of é"), str(tmp_path / "sizes")

    def update(**options) -> tuple:
        row = update_table_size(spark, folder, state, **options).first()
        assert (row.total_rows, row.table_bytes) == tuple(full_size(spark, folder))
        return row.files, row.files_read

    for number in range(4):
        write_file(spark, folder, f"f{number}", 10 * number, 10 * number + 10)
    write_file(spark, folder, "empty", 0, 0)
    assert update(files_per_job=2) == (5, 5)
    assert update() == (5, 0)
    write_file(spark, folder, "f1", 500, 520)  # new content under an old name
    write_file(spark, folder, "f9", 0, 10)  # the rows of another file once more
    os.remove(f"{folder}/f2.parquet")
    assert update() == (5, 2)
    assert update() == (5, 0)
    os.remove(f"{folder}/f0.parquet")
    assert update() == (4, 0)


def test_a_stopped_run_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    folder, state = str(tmp_path / "a+table of é"), str(tmp_path / "sizes")
    for number in range(5):
        write_file(spark, folder, f"f{number}", 10 * number, 10 * number + 10)
    measure, calls = file_sizes._file_sizes, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return measure(*args)

    monkeypatch.setattr(file_sizes, "_file_sizes", stopping)
    with pytest.raises(KeyboardInterrupt):
        update_table_size(spark, folder, state, files_per_job=2)
    row = update_table_size(spark, folder, state, files_per_job=2).first()
    assert tuple(row) == (*full_size(spark, folder), 5, 1)
