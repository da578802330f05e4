"""Writing small input tables, built by a test, into a data folder."""

from __future__ import annotations

import os

from chargewise.schemas import INPUT_SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table with its declared schema; tables not given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
