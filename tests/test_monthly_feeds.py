"""Usage feeds stored by month: repeated loads, untouched months, and reads of a period; logged sizes."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime

import pytest
from chargewise.plans.size_history import table_size_history
from chargewise.schemas import REPORT, SIZE_LOG
from chargewise.sources.report_csv import read_csv, write_csv
from chargewise.sources.user_tables import open_user_table
from tests.tables import write_tables


def _row(day):
    return ("a", 1, "P_T_X", day, 5, 5, datetime(2026, 6, 1))


def _files(store, month):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{store}/storage_history/usage_month={month}/*.parquet")}


def test_size_history_logs_present_sizes_and_errors(spark, tmp_path):
    created = datetime(2026, 1, 1)
    listed = [("a", i, "P_T_X", "PUBLIC", f"t{i}", "BASE TABLE", loc, created) for i, loc in enumerate(["accounts", "gone"])]
    log = [("accounts", datetime(2026, 3, 4), 10, 5, 2**29, None), ("gone", datetime(2026, 3, 5), 0, 0, 0, None)]
    folder = write_tables(
        spark,
        str(tmp_path / "data"),
        {"table_catalog": listed, "size_log": log, "storage_history": [_row(date(2026, 3, d)) for d in (4, 5)]},
    )
    state = str(tmp_path / "state")
    for run in (1, 2):
        rows = {r["usage_date"].day: (r["tables"], r["uncompressed_gb"]) for r in table_size_history(spark, folder, state).collect()}
        assert rows == {4: (2, None), 5: (2, 1)}
        logged = spark.read.schema(SIZE_LOG).parquet(f"{state}/size_log")
        assert sorted((r["location"], r["error"]) for r in logged.collect()) == sorted([("accounts", None), ("gone", "not_found")] * run)


def test_user_tables_by_name_and_format(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (2, None)], "id int, label string")
    rows.write.orc(str(tmp_path / "orc"))
    rows.write.json(str(tmp_path / "json"))
    rows.createOrReplaceTempView("known_table")
    places = {"table:known_table": None, f"orc:{tmp_path}/orc": None, f"json:{tmp_path}/json": "id int, label string"}
    for location, schema in places.items():
        table, reason = open_user_table(spark, str(tmp_path), location, schema)
        assert reason is None
        assert table.schema == rows.schema
        assert table.exceptAll(rows).count() == 0 and table.count() == 2
    assert open_user_table(spark, str(tmp_path), "table:unknown_table") == (None, "not_found")
    assert open_user_table(spark, str(tmp_path), f"orc:{tmp_path}/none") == (None, "not_found")
    assert open_user_table(spark, str(tmp_path), "../elsewhere") == (None, "outside_data_folder")


def test_report_file_takes_other_headers(spark, tmp_path):
    report = spark.createDataFrame([(date(2026, 3, 1), "A1", "X", "T", "P_T_X", 1.5, None, None, None, None)], REPORT)
    path = write_csv(spark, report, str(tmp_path / "csv"), names={"account_id": "ACCOUNT", "cost": "MONTHLY_COST"})
    with open(path) as f:
        header = f.readline().strip().split(",")
    assert (header[1], header[-1]) == ("ACCOUNT", "MONTHLY_COST")
    assert read_csv(spark, path).collect() == report.collect()
