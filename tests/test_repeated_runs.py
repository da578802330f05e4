"""Jobs run twice on the same folders: one current report file, one growing cache, one file for accounts that share it."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from chargewise.plans.legacy_files import export_ratio_files
from chargewise.plans.report import write_report_csv
from chargewise.plans.runs import scheduled_report_runs
from chargewise.schemas import RATIO_CACHE
from tests.tables import write_tables
from tests.test_scheduled_runs import _folder, _rows


def test_second_report_replaces_the_file(spark, tmp_path):
    folder, state, path = _folder(spark, tmp_path), str(tmp_path / "state"), tmp_path / "out" / "report.csv"
    first = write_report_csv(spark, folder, state_dir=state, csv_path=str(path)).collect()
    second = write_report_csv(spark, folder, deny_list=["ACME_PRD_ALPHA"], all_databases=False, state_dir=state, csv_path=str(path)).collect()
    assert 0 < len(second) < len(first)
    assert [file.name for file in path.parent.iterdir() if file.suffix != ".crc"] == ["report.csv"]
    lines = path.read_text().splitlines()
    assert len(lines) == len(second) + 1 and lines[0].startswith("report_date,account_id,")
    with pytest.raises(IsADirectoryError):
        write_report_csv(spark, folder, state_dir=state, csv_path=str(path.parent))


def test_second_schedule_keeps_measured_ratios(spark, tmp_path):
    folder, state = _folder(spark, tmp_path), str(tmp_path / "state")
    first = _rows(scheduled_report_runs(spark, folder, state_dir=state))
    saved = sorted(map(tuple, spark.read.schema(RATIO_CACHE).parquet(f"{state}/ratio_cache").collect()))
    second = _rows(scheduled_report_runs(spark, folder, state_dir=state))
    assert saved and saved == sorted(map(tuple, spark.read.schema(RATIO_CACHE).parquet(f"{state}/ratio_cache").collect()))
    # The first run of the second schedule may use what the later runs of the first one measured.
    assert set(first) <= set(second) and {row for row in second if row[0] > 1} == {row for row in first if row[0] > 1}


def test_accounts_with_the_same_file_name_share_one_file(spark, tmp_path):
    seen = datetime(2024, 1, 1)
    rows = [
        ("lab-syd-west", "A_B_C", Decimal("1.50"), "measured", seen),
        ("lab-syd-east", "A_B_C", Decimal("2.00"), "measured", seen),
        ("lab-syd-west", "A_B_D", Decimal("3.00"), "measured", seen),
        ("prod-ire", "A_B_C", Decimal("4.00"), "measured", seen),
        ("lonely", "A_B_C", Decimal("5.00"), "measured", seen),
    ]
    folder, state = write_tables(spark, str(tmp_path / "data"), {"ratio_cache": rows}), tmp_path / "state"
    exported = {row.account_key: row for row in export_ratio_files(spark, folder, str(state)).collect()}
    assert {key: row.entries for key, row in exported.items()} == {"lab-syd-west": 2, "lab-syd-east": 1, "prod-ire": 1}
    assert json.loads(exported["lab-syd-west"].content) == {"Lab_Syd_A_B_C": 1.5, "Lab_Syd_A_B_D": 3.0}
    files = {file.name: json.loads(file.read_text()) for file in state.glob("run-*/files/dbratiofile*")}
    assert files == {
        "dbratiofileLab_Syd": {"Lab_Syd_A_B_C": 2.0, "Lab_Syd_A_B_D": 3.0},
        "dbratiofileProd_Ire": {"Prod_Ire_A_B_C": 4.0},
    }
