"""Only tables that can't be read are rejected; a failing cluster stops or repeats the job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargewise.operators import sizing
from chargewise.plans.measure import MeasurementStopped, measure_ratios
from chargewise.plans.common import inputs, params_for
from chargewise.session import new_state_dir
from chargewise.sources.ratio_cache import RatioCache
from chargewise.sources.user_tables import open_user_table


@pytest.fixture
def folder(spark, tmp_path):
    """Two good tables, and made-up broken ones: a folder without files, text instead of Parquet, a damaged end of one file."""
    for name in ("good", "fine", "damaged"):
        spark.range(50).selectExpr("id", "uuid() AS word").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    os.makedirs(tmp_path / "bare.parquet")
    (tmp_path / "text.parquet").write_text("not a table" * 20)
    second = sorted((tmp_path / "damaged.parquet").glob("part-*.parquet"))[1]
    (tmp_path / "damaged.parquet" / f".{second.name}.crc").unlink()
    second.write_bytes(second.read_bytes()[:-6])
    return str(tmp_path)


def test_unreadable_tables_are_named_and_the_others_sized(spark, folder):
    names = ["good", "fine", "damaged", "bare", "text", "nowhere"]
    rows = {r.location: r for r in sizing.location_sizes(spark, folder, names).collect()}
    assert {name for name in names if rows[name].readable} == {"good", "fine"}
    assert rows["good"].total_rows == rows["fine"].sample_rows == 50
    assert "FAILED_READ_FILE" in rows["damaged"].error and rows["nowhere"].error == "not_found"


def failing(spark, monkeypatch, times: int):
    """The table ``fine`` fails for a reason of its own making the first ``times`` times that it is read."""
    tries = []

    def opened(session, data_dir, location, schema=None):
        frame, reason = open_user_table(session, data_dir, location, schema)
        if location == "fine":
            tries.append(location)
            if len(tries) <= times:
                frame = frame.withColumn("word", F.raise_error(F.lit("the cluster is out of order")).cast("string"))
        return frame, reason

    monkeypatch.setattr(sizing, "open_user_table", opened)
    return tries


def test_a_passing_failure_repeats_the_job(spark, folder, monkeypatch):
    tries = failing(spark, monkeypatch, 2)
    rows = sizing.location_sizes(spark, folder, ["good", "fine"]).collect()
    assert len(tries) == 3 and [r.readable for r in rows] == [True, True]


def test_a_lasting_failure_of_the_cluster_rejects_nothing(spark, folder, monkeypatch):
    failing(spark, monkeypatch, 100)
    with pytest.raises(PySparkException, match="out of order"):
        sizing.location_sizes(spark, folder, ["good", "fine"])


def test_a_restart_tries_unreadable_tables_again(spark, sf0001, monkeypatch):
    tables = inputs(spark, sf0001)
    state = new_state_dir(spark, "test-restart")
    cache = RatioCache(spark, tables.ratio_cache, f"{state}/cache")
    missing = lambda session, data_dir, location, schema=None: (None, "not_found")
    with monkeypatch.context() as patch:
        patch.setattr(sizing, "open_user_table", missing)
        with pytest.raises(MeasurementStopped):
            measure_ratios(spark, tables, params_for(tables), cache, f"{state}/run", batches=4, stop_after=3)
    resumed = measure_ratios(spark, tables, params_for(tables), cache, f"{state}/run", batches=4)
    other = RatioCache(spark, tables.ratio_cache, f"{state}/other")
    whole = measure_ratios(spark, tables, params_for(tables), other, f"{state}/whole")
    key = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    assert key(resumed.ratios) == key(whole.ratios) and resumed.ratios.count() > 0
    assert key(resumed.rejects) == key(whole.rejects)
