"""Jobs without reference SQL: approximations against exact values, fits against brute force,
and the legacy ratio files as an exact round trip."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargewise.functions.rowtext import row_text_length
from chargewise.plans.analytics import _full_months, database_usage_clusters, monthly_credit_forecast, usage_profiles
from chargewise.plans.legacy_files import exported_files, imported_ratios
from chargewise.plans.sizing_jobs import sampled_table_size_estimate
from chargewise.plans.sql_parts import warehouse_name_sql
from chargewise.plans.storage_jobs import load_delay_percentiles
from chargewise.sources.ratio_cache import effective_ratios
from chargewise.sources.tables import Tables
from chargewise.sources.user_tables import open_user_table
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} not present")
    return path


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("warehouse_metering", "storage_history", "database_catalog"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(values, v, q, accuracy):
    """``v`` is a value of the group whose rank is within the sketch's error of ``q``."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    slack = n / accuracy + 1
    return v in values and below <= q * n + slack and at_or_below >= q * n - slack


@pytest.mark.parametrize("name", FOLDERS)
def test_load_delay_percentiles_rank_error(spark, name):
    folder = _folder(name)
    sql = """
    SELECT 'storage', usage_date, (epoch_us(loaded_at) - epoch_us(CAST(usage_date + 1 AS TIMESTAMP))) / 3.6e9 FROM storage_history
    UNION ALL
    SELECT 'metering', CAST(start_time AS DATE), (epoch_us(loaded_at) - epoch_us(end_time)) / 3.6e9 FROM warehouse_metering"""
    groups = {}
    for feed, day, delay in _duck(folder, sql):
        groups.setdefault((feed, day), []).append(delay)
    rows = load_delay_percentiles(spark, folder).collect()
    assert {(r["feed"], r["day"]) for r in rows} == set(groups)
    for r in rows:
        raw = groups[(r["feed"], r["day"])]
        values = [v for v in raw if v is not None]
        assert r["rows"] == len(raw)
        if not values:
            assert r["p50_hours"] is None and r["max_hours"] is None
            continue
        assert math.isclose(r["max_hours"], max(values), rel_tol=1e-12, abs_tol=1e-9)
        for col, q in (("p50_hours", 0.5), ("p99_hours", 0.99)):
            close = min(values, key=lambda v: abs(v - r[col]))
            assert math.isclose(close, r[col], rel_tol=1e-12, abs_tol=1e-9)
            assert _rank_ok(values, close, q, 10000), (r, col)


@pytest.mark.parametrize("name", FOLDERS)
def test_monthly_credit_forecast_equals_least_squares(spark, name):
    folder = _folder(name)
    lo, hi = _duck(folder, "SELECT min(start_time), max(start_time) FROM warehouse_metering")[0]
    months = _full_months(lo.date(), hi.date())
    assert months is not None
    next_month = (months[1] + timedelta(days=32)).replace(day=1)
    spm, intw = warehouse_name_sql("n.database_name", "SPM"), warehouse_name_sql("n.database_name", "INT")
    monthly = _duck(
        folder,
        f"""WITH d AS (SELECT DISTINCT * FROM warehouse_metering),
        names AS (SELECT DISTINCT account_key, database_name FROM database_catalog)
        SELECT n.account_key, n.database_name, CAST(date_trunc('month', d.start_time) AS DATE) AS month,
               coalesce(sum(d.credits_used), 0)
        FROM names n JOIN d ON d.account_key = n.account_key AND d.warehouse_name IN ({spm}, {intw})
        GROUP BY ALL""",
    )
    points = {}
    for a, db, month, credits in monthly:
        if months[0] <= month <= months[1]:
            x = (month.year - next_month.year) * 12 + (month.month - next_month.month)
            points.setdefault((a, db), []).append((float(x), float(credits)))
    got = {(r["account_key"], r["database_name"]): r for r in monthly_credit_forecast(spark, folder).collect()}
    assert set(got) == set(points)
    for key, pts in points.items():
        r = got[key]
        # Months without metering after the first metered one count as zero.
        credits = dict(pts)
        pts = [(x, credits.get(x, 0.0)) for x in np.arange(min(credits), 0.0)]
        xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
        assert r["months"] == len(pts) and r["forecast_month"] == next_month
        assert math.isclose(r["mean_credits"], ys.mean(), rel_tol=1e-9, abs_tol=1e-9)
        if len(pts) >= 3 and xs.var() > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            assert r["method"] == "linear_trend"
            assert math.isclose(r["slope_per_month"], slope, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r["forecast_credits"], max(intercept, 0.0), rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert r["method"] == "mean" and math.isclose(r["forecast_credits"], ys.mean(), rel_tol=1e-9, abs_tol=1e-9)


def test_usage_clusters_assign_each_database_to_its_nearest_centre(spark):
    folder = _folder("sf0.01")
    clusters = database_usage_clusters(spark, folder, k=4).toPandas()
    profiles = usage_profiles(spark, folder).toPandas()
    assert len(clusters) == len(profiles)
    assert not clusters.duplicated(["account_key", "database_name"]).any()
    assert set(clusters["cluster"]) <= set(range(4))
    feats = pd.DataFrame(
        {
            "s": np.log1p(clusters["avg_storage_gb"].clip(lower=0)),
            "c": np.log1p(clusters["avg_daily_credits"].clip(lower=0)),
            "g": np.arcsinh(clusters["storage_growth"]),
            "a": clusters["active_days_share"],
        }
    ).astype(float)
    std = feats.std(ddof=1).replace(0, 1.0)
    z = ((feats - feats.mean()) / std).fillna(0.0).to_numpy()
    centres = {c: z[clusters["cluster"].to_numpy() == c].mean(axis=0) for c in set(clusters["cluster"])}
    for i, c in enumerate(clusters["cluster"]):
        dists = {k: float(((z[i] - v) ** 2).sum()) for k, v in centres.items()}
        assert dists[c] <= min(dists.values()) + 1e-6
    again = database_usage_clusters(spark, folder, k=4).toPandas()
    assert clusters.sort_values(["account_key", "database_name"])["cluster"].tolist() == again.sort_values(
        ["account_key", "database_name"]
    )["cluster"].tolist()


@pytest.mark.parametrize("name", FOLDERS)
def test_ratio_files_round_trip(spark, name):
    folder = _folder(name)
    t = Tables(spark, folder)
    files = exported_files(t.ratio_cache).select(
        F.lit("host-1").alias("host"), "file_name", F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz").alias("saved_at"), "content"
    )
    rows, rejected = imported_ratios(files, t.accounts)
    assert rejected.count() == 0
    expected = effective_ratios(t.ratio_cache).where(F.col("ratio").isNotNull()).join(t.accounts.select("account_key"), "account_key", "left_semi")
    key = ["account_key", "database_name", "ratio"]
    assert sorted(tuple(r) for r in rows.select(*key).collect()) == sorted(tuple(r) for r in expected.select(*key).collect())


def _exact_text_bytes(spark, folder, location):
    df, _ = open_user_table(spark, folder, location)
    return df.agg(F.sum(row_text_length(df.schema).cast("long")), F.count(F.lit(1))).first()


def test_sampled_estimate_exact_when_whole_and_close_when_sampled(spark):
    folder = _folder("sf0.01")
    whole = {r["location"]: r for r in sampled_table_size_estimate(spark, folder).collect()}
    sampled = {r["location"]: r for r in sampled_table_size_estimate(spark, folder, target_rows=400).collect()}
    assert set(whole) == set(sampled) and whole
    for location, r in whole.items():
        chars, n = _exact_text_bytes(spark, folder, location)
        assert r["total_rows"] == n
        if n <= 20000:
            assert r["table_bytes"] == (float(chars) if n else None)
        if n >= 4000:
            # Held out: about 400 of the table's rows predict the whole table's text size.
            assert abs(sampled[location]["table_bytes"] - chars) <= 0.15 * chars, location
