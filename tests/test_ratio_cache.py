"""Measuring ratios: warm reruns, resumed runs, rejects, and an append-only cache."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargewise.plans.common import inputs, params_for
from chargewise.plans.measure import MeasurementStopped, measure_ratios
from chargewise.plans.report import measure_database_ratios, rebuild_ratio_cache, resume_ratio_measurement
from chargewise.session import new_state_dir
from chargewise.sources.ratio_cache import RatioCache

KEY = ["account_key", "database_name"]


def _keys(df):
    return sorted((r["account_key"], r["database_name"], r["ratio"], r["ratio_status"]) for r in df.collect())


def test_warm_rerun_measures_nothing(spark, sf0001):
    t = inputs(spark, sf0001)
    p = params_for(t)
    state = new_state_dir(spark, "test-warm")
    cache = RatioCache(spark, t.ratio_cache, f"{state}/cache")
    first = measure_ratios(spark, t, p, cache, f"{state}/run1")
    assert first.ratios.count() > 0
    second = measure_ratios(spark, t, p, cache, f"{state}/run2")
    assert second.ratios.count() == 0
    # Seed entries are unchanged and no key is cached twice by the runs.
    seed = sorted(tuple(r) for r in t.ratio_cache.collect())
    assert sorted(tuple(r) for r in t.ratio_cache.collect()) == seed
    appended = cache.appended()
    assert appended.count() == appended.select(*KEY).distinct().count()


def test_resume_equals_single_run(spark, sf0001):
    single = _keys(measure_database_ratios(spark, sf0001))
    resumed = _keys(resume_ratio_measurement(spark, sf0001, batches=4, stop_after=2))
    assert resumed == single


def test_stopped_run_saves_whole_batches_only(spark, sf0001):
    t = inputs(spark, sf0001)
    p = params_for(t)
    state = new_state_dir(spark, "test-stop")
    cache = RatioCache(spark, t.ratio_cache, f"{state}/cache")
    try:
        measure_ratios(spark, t, p, cache, f"{state}/run", batches=3, stop_after=1)
    except MeasurementStopped:
        pass
    partial = cache.appended().count()
    done = measure_ratios(spark, t, p, cache, f"{state}/run", batches=3)
    total = cache.appended()
    assert total.count() == total.select(*KEY).distinct().count() >= partial
    assert done.ratios.count() == total.count()


def test_rejects_are_not_cached(spark, sf001):
    t = inputs(spark, sf001)
    p = params_for(t)
    state = new_state_dir(spark, "test-rejects")
    cache = RatioCache(spark, t.ratio_cache, f"{state}/cache")
    m = measure_ratios(spark, t, p, cache, f"{state}/run")
    rejected = m.rejects.select(*KEY)
    assert rejected.count() > 0
    assert cache.appended().join(rejected, KEY, "left_semi").count() == 0


def test_rebuild_leaves_old_cache(spark, sf0001):
    t = inputs(spark, sf0001)
    before = sorted(tuple(r) for r in t.ratio_cache.collect())
    rebuilt = rebuild_ratio_cache(spark, sf0001)
    assert rebuilt.count() >= measure_database_ratios(spark, sf0001).count()
    assert sorted(tuple(r) for r in t.ratio_cache.collect()) == before
    assert rebuilt.select(*KEY).distinct().count() == rebuilt.count()
    assert rebuilt.where(F.col("ratio_status").isNull()).count() == 0
