"""Column functions: exact rounding, name parsing, periods and row text."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargewise.functions import naming, numeric, periods, rowtext


def one(spark, expr, schema="x long", rows=((1,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


@pytest.mark.parametrize(
    "num,den,expected",
    [
        (5368709, 2**30, "0.00"),  # 0.0049999998 GB stays 0.00 (no six-place pre-rounding)
        (5368710, 2**30, "0.01"),
        (15 * 2**30 * 23, 1000 * 2**30, "0.35"),  # the 0.345 tie rounds half up
        (-5368710, 2**30, "-0.01"),  # half away from zero for corrections
        (0, 2**30, "0.00"),
    ],
)
def test_round_quotient_is_exact_half_up(spark, num, den, expected):
    got = one(spark, numeric.round_quotient(F.lit(num), den))[0]["v"]
    assert got == Decimal(expected)


def test_round_quotient_null(spark):
    assert one(spark, numeric.round_quotient(F.lit(None).cast("long"), 7))[0]["v"] is None


@pytest.mark.parametrize(
    "name,customer,account_type,spm",
    [
        ("A_B_C", "C", "B", "A_B_SPM_C"),
        ("A_B", "B", "A", "A_SPM_B"),
        ("A_B_", "", "B", "A_B_SPM_"),
        ("A__C", "C", "", "A__SPM_C"),
        ("SOLO", "SOLO", None, "SPM_SOLO"),
    ],
)
def test_name_parts(spark, name, customer, account_type, spm):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(
        naming.customer_of(F.col("n")).alias("c"),
        naming.account_type_of(F.col("n")).alias("t"),
        naming.warehouse_name_for(F.col("n"), "SPM").alias("w"),
    ).first()
    assert (row["c"], row["t"], row["w"]) == (customer, account_type, spm)


@pytest.mark.parametrize("name", ["A_B_C", "A_B", "A_B_", "A__C", "SOLO", "X_Y_Z_W"])
def test_warehouse_name_round_trip(spark, name):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(naming.warehouse_name_for(F.col("n"), "INT").alias("w")).select(
        naming.database_of_warehouse(F.col("w")).alias("back"), naming.billed_class_of_warehouse(F.col("w")).alias("cls")
    ).first()
    assert row["back"] == name and row["cls"] == "INT"


@pytest.mark.parametrize(
    "key,env,region,prefix",
    [("nonprod-nv", "Nonprod", "Nv", "Nonprod_Nv"), ("lab-syd-east", "Lab", "Syd", "Lab_Syd"), ("Solo", "Solo", None, None)],
)
def test_account_key_parts(spark, key, env, region, prefix):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(
        naming.account_environment(F.col("k")).alias("e"),
        naming.account_region(F.col("k")).alias("r"),
        naming.cache_prefix(F.col("k")).alias("p"),
    ).first()
    assert (row["e"], row["r"], row["p"]) == (env, region, prefix)


@pytest.mark.parametrize(
    "mode,as_of,start,end,days,legacy",
    [
        ("W", date(2024, 2, 7), date(2024, 1, 29), date(2024, 2, 4), 7, -24),
        ("W", date(2024, 2, 4), date(2024, 1, 22), date(2024, 1, 28), 7, 7),
        ("W", date(2024, 1, 1), date(2023, 12, 25), date(2023, 12, 31), 7, 7),
        ("M", date(2024, 2, 7), date(2024, 1, 1), date(2024, 1, 31), 31, 31),
        ("M", date(2024, 3, 31), date(2024, 2, 1), date(2024, 2, 29), 29, 29),
    ],
)
def test_periods(spark, mode, as_of, start, end, days, legacy):
    p = periods.resolve_period(mode, as_of)
    assert (p.start, p.end, p.days, p.legacy_days) == (start, end, days, legacy)
    df = spark.createDataFrame([(as_of,)], "d date")
    col_start = periods.previous_week_start(F.col("d")) if mode == "W" else periods.previous_month_start(F.col("d"))
    assert df.select(col_start.alias("s")).first()["s"] == start


def test_custom_periods_and_legacy_zero():
    p = periods.custom_period("2024-1-15", "2024-02-14")
    assert (p.days, p.legacy_days) == (31, None)
    assert periods.custom_period("2024-01-01", "2024-03-31").legacy_days == 31
    with pytest.raises(ValueError):
        periods.custom_period("2024/01/01", "2024-01-02")
    with pytest.raises(ValueError):
        periods.custom_period("2024-01-05", "2024-01-02")


def test_parse_ymd_column(spark):
    rows = [("2026-4-18",), ("2026/07/14",), (None,), ("2026-02-30",), (" 2026-06-01 ",)]
    got = [r["v"] for r in spark.createDataFrame(rows, "s string").select(periods.parse_ymd(F.col("s")).alias("v")).collect()]
    assert got == [date(2026, 4, 18), None, None, None, date(2026, 6, 1)]


def test_row_text_cases(spark):
    # Made-up rows for the test, covering nulls, the deleted word, quotes and non-ASCII text.
    rows = [(1, "ab", True), (22, None, False), (3, "undefined", None), (4, 'é"', True)]
    df = spark.createDataFrame(rows, "i int, s string, b boolean")
    got = df.select(rowtext.row_text(df.schema).alias("t"), rowtext.row_text_length(df.schema).alias("n")).collect()
    assert [(r["t"], r["n"]) for r in got] == [
        ('[1,"ab",true]', 12),
        ("[22,,false]", 10),
        ('[3,"",]', 6),
        ('[4,"é\\"",true]', 13),
    ]


def test_row_text_nested_types(spark):
    # Made-up nested row for the test.
    df = spark.createDataFrame(
        [(["a", None], {"k": 1}, (1, "x"), bytearray(b"\xee\xee\xee"))],
        "tags array<string>, m map<string,int>, st struct<a:int,b:string>, raw binary",
    )
    text = df.select(rowtext.row_text(df.schema).alias("t")).first()["t"]
    assert text == '[["a",null],{"k":1},{"a":1,"b":"x"},"7u7u"]'


def _half_up(num: int, den: int) -> Decimal:
    from decimal import ROUND_HALF_UP, localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        return (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_round_quotient_matches_decimal_half_up(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Quotients inside the decimal(18,2) result (below 10**16 in magnitude); beyond it ANSI mode raises.
    pairs = st.integers(1, 2**40).flatmap(
        lambda den: st.tuples(st.integers(-min(2**62, den * 10**15), min(2**62, den * 10**15)), st.just(den))
    )

    @settings(max_examples=15, deadline=None)
    @given(st.lists(pairs, min_size=1, max_size=40))
    def check(batch):
        rows = spark.createDataFrame(batch, "num long, den long").select(
            "num", "den", numeric.round_quotient(F.col("num"), F.col("den")).alias("v")
        )
        for r in rows.collect():
            assert r["v"] == _half_up(r["num"], r["den"]), (r["num"], r["den"])

    check()
