import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.functions import (
    concat_strict,
    day_week,
    ieee_divide,
    pad_left,
    paste,
    round_half_even,
    split_week_key,
    strict_sum,
    trim_to_null,
    week_key_text,
)
from epiframe.functions.numeric import round_half_even_py


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_week_key_split(spark):
    year, kw = split_week_key("d")
    assert spark.createDataFrame([(202105,)], "d int").select(year, kw).first() == (2021, 5)


def test_day_week_counts_from_first_january(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 7), dt.date(2021, 1, 8), dt.date(2021, 12, 31)]
    assert _one(spark, day_week("d"), [(d,) for d in days], "d date") == [1, 1, 2, 53]
    assert _one(spark, week_key_text(F.year("d"), day_week("d")), [(days[0],)], "d date") == ["202101"]


def test_ieee_divide(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 0.0), (float("nan"), 0.0), (3.0, 2.0)]
    got = _one(spark, ieee_divide("a", "b"), rows, "a double, b double")
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and math.isnan(got[4]) and got[5] == 1.5


def test_round_half_even_examples(spark):
    cases = {
        0: [(2.5, 2.0), (7.5, 8.0), (8.5, 8.0), (-2.5, -2.0)],
        1: [(0.15, 0.1), (0.25, 0.2), (0.35, 0.3)],
        2: [(2.675, 2.67), (3.125, 3.12)],
    }
    for digits, pairs in cases.items():
        got = _one(spark, round_half_even("x", digits), [(x,) for x, _ in pairs], "x double")
        assert got == [want for _, want in pairs]
    special = _one(spark, round_half_even("x", 2), [(math.inf,), (math.nan,), (None,)], "x double")
    assert special[0] == math.inf and math.isnan(special[1]) and special[2] is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_round_half_even_matches_exact_rational_rounding(spark, values):
    values = values + [v / 1000 for v in range(-3000, 3000, 5)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", *[round_half_even("x", d).alias(f"r{d}") for d in (0, 1, 2)]).collect()
    for row in got:
        for d in (0, 1, 2):
            assert row[f"r{d}"] == round_half_even_py(row.x, d)


def test_rounding_to_whole_numbers_evaluates_its_value_once(spark):
    values = [-0.3, -0.0, 0.49999999999999994, -1.5, 2.0**52 + 1, -1e300, math.inf]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even("x").alias("r"))
    assert [str(row.r) for row in df.collect()] == ["0.0", "0.0", "0.0", "-2.0", str(2.0**52 + 1), "-1e+300", "inf"]
    plan = df._jdf.queryExecution().analyzed()
    assert plan.expressions().mkString().count("x#") == 1


def test_strict_sum_is_null_with_a_null_term(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, v long")
    got = dict(df.groupBy("k").agg(strict_sum("v").alias("s")).collect())
    assert got == {"a": None, "b": 5}


def test_text_rules(spark):
    rows = [("5",), ("123",), (None,)]
    assert _one(spark, pad_left("s", 2), rows, "s string") == ["05", "123", None]
    assert _one(spark, paste("s", F.lit("b")), rows, "s string") == ["5b", "123b", "NAb"]
    assert _one(spark, concat_strict("s", F.lit("b"), sep=": "), rows, "s string") == ["5: b", "123: b", None]
    got = _one(spark, trim_to_null("s"), [("  a b \t",), ("   ",), ("",)], "s string")
    assert got == ["a b", None, None]


def test_two_way_label_keeps_null(spark):
    from epiframe.functions import label_two_ways

    got = _one(spark, label_two_ways(F.col("x") > 0, "up", "down"), [(1,), (-1,), (None,)], "x int")
    assert got == ["up", "down", None]
