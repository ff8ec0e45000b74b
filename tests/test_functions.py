"""Column functions: rounding, trimming, classification and search."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from limelight.functions.classify import (
    career_seniority,
    decode_codes,
    membership_flag,
    popularity_tier,
    share_band,
)
from limelight.functions.numeric import percent, round_half_away, score_decimal
from limelight.functions.text import contains_ignore_case, display_label, trim_spaces


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0][0]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got == [3.0, -3.0, 0.0, 1.0, None]
    assert one(spark, round_half_away("x", 2), 0.125, "x double") == 0.13


def test_score_decimal_rounds_to_four_places(spark):
    assert one(spark, score_decimal("x"), 1.23456, "x double") == Decimal("1.2346")
    assert one(spark, score_decimal("x"), 9.99995, "x double") == Decimal("10.0000")
    # Halves are judged on the stored number times 10,000: 27085.499999999996 and 6261.5.
    assert one(spark, score_decimal("x"), 2.70855, "x double") == Decimal("2.7085")
    assert one(spark, score_decimal("x"), 0.62615, "x double") == Decimal("0.6262")


def test_score_decimal_overflow_fails(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([(1_000_000.0,)], "x double").select(score_decimal("x")).collect()


def test_trim_removes_unicode_space_separators_but_not_tabs(spark):
    # Made-up names padded with a no-break space, an ideographic space and a tab.
    rows = [(" Ada ",), ("　Bo ",), ("\tCy\t",), (None,), ("  ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string").select(trim_spaces("x")).collect()]
    assert got == ["Ada", "Bo", "\tCy\t", None, ""]


def test_decode_codes(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (9,), (None,)], "g int")
    assert [r[0] for r in df.select(decode_codes("g")).collect()] == [
        "not_specified", "female", "male", "non_binary", None, None]


def test_tiers_and_seniority_thresholds(spark):
    df = spark.createDataFrame([(20.0,), (10.0,), (9.9999,), (3.0,), (2.9999,), (None,)], "s double")
    tiers = [r[0] for r in df.select(popularity_tier("s")).collect()]
    assert tiers == ["high", "high", "medium", "medium", "low", "low"]
    sen = [r[0] for r in df.select(career_seniority("s")).collect()]
    assert sen == ["A-list", "Star", "Established", "Established", "Rising", "Rising"]


def test_flags_bands_and_labels(spark):
    df = spark.createDataFrame([("female", 19.99, "Ada", "Acting"), ("male", 20.0, None, "Acting"),
                                ("non_binary", 35.0, "Bo", None), (None, None, "Cy", "Art")],
                               "g string, p double, n string, d string")
    out = df.select(membership_flag("g"), share_band("p"), display_label("n", "d")).collect()
    assert [r[0] for r in out] == [1, 0, 1, 0]
    assert [r[1] for r in out][:3] == ["red", "orange", "green"]
    assert [r[2] for r in out] == ["Ada (Acting)", None, "Bo ()", "Cy (Art)"]


def test_percent_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()] == [12.5, None, 66.67]


def test_contains_ignore_case_is_literal(spark):
    df = spark.createDataFrame([("Ölaf 100%",), ("olaf",), (None,), ("a_b",)], "n string")
    assert [r[0] for r in df.select(contains_ignore_case("n", "ÖLAF")).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(contains_ignore_case("n", "%")).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(contains_ignore_case("n", "_")).collect()] == [False, False, False, True]
    assert [r[0] for r in df.select(contains_ignore_case("n", "")).collect()] == [True, True, False, True]


def test_search_finds_greek_names_in_any_case(spark):
    from limelight.functions.text import contains_ignore_case
    names = spark.createDataFrame([("ΟΣΑ",), ("Νίκος",), ("Anna",)], "name string")
    found = [{r.name for r in names.where(contains_ignore_case("name", t)).collect()} for t in ("οσ", "ΟΣ", "ος")]
    assert found == [{"ΟΣΑ"}] * 3 or found == [{"ΟΣΑ", "Νίκος"}] * 3
