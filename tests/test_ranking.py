"""Exact ranking by ranges equals plain windows, on ties, NULLs and skew."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from limelight.operators.ranking import RANGE, group_offsets, number_rows, rank_in_groups


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A dominant group (about 90%) and a dominant score value (about a third).
        group = "big" if rnd.random() < 0.9 else rnd.choice(["a", "b", None])
        score = 0.6 if rnd.random() < 0.33 else (None if rnd.random() < 0.02 else round(rnd.random() * 50, 3))
        name = rnd.choice(["Ann", "Bob", "Cy", "", "Zoë", "Ann\u0000x", "Annÿx"]) + str(rnd.randint(0, 40)) \
            if rnd.random() > 0.05 else None
        rows.append((i, group, score, name))
    return spark.createDataFrame(rows, "id long, grp string, score double, name string")


def _order():
    return [F.desc_nulls_last("score"), F.asc_nulls_last("name"), F.asc_nulls_last("id")]


def _ranked(df):
    rows = number_rows(df, _order(), ["id", "grp"], "r")
    counts = rows.groupBy(RANGE, "grp").agg(F.count("*").alias("size"))
    return rank_in_groups(rows, group_offsets(counts, ["grp"], ["size"], "rg"), ["grp"], "r", "rg")


def test_ranks_equal_plain_windows(spark, ranges):
    df = _data(spark)
    want = df.select("id", F.count("*").over(Window.partitionBy("grp")), F.row_number().over(Window.orderBy(*_order())), F.row_number().over(Window.partitionBy("grp").orderBy(*_order())))
    assert sorted(map(tuple, _ranked(df).select("id", "size", "r", "rg").collect())) == sorted(map(tuple, want.collect()))


def test_a_dominant_score_is_split_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in number_rows(_data(spark), _order(), ["id"], "r").groupBy(RANGE).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # A third of the rows share one score, yet each of the eight ranges holds about an eighth.
    assert len(sizes) == 8 and max(sizes) < 2 * 3000 / 8


def test_long_common_beginnings_are_split_too(spark, ranges):
    df = spark.range(2000).select("id", F.lit(1.0).alias("score"), F.concat(F.lit("x" * 300), F.col("id")).alias("name"))
    got = number_rows(df, _order(), ["id", "name"], "r")
    assert [r["r"] for r in got.orderBy("name").collect()] == list(range(1, 2001))
    if ranges == "many":
        assert got.select(RANGE).distinct().count() == 8


def test_no_rows(spark):
    df = spark.createDataFrame([], "id long, grp string, score double, name string")
    assert _ranked(df).collect() == []
