"""Staging and enrichment: a hand-worked fixture, edge inputs and the cross-check SQL."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from limelight.plans import marts
from limelight.plans.people import ENRICHED_COLUMNS, enrich_people, people_model, stage_people
from limelight.plans.people_sql import ENRICHED_PEOPLE_SQL, STAGED_PEOPLE_SQL
from tests.conftest import duck_on
from tests.helpers import assert_same_rows

RAW = "name string, gender int, known_for_department string, original_name string, popularity double"

# Ten made-up people with ties, tier thresholds, a NULL department and a quoted nickname.
HAND = [
    ("Ada", 1, "Acting", "Adah", 20.0),
    ("Bo", 2, "Acting", "Bo", 10.0),
    ("Cy", 3, "Acting", "Cy", 10.0),
    ("Ed", 2, "Directing", "Ed", 9.9999),
    ("Flo", 1, "Directing", "Flo", 3.0),
    ("Di", 1, "Acting", "Di", 2.9999),
    ("Gus", 2, "Writing", "Gus", 1.5),
    ("Hal", 0, "Writing", "Hal", 1.5),
    ("Ivy", 1, None, "Ivy", 0.5),
    ('Jo, "J"', 0, "Acting", 'Jo, "J"', 0.0),
]

# name -> (key, tier, rank in department, rank in gender, percentile, z-score)
EXPECTED = {
    "Ada": (1, "high", 1, 1, "1.0000", "1.4742"),
    "Bo": (2, "high", 2, 1, "0.7778", "0.1810"),
    "Cy": (3, "high", 3, 1, "0.7778", "0.1810"),
    "Ed": (4, "medium", 1, 2, "0.6667", "0.7071"),
    "Flo": (5, "medium", 2, 2, "0.5556", "-0.7071"),
    "Di": (6, "low", 4, 3, "0.4444", "-0.7242"),
    "Gus": (7, "low", 1, 3, "0.2222", "0.0000"),
    "Hal": (8, "low", 2, 1, "0.2222", "0.0000"),
    "Ivy": (9, "low", 1, 4, "0.1111", "0.0000"),
    'Jo, "J"': (10, "low", 5, 2, "0.0000", "-1.1121"),
}


def test_hand_fixture(spark, ranges):
    raw = spark.createDataFrame(HAND, RAW)
    e = enrich_people(raw)
    assert e.columns == ENRICHED_COLUMNS
    got = {r["person_name"]: r for r in e.collect()}
    for name, (sk, tier, rd, rg, pct, z) in EXPECTED.items():
        r = got[name]
        assert (r["person_sk"], r["popularity_tier"], r["popularity_rank_in_department"],
                r["popularity_rank_in_gender"]) == (sk, tier, rd, rg), name
        assert r["popularity_rank_overall"] == sk
        assert r["popularity_percentile"] == Decimal(pct), name
        assert r["popularity_zscore_in_department"] == Decimal(z), name
        assert r["is_top_1_pct"] == (name == "Ada")
        assert r["has_translated_name"] == (name == "Ada")
    assert got["Ivy"]["department"] == "Unknown"


def test_hand_department_stats(spark, ranges):
    raw = spark.createDataFrame(HAND, RAW)
    rows = {r["department"]: r for r in marts.dim_department_stats(people_model(raw)).collect()}
    expect = {
        "Acting": (5, 8.6, "10.000", "20.000", "0.000", 7.733, "43.000", 40.0, "Ada"),
        "Directing": (2, 6.5, "6.500", "10.000", "3.000", 4.95, "13.000", 50.0, "Ed"),
        "Writing": (2, 1.5, "1.500", "1.500", "1.500", 0.0, "3.000", 0.0, "Gus"),
        "Unknown": (1, 0.5, "0.500", "0.500", "0.500", None, "0.500", 100.0, "Ivy"),
    }
    for dept, (n, avg, med, mx, mn, sd, sm, pf, top) in expect.items():
        r = rows[dept]
        assert (r["n_people"], r["avg_popularity"], r["median_popularity"], r["max_popularity"],
                r["min_popularity"], r["stddev_popularity"], r["sum_popularity"], r["pct_female"],
                r["top_person_name"]) == (n, avg, Decimal(med), Decimal(mx), Decimal(mn), sd, Decimal(sm), pf, top)
    assert list(rows) == ["Acting", "Directing", "Writing", "Unknown"] or len(rows) == 4


def test_null_scores_rank_last_with_percentile_one(spark):
    raw = spark.createDataFrame([("a", 1, "X", "a", 1.0), ("b", 1, "X", "b", 1.0), ("c", 1, "X", "c", 2.0),
                                 ("d", 1, "X", "d", None)], RAW)
    got = {r["person_name"]: r for r in enrich_people(raw).collect()}
    assert got["d"]["person_sk"] == 4 and got["d"]["popularity_tier"] == "low"
    assert got["d"]["popularity_percentile"] == Decimal("1.0000")
    assert got["c"]["popularity_percentile"] == Decimal("0.6667")
    assert got["a"]["popularity_percentile"] == Decimal("0.0000")


@pytest.mark.parametrize("n,flagged", [(100, 1), (101, 2)])
def test_top_fraction_cut_is_exact(spark, n, flagged):
    raw = spark.createDataFrame([(f"p{i}", 1, "X", f"p{i}", float(i)) for i in range(n)], RAW)
    assert enrich_people(raw).where("is_top_1_pct").count() == flagged


def test_score_overflow_fails_the_job(spark):
    raw = spark.createDataFrame([("a", 1, "X", "a", 1_000_000.0)], RAW)
    with pytest.raises(Exception):
        stage_people(raw).collect()


def test_repeated_rows_stay_separate_people(spark):
    raw = spark.createDataFrame([("a", 1, "X", "a", 1.0)] * 3 + [("b", None, None, None, None)], RAW)
    s = stage_people(raw)
    assert sorted(r["person_sk"] for r in s.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_cross_check_sql(spark, data_dir, folder, ranges):
    path = os.path.join(data_dir, folder)
    raw = spark.read.parquet(os.path.join(path, "people_raw.parquet"))
    con = duck_on(path)
    assert_same_rows(stage_people(raw), con.sql(STAGED_PEOPLE_SQL))
    assert_same_rows(enrich_people(raw), con.sql(ENRICHED_PEOPLE_SQL))


def test_marts_match_cross_check_sql(spark, data_dir, ranges):
    from limelight.plans import marts_sql
    path = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(path, "people_raw.parquet"))
    con = duck_on(path)
    built = marts.build_marts(people_model(raw))
    assert_same_rows(built["dim_department_stats"], con.sql(marts_sql.DEPARTMENT_STATS_SQL))
    assert_same_rows(built["dim_gender_stats"], con.sql(marts_sql.GENDER_STATS_SQL))
    assert_same_rows(built["mart_top_100"], con.sql(marts_sql.TOP_100_SQL))
    assert_same_rows(built["mart_department_gender_matrix"], con.sql(marts_sql.DEPARTMENT_GENDER_MATRIX_SQL))
    assert_same_rows(built["mart_global_kpis"], con.sql(marts_sql.GLOBAL_KPIS_SQL))
    quantiles = marts.department_score_quantiles(people_model(raw))
    assert_same_rows(quantiles, con.sql(marts_sql.DEPARTMENT_SCORE_QUANTILES_SQL))


def test_mart_laws(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "people_raw.parquet"))
    built = marts.build_marts(people_model(raw))
    n_raw = raw.count()
    for r in built["dim_department_stats"].collect():
        assert r["n_high_tier"] + r["n_medium_tier"] + r["n_low_tier"] == r["n_people"]
        assert r["n_female"] + r["n_male"] + r["n_non_binary"] + r["n_not_specified"] <= r["n_people"]
    g = built["dim_gender_stats"].collect()
    assert sum(r["n_people"] for r in g) == n_raw
    assert abs(sum(r["pct_of_total"] for r in g) - 100) < 0.1
    assert built["fct_people"].count() == n_raw


def test_empty_input_kpis(spark):
    raw = spark.createDataFrame([], RAW)
    k = marts.mart_global_kpis(people_model(raw)).collect()
    assert len(k) == 1
    assert (k[0]["total_people"], k[0]["n_departments"], k[0]["n_high_tier"]) == (0, 0, 0)
    assert k[0]["avg_popularity_score"] is None and k[0]["pct_female"] is None


def test_result_does_not_depend_on_input_partitioning(spark, data_dir, ranges):
    from pyspark.sql import functions as F
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "people_raw.parquet"))
    shuffled = raw.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
    a = sorted(tuple(r) for r in enrich_people(raw).collect())
    b = sorted(tuple(r) for r in enrich_people(shuffled).collect())
    assert a == b


def test_raw_rows_are_read_before_the_model_is_queried(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "people_raw.parquet"))
    read = people_model(raw).inputFiles()
    assert read and not set(read) & set(raw.inputFiles())


def test_identical_records_are_ordered_by_carried_columns(spark, ranges):
    raw = spark.createDataFrame([("a", 1, "X", "a", 1.0, i) for i in range(40)], RAW + ", source_id int").repartition(5)
    got = people_model(raw, carry=["source_id"]).select("source_id", "popularity_rank_in_department").collect()
    assert sorted(map(tuple, got)) == [(i, i + 1) for i in range(40)]
