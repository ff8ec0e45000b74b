"""Each check passes on clean data and reports violations on data built to break it."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone


from limelight.plans import quality
from limelight.plans.marts import build_marts
from limelight.plans.people import people_model
from limelight.plans.quality_sql import (
    DUPLICATE_RAW_NAMES_SQL,
    DUPLICATE_RAW_ROWS_SQL,
    NOT_NULL_STAGING_SQL,
    UNACCEPTED_GENDER_CODES_SQL,
)
from limelight.plans.people import stage_people
from tests.conftest import duck_on
from tests.helpers import assert_same_rows

RAW = "name string, gender int, known_for_department string, original_name string, popularity double"


def test_not_null_reports_each_null_column(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "a", None), (3, "b", "y")], "k long, a string, b string")
    got = sorted(tuple(r) for r in quality.check_not_null(df, ["a", "b"], "k").collect())
    assert got == [("a", 1), ("b", 2)]


def test_unique_ignores_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert [tuple(r) for r in quality.check_unique(df, ["k"]).collect()] == [(1, 2)]


def test_accepted_values(spark):
    df = spark.createDataFrame([(0,), (9,), (None,)], "gender int")
    codes = spark.createDataFrame([(0, "x"), (1, "y")], "code int, label string")
    assert [tuple(r) for r in quality.check_accepted_values(df, "gender", codes, "code").collect()] == [(9, 1)]


def test_freshness_thresholds(spark):
    as_of = datetime(2026, 8, 1, tzinfo=timezone.utc)
    for days, status in [(7, "pass"), (8, "warn"), (30, "warn"), (31, "error")]:
        df = spark.createDataFrame([(as_of - timedelta(days=days),)], "loaded_at timestamp")
        r = quality.check_freshness(df, "loaded_at", as_of).collect()[0]
        assert r["status"] == status and abs(r["age_days"] - days) < 1e-9
    empty = spark.createDataFrame([], "loaded_at timestamp")
    r = quality.check_freshness(empty, "loaded_at", as_of).collect()[0]
    assert r["status"] == "error" and r["max_loaded_at"] is None and r["age_days"] is None


def test_rank_checks(spark):
    df = spark.createDataFrame([(1, "a", "X", 3, 2)], "person_sk long, person_name string, department string, "
                               "popularity_rank_in_department long, department_size long")
    assert quality.check_rank_within_size(df).count() == 1
    gaps = spark.createDataFrame([(1,), (2,), (4,)], "popularity_rank_overall long")
    assert [r[0] for r in quality.check_ranks_contiguous(gaps).collect()] == ["gap in global ranks"]
    for ranks in ([1, 3, 3], []):
        df = spark.createDataFrame([(r,) for r in ranks], "popularity_rank_overall long")
        assert quality.check_ranks_contiguous(df).count() == 0


def test_row_count(spark):
    df = spark.range(10)
    assert [tuple(r) for r in quality.check_row_count(df, 11).collect()] == [(10, 11)]
    assert quality.check_row_count(df, 10).count() == 0


def test_duplicate_rows_match_nulls(spark):
    raw = spark.createDataFrame([("a", None, None, "a", 1.0), ("a", None, None, "a", 1.0), ("a", 1, None, "a", 1.0)],
                                RAW)
    got = [tuple(r) for r in quality.check_duplicate_rows(raw).collect()]
    assert got == [("a", None, None, "a", 1.0, 2)]


def test_checks_match_cross_check_sql(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(path, "people_raw.parquet"))
    codes = spark.read.parquet(os.path.join(path, "gender_codes.parquet"))
    con = duck_on(path)
    assert_same_rows(quality.check_not_null(stage_people(raw), quality.STAGED_NOT_NULL, "person_sk"),
                     con.sql(NOT_NULL_STAGING_SQL))
    assert_same_rows(quality.check_unique(raw, ["name"]), con.sql(DUPLICATE_RAW_NAMES_SQL))
    assert_same_rows(quality.check_accepted_values(raw, "gender", codes, "code"), con.sql(UNACCEPTED_GENDER_CODES_SQL))
    assert_same_rows(quality.check_duplicate_rows(raw), con.sql(DUPLICATE_RAW_ROWS_SQL))


def test_quality_report_statuses(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(path, "people_raw.parquet"))
    codes = spark.read.parquet(os.path.join(path, "gender_codes.parquet"))
    e = people_model(raw)
    rep = {r["check_name"]: (r["n_failures"], r["status"])
           for r in quality.quality_report(spark, raw, codes, e, build_marts(e)).collect()}
    assert len(rep) == 12
    assert all(status != "fail" for _, status in rep.values())
    assert rep["raw_gender_accepted"][1] == "warn"  # the odd table holds codes outside 0-3
    # A mart with a repeated key fails its model check.
    broken = build_marts(e)
    broken["mart_top_100"] = broken["mart_top_100"].unionByName(broken["mart_top_100"].limit(1))
    rep2 = {r["check_name"]: r["status"] for r in quality.quality_report(spark, raw, codes, e, broken).collect()}
    assert rep2["top_100_rank_unique"] == "fail"


def test_name_variants_against_plain_python(spark, data_dir):
    import unicodedata
    from tests.test_properties import python_trim
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "people_raw.parquet"))
    groups = {}
    for r in raw.where("name IS NOT NULL").groupBy("name").count().collect():
        key = unicodedata.normalize("NFC", python_trim(r["name"])).casefold()
        groups.setdefault(key, {})[r["name"]] = r["count"]
    want = sorted((min(v), n, c) for v in groups.values() if len(v) > 1 for n, c in v.items())
    got = sorted(tuple(r) for r in quality.name_variants(raw).collect())
    assert got == want
