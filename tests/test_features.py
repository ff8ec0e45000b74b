"""Monthly features against a row-by-row version, and the forecast's laws."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from limelight.plans import features, jobs
from limelight.plans.feed import distinct_events, valid_events
from limelight.sources.tables import read_table
from limelight.sources.warehouse import Warehouse
from tests.helpers import normalized

UTC = timezone.utc


def month_after(t: datetime) -> datetime:
    return datetime(t.year + t.month // 12, t.month % 12 + 1, 1, tzinfo=UTC)


def brute_features(events):
    """``events``: distinct valid events as (person, id, op, popularity, observed, loaded)."""
    out, cutoff = [], month_after(min(e[4] for e in events))
    while cutoff <= month_after(max(e[4] for e in events)):
        for person in {e[0] for e in events}:
            mine = [e for e in events if e[0] == person]
            known = [e for e in mine if e[4] < cutoff and e[5] < cutoff]
            if not known or (latest := max(known, key=lambda e: (e[4], e[1])))[2] != "upsert":
                continue
            recent = [e[3] for e in known if e[2] == "upsert" and e[4] >= cutoff - timedelta(days=30)]
            scores = [s for s in recent if s is not None]
            later = [e for e in mine if e[2] == "upsert" and cutoff <= e[4] < month_after(cutoff)]
            out.append((cutoff, person, latest[3], (cutoff - latest[4]) / timedelta(days=1), len(recent),
                        sum(scores) / len(scores) if scores else None, max(later, key=lambda e: (e[4], e[1]))[3] if later else None))
        cutoff = month_after(cutoff)
    return out


def as_events(feed):
    rows = distinct_events(valid_events(feed)).select("person_id", "event_id", "op", "popularity", "observed_at", "loaded_at").collect()
    return [(*r[:4], *(t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC) for t in r[4:])) for r in rows]


@pytest.fixture(scope="module")
def some_people(spark, data_dir):
    feed = read_table(spark, os.path.join(data_dir, "odd"), "people_feed")
    return feed.where("person_id % 7 = 3").persist()


def test_features_equal_a_row_by_row_version(spark, some_people):
    got = features.point_in_time_features(some_people).withColumn("cutoff", F.date_format("cutoff", "yyyy-MM-dd"))
    want = [(c.strftime("%Y-%m-%d"), *rest) for c, *rest in brute_features(as_events(some_people))]
    assert got.columns == features.FEATURE_COLUMNS
    a, b = normalized(map(tuple, got.collect())), normalized(want)
    assert len(a) == len(b) > 100
    for x, y in zip(a, b):
        assert x == pytest.approx(y, abs=1e-6)


def test_late_rows_change_the_outcome_only(spark, some_people):
    """Made-up rows: for every person one observed in April 2026 that arrived in May."""
    late = (some_people.groupBy("person_id").agg(F.max("event_id").alias("event_id")).selectExpr(
        "event_id + 1000000000 as event_id", "person_id", "'upsert' as op", "'x' as name", "'x' as original_name", "1 as gender",
        "'Acting' as known_for_department", "77.0D as popularity", "timestamp '2026-04-30 23:59:59.999999+00:00' as observed_at",
        "timestamp '2026-05-03 00:00:00+00:00' as loaded_at"))
    april = F.col("cutoff") == F.lit(datetime(2026, 4, 1, tzinfo=UTC))
    before, after = (features.point_in_time_features(f).where(april) for f in (some_people, some_people.unionByName(late.to(some_people.schema))))
    assert normalized(map(tuple, before.drop("next_popularity").collect())) == normalized(map(tuple, after.drop("next_popularity").collect()))
    assert {r.next_popularity for r in after.collect()} == {77.0}


def test_forecast_beats_no_change_and_ignores_the_outcomes(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark, os.path.join(scratch, "forecast"))
    forecast = jobs.forecast_popularity(spark, folder, wh)
    errors = wh.read("feed", "popularity_forecast_errors").first()
    assert errors.n_people >= 500 and errors.model_error < 0.95 * errors.unchanged_error
    assert forecast.where("predicted_popularity is null or predicted_popularity < 0 or popularity is null").count() == 0
    feed = read_table(spark, folder, "people_feed")
    last = datetime(2026, 6, 1, tzinfo=UTC)
    changed = feed.withColumn("popularity", F.when(F.col("observed_at") >= F.lit(last), F.col("popularity") * 3 + 1).otherwise(F.col("popularity")))
    predictions = [normalized(map(tuple, f.select("person_id", "predicted_popularity").collect())) for f in (forecast, features.forecast_popularity(changed))]
    assert [p[0] for p in predictions[0]] == [p[0] for p in predictions[1]]
    assert [p[1] for p in predictions[0]] == pytest.approx([p[1] for p in predictions[1]], rel=1e-6)


def test_forecast_without_earlier_outcomes_or_rows(spark, some_people):
    assert features.point_in_time_features(some_people.limit(0)).count() == 0
    assert features.forecast_popularity(some_people.limit(0)).count() == 0
    # Made-up events: two months, so that there is one cutoff with an outcome and none before it.
    rows = [(1, 1, "upsert", 2.0, "2026-01-05"), (2, 1, "upsert", 3.0, "2026-02-05"), (3, 2, "upsert", 4.0, "2026-01-06")]
    feed = spark.createDataFrame(rows, "event_id long, person_id long, op string, popularity double, day string").selectExpr(
        "event_id", "person_id", "op", "null as name", "null as original_name", "1 as gender", "null as known_for_department", "popularity",
        "to_timestamp(day) as observed_at", "to_timestamp(day) as loaded_at")
    assert sorted(map(tuple, features.forecast_popularity(feed).collect())) == [(1, 2.0, 3.0, 2.0), (2, 4.0, None, 4.0)]
