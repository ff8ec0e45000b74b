"""Chart history, breakouts, list matches, the scorecard cube and threshold previews: SQL and laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from limelight.plans import feed_sql, jobs, marts, marts_sql, trends
from limelight.plans.feed import upsert_current_people
from limelight.plans.people import enrich_people
from limelight.sources.tables import read_table
from limelight.sources.warehouse import Warehouse
from tests.conftest import duck_on
from tests.helpers import assert_same_rows, normalized


def rows(df):
    return normalized(map(tuple, df.collect()))


@pytest.mark.parametrize("job, sql", [
    (jobs.top_100_history, feed_sql.TOP_100_HISTORY_SQL), (jobs.popularity_breakouts, feed_sql.POPULARITY_BREAKOUTS_SQL),
    (jobs.match_people, feed_sql.LIST_MATCHES_SQL), (jobs.kpi_cube, marts_sql.KPI_CUBE_SQL)])
def test_jobs_equal_their_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, folder), duck_on(folder).sql(sql))


def updates(spark, events):
    """Made-up feed rows from (event_id, person_id, op, popularity, time)."""
    return spark.createDataFrame(events, "event_id long, person_id long, op string, popularity double, at string").selectExpr(
        "event_id", "person_id", "op", "'x' as name", "'x' as original_name", "1 as gender", "'Acting' as known_for_department",
        "popularity", "to_timestamp(at) as observed_at", "to_timestamp(at) as loaded_at")


def test_stays_end_on_days_outside_the_chart(spark):
    feed = updates(spark, [
        (1, 1, "upsert", 5.0, "2026-01-01 10:00:00"), (2, 2, "upsert", 4.0, "2026-01-01 11:00:00"), (3, 3, "upsert", 4.0, "2026-01-01 12:00:00"),
        (4, 1, "delete", None, "2026-01-03 00:00:00"), (5, 1, "upsert", 4.5, "2026-01-05 23:59:59"), (6, 2, "upsert", None, "2026-01-07 01:00:00")])
    day = lambda d: f"2026-01-0{d}"
    want = [(1, 5, 2, 3, 1, 5, day(1), day(7)), (2, 6, 1, 6, 1, 2, day(1), day(6)), (3, 3, 2, 2, 2, 3, day(3), day(7))]
    text = lambda df: df.withColumns({c: F.col(c).cast("string") for c in ("first_day", "last_day")})
    assert rows(text(trends.top_100_history(feed, 2))) == normalized(want)
    assert rows(text(trends.top_100_history(feed.union(feed).orderBy(F.desc("event_id")), 2))) == normalized(want)
    assert trends.daily_charts(feed, 2).count() == sum(w[1] for w in want)


def test_a_baseline_spans_exactly_thirty_days_before(spark):
    feed = updates(spark, [
        (1, 1, "upsert", 1.0, "2026-01-01 00:00:00"), (2, 1, "upsert", 3.0, "2026-01-15 00:00:00"), (3, 1, "upsert", 9.0, "2026-01-31 00:00:00"),
        (4, 1, "upsert", 8.0, "2026-01-31 00:00:00"), (5, 1, "upsert", 99.0, "2026-01-31 00:00:01"), (6, 2, "upsert", 99.0, "2026-01-31 00:00:00")])
    got = trends.popularity_breakouts(feed, min_events=2).select("event_id", "n_baseline", "baseline_mean", "ratio")
    assert rows(got) == normalized([(3, 2, 2.0, 4.5), (4, 2, 2.0, 4.0), (5, 3, 20 / 3, 99 / (20 / 3))])
    assert [r.event_id for r in trends.popularity_breakouts(feed, min_events=2, factor=4.2).orderBy("event_id").collect()] == [3, 5]


def test_the_open_cube_row_is_the_headline_mart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    cube = jobs.kpi_cube(spark, folder, Warehouse(spark, os.path.join(scratch, "cube")))
    figures = cube.columns[6:]
    headline = marts.mart_global_kpis(enrich_people(read_table(spark, folder, "people_raw")))
    assert rows(cube.where("all_departments and all_genders and all_tiers").select(figures)) == rows(headline.select(figures))
    assert cube.agg(F.sum("total_people")).first()[0] == 8 * headline.first().total_people


def test_previewed_thresholds_leave_the_published_marts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "preview"))
    published = jobs.publish_marts(spark, folder, wh)
    before = rows(published["fct_people"])
    same = jobs.preview_thresholds(spark, folder, 10.0, 3.0, wh)
    assert same.agg(F.sum("n_changed")).first()[0] == 0
    assert {r.mart for r in same.collect()} == set(marts.MART_NAMES)
    changed = {(r.mart, r.column_name): r.n_changed for r in jobs.preview_thresholds(spark, folder, warehouse=wh).collect() if r.n_changed}
    moved = wh.read("marts", "fct_people").where("popularity_score >= 8 and popularity_score < 10 or popularity_score >= 2.5 and popularity_score < 3")
    assert changed["fct_people", "popularity_tier"] == moved.count() > 0
    assert {c for _, c in changed} <= {"popularity_tier", "n_high_tier", "n_medium_tier", "n_low_tier"}
    assert rows(wh.read("marts", "fct_people")) == before
