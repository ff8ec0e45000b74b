"""Change-feed models: order-free merges, history against a brute-force replay, and cross-check SQL."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone
from statistics import mean, stdev

import pytest

from limelight.plans import feed
from limelight.plans.feed_sql import (
    CURRENT_PEOPLE_SQL,
    INVALID_FEED_ROWS_SQL,
    LATE_ARRIVALS_1H_SQL,
    NAMESAKES_SQL,
    PEOPLE_AS_OF_APRIL_2026_SQL,
    TIER_MIGRATIONS_MAR_JUN_2026_SQL,
)
from tests.conftest import duck_on
from tests.helpers import assert_same_rows, norm

FEED = ("event_id long, person_id long, op string, name string, original_name string, gender int, "
        "known_for_department string, popularity double, observed_at timestamp, loaded_at timestamp")
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def made_up_feed(seed=3, n=600):
    """A small invented feed: one hot person, deletes, redeliveries, late and invalid rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pid = 1 if rnd.random() < 0.3 else rnd.randint(2, 25)
        op = rnd.choice(["upsert"] * 6 + ["delete", "UPSERT", " upsert "]) if rnd.random() > 0.02 else "merge"
        at = T0 + timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        if rnd.random() < 0.05:
            at = T0 + timedelta(minutes=rnd.randint(0, 10))  # ties on observed_at are likely here
        obs = None if rnd.random() < 0.02 else at
        payload = (None, None, None, None, None) if op == "delete" else (
            rnd.choice(["Ann", "Ann ", None]), "Ann", rnd.choice([1, 2, None]), rnd.choice(["Acting", "Art"]),
            rnd.choice([0.6, 3.0, 12.5, None]))
        loaded = at + timedelta(minutes=rnd.choice([1, 5, 90, 60 * 24 * 10]))
        rows.append((1000 + i, pid, op, *payload, obs, loaded))
        if rnd.random() < 0.05:
            rows.append((1000 + i, pid, op, *payload, obs, loaded + timedelta(hours=3)))
    return rows


def replay_current(rows, as_of=None):
    valid = [r for r in rows if r[8] is not None and r[2].strip().lower() in ("upsert", "delete")
             and (as_of is None or r[8] <= as_of)]
    latest = {}
    for r in valid:
        key = (r[8], r[0])
        if r[1] not in latest or key > latest[r[1]][0]:
            latest[r[1]] = (key, r)
    return sorted((r[1], r[3], r[4], r[5], r[6], r[7], r[8], r[0])
                  for _, r in latest.values() if r[2].strip().lower() == "upsert")


def replay_history(rows):
    valid = {}
    for r in rows:
        if r[8] is not None and r[2].strip().lower() in ("upsert", "delete"):
            valid[r[0]] = r
    out = []
    by_person = {}
    for r in valid.values():
        by_person.setdefault(r[1], []).append(r)
    for pid, evs in by_person.items():
        evs.sort(key=lambda r: (r[8], r[0]))
        open_v, versions = None, []
        for r in evs:
            vals = r[3:8]
            if r[2].strip().lower() == "upsert":
                if open_v is None or open_v[1] != vals:
                    if open_v is not None:
                        open_v[2] = r[8]
                    open_v = [r[8], vals, None]
                    versions.append(open_v)
            elif open_v is not None:
                open_v[2] = r[8]
                open_v = None
        for i, (start, vals, end) in enumerate(versions, 1):
            out.append((pid, i, *vals, start, end, end is None))
    return sorted(out, key=str)


def _rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=str)


def _want(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=str)


def test_current_people_matches_replay(spark):
    rows = made_up_feed()
    df = spark.createDataFrame(rows, FEED)
    got = _rows(feed.upsert_current_people(df), feed.CURRENT_COLUMNS)
    assert got == _want(replay_current(rows))
    cut = T0 + timedelta(days=7)
    got_asof = _rows(feed.people_as_of(df, cut), feed.CURRENT_COLUMNS)
    assert got_asof == _want(replay_current(rows, cut))


def test_history_matches_replay(spark):
    rows = made_up_feed(seed=11, n=900)
    df = spark.createDataFrame(rows, FEED)
    cols = ["person_id", "version", *feed.PAYLOAD, "valid_from", "valid_to", "is_current"]
    for hours, limit in ((1, 0), (24 * 30, 0), (24, None)):
        got = _rows(feed.people_history_scd2(df, bucket_hours=hours, max_events_per_task=limit), cols)
        assert got == _want(replay_history(rows)), hours


def test_validate_and_reports_match_cross_check_sql(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    f = spark.read.parquet(os.path.join(path, "people_feed.parquet"))
    con = duck_on(path)
    assert_same_rows(feed.validate_feed_rows(f), con.sql(INVALID_FEED_ROWS_SQL))
    assert_same_rows(feed.upsert_current_people(f), con.sql(CURRENT_PEOPLE_SQL))
    assert_same_rows(feed.people_as_of(f, datetime(2026, 4, 1, tzinfo=timezone.utc)),
                     con.sql(PEOPLE_AS_OF_APRIL_2026_SQL))
    assert_same_rows(feed.late_arrivals_report(f), con.sql(LATE_ARRIVALS_1H_SQL))
    mig = feed.tier_migrations(f, datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc))
    assert_same_rows(mig, con.sql(TIER_MIGRATIONS_MAR_JUN_2026_SQL))


def test_month_ends(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 31, 23, 0, tzinfo=timezone.utc),),
                                (datetime(2026, 3, 2, tzinfo=timezone.utc),)], "observed_at timestamp")
    ends = feed.month_ends(df)
    assert [s.month for s, _ in ends] == [1, 2, 3]
    assert ends[1][1] == datetime(2026, 2, 28, 23, 59, 59, 999999, tzinfo=timezone.utc)


def test_month_snapshots_equal_as_of_each_month_end(spark, data_dir, ranges):
    from pyspark.sql import functions as F

    from limelight.plans import marts
    from limelight.plans.people import people_model
    f = spark.read.parquet(os.path.join(data_dir, "odd", "people_feed.parquet"))
    snaps = feed.month_end_snapshots(f)
    for start, end in feed.month_ends(f)[::2]:
        got = _rows(snaps.where(F.col("month") == F.lit(start.date())).drop("month"), feed.CURRENT_COLUMNS)
        want = _rows(feed.people_as_of(f, end), feed.CURRENT_COLUMNS)
        assert got == want, start
    raw = snaps.select("month", "name", "gender", "known_for_department", "original_name", "popularity")
    by_month = marts.dim_department_stats(people_model(raw, partition_by=["month"]),
                                          partition_by=["month"])
    last = feed.month_ends(f)[-1][0].date()
    # The last month equals the statistics of the current people (no event is later than that month).
    got = _rows(by_month.where(F.col("month") == F.lit(last)).drop("month"), by_month.columns[1:])
    cur = feed.current_as_raw(feed.upsert_current_people(f))
    want = _rows(marts.dim_department_stats(people_model(cur)), by_month.columns[1:])
    assert got == want


def test_one_busy_person_leaves_the_windows_of_others_alone(spark):
    rows = made_up_feed(seed=12, n=900)
    df = spark.createDataFrame(rows, FEED)
    sizes = sorted(r["count"] for r in feed.distinct_events(feed.valid_events(df)).groupBy("person_id").count().collect())
    got = feed.people_history_scd2(df, bucket_hours=1, max_events_per_task=sizes[-1] - 1)
    cols = ["person_id", "version", *feed.PAYLOAD, "valid_from", "valid_to", "is_current"]
    assert _rows(got, cols) == _want(replay_history(rows))


def test_daily_volume_matches_cross_check_sql(spark, data_dir):
    from limelight.plans.feed_sql import FEED_DAILY_VOLUME_SQL
    path = os.path.join(data_dir, "odd")
    f = spark.read.parquet(os.path.join(path, "people_feed.parquet"))
    got = feed.feed_daily_volume(f)
    assert_same_rows(got, duck_on(path).sql(FEED_DAILY_VOLUME_SQL))
    assert sum(r["n_rows"] for r in got.collect()) == f.count()


def test_popularity_series_matches_cross_check_sql(spark, data_dir):
    from limelight.plans.feed_sql import PERSON_POPULARITY_SERIES_SQL
    path = os.path.join(data_dir, "odd")
    f = spark.read.parquet(os.path.join(path, "people_feed.parquet"))
    got = feed.person_popularity_series(f)
    assert_same_rows(got, duck_on(path).sql(PERSON_POPULARITY_SERIES_SQL))
    # The last day's rows are the current people.
    last = got.agg({"day": "max"}).collect()[0][0]
    today = {r["person_id"]: r["popularity"] for r in got.where(got["day"] == last).collect()}
    current = {r["person_id"]: r["popularity"] for r in feed.upsert_current_people(f).collect()}
    assert today == current


def test_rank_movers_equal_separate_enrichments(spark, data_dir):
    from pyspark.sql import functions as F

    from limelight.plans.people import people_model
    f = spark.read.parquet(os.path.join(data_dir, "odd", "people_feed.parquet"))
    t1, t2 = datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc)
    got = [tuple(r) for r in feed.department_rank_movers(f, t1, t2, k=15).collect()]

    def ranks(moment):
        snap = feed.people_as_of(f, moment).select("person_id", "name", "gender", "known_for_department",
                                                   "original_name", "popularity")
        m = people_model(snap, carry=["person_id"])
        return {r["person_id"]: (r["department"], r["person_name"], r["popularity_rank_in_department"])
                for r in m.select("person_id", "department", "person_name", "popularity_rank_in_department").collect()}
    a, b = ranks(t1), ranks(t2)
    moves = [(pid, b[pid][1], a[pid][0], a[pid][2], b[pid][2], a[pid][2] - b[pid][2])
             for pid in a if pid in b and a[pid][0] == b[pid][0]]
    moves.sort(key=lambda m: (-abs(m[5]), m[0]))
    want = [(i + 1, *m) for i, m in enumerate(moves[:15])]
    assert got == want


def test_namesakes_across_departments(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    feed_rows = spark.read.parquet(os.path.join(path, "people_feed.parquet"))
    assert_same_rows(feed.namesakes_across_departments(feed_rows), duck_on(path).sql(NAMESAKES_SQL))
    # Made-up people: Ann moves, two Bobs share a name, Cy stays.
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    held = [(1, "Ann", "Acting"), (1, " Ann ", "Art"), (2, "Bob", "Acting"), (3, "Bob", "Art"), (4, "Cy", "Art"), (4, "Cy", None)]
    rows = [(i, p, "upsert", n, n, 1, d, 1.0, at, at) for i, (p, n, d) in enumerate(held)]
    got = feed.namesakes_across_departments(spark.createDataFrame(rows + rows, FEED)).collect()
    assert sorted(map(tuple, got)) == [("Ann", 1, 2, 1, "move"), ("Bob", 2, 2, 0, "namesakes")]


def test_quality_alerts_equal_a_day_by_day_count(spark):
    rnd = random.Random(3)
    # Made-up arrivals: a day without rows, a day without upserts and a day with ten times the usual volume.
    rows = []
    for day in range(12):
        for _ in range({4: 0, 9: 60}.get(day, rnd.randint(4, 7))):
            op = "delete" if day == 6 else rnd.choice(["upsert", " UPSERT", "delete", "merge"])
            rows.append((date(2026, 1, 1) + timedelta(day), op, rnd.choice([None, 1.0])))
    df = (spark.createDataFrame(rows, "day date, op string, popularity double")
          .selectExpr("monotonically_increasing_id() as event_id", "1L as person_id", "op", "popularity",
                      "timestamp(day) as observed_at", "timestamp(day) as loaded_at"))
    values = {}
    for i in range(12):
        day = date(2026, 1, 1) + timedelta(i)
        ops = [(op.strip().lower(), x) for d, op, x in rows if d == day]
        scores = [x for op, x in ops if op == "upsert"]
        values["n_rows", i] = float(len(ops))
        values["pct_invalid", i] = 100.0 * sum(op == "merge" for op, _ in ops) / len(ops) if ops else None
        values["pct_null_popularity", i] = 100.0 * scores.count(None) / len(scores) if scores else None
    got = {(r["metric"], (r["day"] - date(2026, 1, 1)).days): r for r in feed.feed_quality_alerts(df, n=3, sensitivity=2.0).collect()}
    assert got.keys() == {k for k in values if k[1] >= 3}
    for (metric, i), r in got.items():
        before = [v for v in (values[metric, j] for j in range(i - 3, i)) if v is not None]
        want = (values[metric, i], mean(before) if before else None, stdev(before) if len(before) > 1 else None)
        assert (r["value"], r["expected"], r["deviation"]) == pytest.approx(want), (metric, i)
        assert r["is_alert"] == (None not in want and abs(want[0] - want[1]) > 2.0 * want[2])
    assert got["n_rows", 9]["is_alert"]
