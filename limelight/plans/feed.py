"""Models over the change feed of person records.

The feed delivers each event at least once, out of order and sometimes
weeks late. Everything here is defined on event time (``observed_at``, ties by
``event_id``), never on arrival, so any split of the feed into batches, in any
order, gives the same result. The latest event per person is a ``max`` over a
struct that starts with (observed_at, event_id): an aggregate that combines
map-side, so a person holding a tenth of all rows is reduced to one row per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limelight.functions.classify import popularity_tier
from limelight.functions.numeric import percent, round_half_away, score_decimal
from limelight.functions.text import trim_spaces

PAYLOAD = ["name", "original_name", "gender", "known_for_department", "popularity"]
CURRENT_COLUMNS = ["person_id", *PAYLOAD, "last_observed_at", "last_event_id"]


def normalized_op(col: str = "op") -> Column:
    """The operation lower-cased, with edge spaces removed."""
    return F.lower(F.regexp_replace(F.col(col), r"^[\s\p{Zs}]+|[\s\p{Zs}]+\z", ""))


def is_valid(op_col: str = "op") -> Column:
    """A feed row can be applied: it has an event time and a known operation."""
    return F.col("observed_at").isNotNull() & normalized_op(op_col).isin("upsert", "delete")


def validate_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows that cannot be applied, once per (event_id, loaded_at), with the reason."""
    bad = feed.where(~F.coalesce(is_valid(), F.lit(False)))
    reason = F.when(F.col("observed_at").isNull(), "missing_observed_at").otherwise("bad_op")
    return (bad.select("event_id", "person_id", "loaded_at", reason.alias("reason"))
            .dropDuplicates(["event_id", "loaded_at"]))


def valid_events(feed: DataFrame) -> DataFrame:
    """Valid rows with ``op`` normalized to ``upsert`` or ``delete``."""
    return feed.where(is_valid()).withColumn("op", normalized_op())


def _first_delivery() -> Column:
    # Orders copies of one event: the earliest delivered copy ranks highest.
    return F.negative(F.unix_micros(F.col("loaded_at")))


def latest_state(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Latest valid event per person (deletes kept as tombstones), by observed_at then event_id.

    With ``per`` (for example a day) there is one for each of its values.

    Copies of an event should be identical; where they are not, the earliest
    delivered copy wins, then the greatest payload. ``events`` may be raw feed
    rows or an earlier output of this function (tombstones included): the
    reduction is associative, commutative and idempotent, which is what makes
    batch merges order-free and replays safe.
    """
    v = valid_events(events)
    latest = v.groupBy("person_id", *per).agg(
        F.max(F.struct("observed_at", "event_id", _first_delivery().alias("_first"), "op", *PAYLOAD,
                       "loaded_at")).alias("_e"))
    return latest.select("person_id", *per, *[F.col(f"_e.{c}").alias(c)
                                        for c in ["observed_at", "event_id", "op", *PAYLOAD, "loaded_at"]])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivered copy (then the greatest payload)."""
    cols = [c for c in events.columns if c not in ("event_id", "loaded_at")]
    best = events.groupBy("event_id").agg(
        F.max(F.struct(_first_delivery().alias("_first"), *cols, "loaded_at")).alias("_e"))
    return best.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols + ["loaded_at"]])


def state_as_current(state: DataFrame) -> DataFrame:
    """Current people from a latest-state table: persons whose latest event is an upsert."""
    return state.where(F.col("op") == "upsert").select(
        "person_id", *PAYLOAD, F.col("observed_at").alias("last_observed_at"),
        F.col("event_id").alias("last_event_id"))


def upsert_current_people(feed: DataFrame) -> DataFrame:
    """Current state per person_id: the latest event's payload as given, deletes honoured."""
    return state_as_current(latest_state(feed))


def people_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """The current people as they stood at ``as_of`` in event time (the filter reaches the scan)."""
    return upsert_current_people(feed.where(F.col("observed_at") <= F.lit(as_of)))


def current_as_raw(current: DataFrame) -> DataFrame:
    """Current people in the raw list's five columns, ready for staging."""
    return current.select("name", "gender", "known_for_department", "original_name", "popularity")


def _utc_micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def utc_date(col: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_utc_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(col: str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(_utc_micros(col) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def late_arrivals_report(feed: DataFrame, late_after: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per UTC event day: distinct events, those later than ``late_after``, share and longest lag.

    Copies of an event count once with their earliest arrival.
    """
    ev = (feed.where(F.col("observed_at").isNotNull())
          .groupBy("event_id").agg(F.min("observed_at").alias("observed_at"), F.min("loaded_at").alias("loaded_at")))
    lag_s = (_utc_micros("loaded_at") - _utc_micros("observed_at")) / F.lit(1_000_000.0)
    d = ev.select(utc_date("observed_at").alias("observed_date"), lag_s.alias("_lag"))
    a = d.groupBy("observed_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("_lag") > F.lit(late_after.total_seconds())).alias("n_late"),
        F.max("_lag").alias("_max_lag"))
    return a.select("observed_date", "n_events", F.col("n_late").cast("long"),
                    percent(F.col("n_late"), F.col("n_events")).alias("pct_late"),
                    round_half_away(F.col("_max_lag") / F.lit(3600.0), 3).alias("max_lag_hours")
                    ).orderBy("observed_date")


def tier_migrations(feed: DataFrame, t1: datetime, t2: datetime, high: float = 10.0,
                    medium: float = 3.0) -> DataFrame:
    """How people moved between tiers from ``t1`` to ``t2``; absent people are tier ``absent``."""
    def tiers(at: datetime, name: str) -> DataFrame:
        cur = people_as_of(feed, at)
        return cur.select("person_id", popularity_tier(score_decimal("popularity"), high, medium).alias(name))
    j = tiers(t1, "tier_before").join(tiers(t2, "tier_after"), "person_id", "full_outer")
    j = j.select(F.coalesce("tier_before", F.lit("absent")).alias("tier_before"),
                 F.coalesce("tier_after", F.lit("absent")).alias("tier_after"))
    return j.groupBy("tier_before", "tier_after").agg(F.count(F.lit(1)).alias("n_people")).orderBy(
        "tier_before", "tier_after")


def _neighbour_in_person(events: DataFrame, cols: list[str], out: str, previous: bool = True) -> DataFrame:
    """Attach the previous (or next) event of the same person, by (observed_at, event_id), as struct ``out``.

    Rows are windowed per person and time bucket (``_tb``), so a person with a
    huge number of events is spread over many tasks. An event at the edge of its
    bucket takes its neighbour from the person's adjacent non-empty bucket,
    found on a per-(person, bucket) summary of at most one row per bucket.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    key = F.struct("observed_at", "event_id", packed.alias("v"))
    w = Window.partitionBy("person_id", "_tb").orderBy("observed_at", "event_id")
    e = events.withColumn(out, (F.lag if previous else F.lead)(packed).over(w))
    edge = F.max(key) if previous else F.min(key)
    per_bucket = Window.partitionBy("person_id").orderBy("_tb")
    summary = (events.groupBy("person_id", "_tb").agg(edge.alias("_m"))
               .withColumn("_carry", (F.lag if previous else F.lead)(F.col("_m.v")).over(per_bucket))
               .select("person_id", "_tb", "_carry"))
    e = e.join(summary, ["person_id", "_tb"], "left")
    return e.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def _number_in_person(events: DataFrame, out: str) -> DataFrame:
    """Number each person's events 1, 2, ... by (observed_at, event_id), bucketed like above."""
    counts = events.groupBy("person_id", "_tb").agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = Window.partitionBy("person_id").orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("person_id", "_tb", F.coalesce(F.sum("_n").over(per_bucket), F.lit(0)).alias("_off"))
    w = Window.partitionBy("person_id", "_tb").orderBy("observed_at", "event_id")
    e = events.join(offsets, ["person_id", "_tb"], "left")
    return e.withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("long")).drop("_off")


# Most events of one person that one task may window over; longer histories
# are split into time buckets.
MAX_EVENTS_PER_TASK = 1_000_000


def people_history_scd2(feed: DataFrame, bucket_hours: int = 24,
                        max_events_per_task: int | None = None) -> DataFrame:
    """Type 2 history of raw feed rows (see :func:`history_of_events`)."""
    return history_of_events(distinct_events(valid_events(feed)), bucket_hours, max_events_per_task)


def history_of_events(events: DataFrame, bucket_hours: int = 24,
                      max_events_per_task: int | None = None) -> DataFrame:
    """Type 2 history: one row per version of each person's tracked values, with its validity.

    ``events`` holds valid events, each once. It is read more than once, so a
    stored table is best.

    An upsert opens a version when nothing is open or its values differ from
    the open one (NULL equal to NULL); a delete closes the open version.
    Whether a version is open only depends on the previous event, so every
    step is a neighbour lookup, never a walk over a person's whole history.
    The look-ups are plain windows per person. Only people with more events
    than one task may hold are windowed per (person, time bucket), with the
    bucket edges stitched on a small per-bucket summary.
    """
    limit = MAX_EVENTS_PER_TASK if max_events_per_task is None else max_events_per_task
    v = events.select("person_id", "event_id", "observed_at", "op", *PAYLOAD)
    # At most one person for every ``limit`` events.
    busy = [r[0] for r in v.groupBy("person_id").count().where(F.col("count") > limit).collect()]
    if not busy:
        return _versions(v)
    is_busy = F.coalesce(F.col("person_id").isin(busy), F.lit(False))
    bucket = F.floor(_utc_micros("observed_at") / F.lit(bucket_hours * 3_600_000_000))
    return _versions(v.where(~is_busy)).unionByName(_versions(v.where(is_busy).withColumn("_tb", bucket)))


def _versions(events: DataFrame) -> DataFrame:
    """The versions of the people in ``events``, windowed per time bucket where there is a column ``_tb``."""
    bucketed = "_tb" in events.columns
    per_person = Window.partitionBy("person_id").orderBy("observed_at", "event_id")

    def neighbour(df: DataFrame, cols: list[str], out: str, previous: bool) -> DataFrame:
        if bucketed:
            return _neighbour_in_person(df, cols, out, previous)
        packed = F.struct(*[F.col(c) for c in cols])
        return df.withColumn(out, (F.lag if previous else F.lead)(packed).over(per_person))

    e = neighbour(events, ["op", *PAYLOAD], "_prev", previous=True)
    tracked = F.struct(*[F.col(c) for c in PAYLOAD])
    prev_vals = F.struct(*[F.col(f"_prev.{c}").alias(c) for c in PAYLOAD])
    prev_open = F.coalesce(F.col("_prev.op") == "upsert", F.lit(False))
    opens = (F.col("op") == "upsert") & (~prev_open | ~tracked.eqNullSafe(prev_vals))
    closes = (F.col("op") == "delete") & prev_open
    bounds = e.where(opens | closes).withColumn("_opens", opens).drop("_prev", "op")
    # A version ends at the person's next boundary event.
    bounds = neighbour(bounds, ["observed_at"], "_next", previous=False)
    openers = bounds.where(F.col("_opens"))
    if bucketed:
        versions = _number_in_person(openers, "version")
    else:
        versions = openers.withColumn("version", F.row_number().over(per_person).cast("long"))
    return versions.select("person_id", "version", *PAYLOAD, F.col("observed_at").alias("valid_from"),
                           F.col("_next.observed_at").alias("valid_to"),
                           F.col("_next").isNull().alias("is_current"))


def utc_month_start(col: str) -> Column:
    """First day of the UTC calendar month holding a timestamp."""
    return F.trunc(utc_date(col), "month")


def period_end_snapshots(feed: DataFrame, period: str = "month") -> DataFrame:
    """The current people at the end of every UTC ``period`` ("month" or "day"), in one plan.

    Periods run from that of the earliest to that of the latest non-NULL event
    time. Each person's latest event per period is reduced first (map-side, so
    a very active person is cheap); the person's state at a period end is the
    latest of those up to that period, carried forward over a per-person grid
    of periods. A person's window holds one row per period, never their events.
    Returns ``period`` (the period's first day) and the current-people columns,
    upserts only.
    """
    if period == "month":
        start, step = utc_month_start, F.expr("INTERVAL 1 MONTH")
    elif period == "day":
        start, step = utc_date, F.expr("INTERVAL 1 DAY")
    else:
        raise ValueError(f"unknown period: {period}")
    v = valid_events(feed).withColumn("period", start("observed_at"))
    per_period = v.groupBy("person_id", "period").agg(
        F.max(F.struct("observed_at", "event_id", _first_delivery().alias("_first"), "op", *PAYLOAD)).alias("_e"))
    last = feed.where(F.col("observed_at").isNotNull()).agg(F.max(start("observed_at"))).collect()[0][0]
    if last is None:
        return per_period.where(F.lit(False)).select(
            "period", "person_id", *[F.col(f"_e.{c}").alias(c) for c in PAYLOAD],
            F.col("_e.observed_at").alias("last_observed_at"), F.col("_e.event_id").alias("last_event_id"))
    first = per_period.groupBy("person_id").agg(F.min("period").alias("_first_period"))
    grid = first.select("person_id", F.explode(F.sequence("_first_period", F.lit(last), step)).alias("period"))
    filled = grid.join(per_period, ["person_id", "period"], "left")
    carry = Window.partitionBy("person_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("_s", F.last("_e", ignorenulls=True).over(carry))
    return filled.where(F.col("_s.op") == "upsert").select(
        "period", "person_id", *[F.col(f"_s.{c}").alias(c) for c in PAYLOAD],
        F.col("_s.observed_at").alias("last_observed_at"), F.col("_s.event_id").alias("last_event_id"))


def month_end_snapshots(feed: DataFrame) -> DataFrame:
    """The current people at every UTC month end (see :func:`period_end_snapshots`), with ``month``."""
    return period_end_snapshots(feed, "month").withColumnRenamed("period", "month")


def person_popularity_series(feed: DataFrame) -> DataFrame:
    """Each current person's popularity at every UTC day end, for trend lines.

    One row per (day, person) from the person's first event day on, while the
    person is present (not deleted): day, person_id, popularity (as given,
    NULL if the latest upsert had none) and the event time it comes from.
    """
    s = period_end_snapshots(feed, "day")
    return s.select(F.col("period").alias("day"), "person_id", "popularity", "last_observed_at")


def month_ends(feed: DataFrame) -> list[tuple[datetime, datetime]]:
    """(month start, last microsecond of the month) for every UTC month the feed's event times span."""
    lo, hi = feed.agg(F.min("observed_at"), F.max("observed_at")).collect()[0]
    if lo is None:
        return []
    from datetime import timezone
    lo = lo.astimezone(timezone.utc) if lo.tzinfo else lo.replace(tzinfo=timezone.utc)
    hi = hi.astimezone(timezone.utc) if hi.tzinfo else hi.replace(tzinfo=timezone.utc)
    out = []
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        start = datetime(y, m, 1, tzinfo=timezone.utc)
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((start, datetime(ny, nm, 1, tzinfo=timezone.utc) - timedelta(microseconds=1)))
        y, m = ny, nm
    return out


def feed_daily_volume(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: feed rows, distinct events, valid upserts and deletes, and invalid rows.

    A health view of the landing area: a drop in rows or a jump in invalid
    rows shows up on the day it happens. Counts are by arrival (loaded_at),
    so a redelivered event counts on each day it arrives.
    """
    valid = F.coalesce(is_valid(), F.lit(False))
    op = normalized_op()
    d = feed.select(utc_date("loaded_at").alias("loaded_date"), "event_id", valid.alias("_valid"), op.alias("_op"))
    return d.groupBy("loaded_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_if(F.col("_valid") & (F.col("_op") == "upsert")).cast("long").alias("n_upserts"),
        F.count_if(F.col("_valid") & (F.col("_op") == "delete")).cast("long").alias("n_deletes"),
        F.count_if(~F.col("_valid")).cast("long").alias("n_invalid"),
    ).orderBy("loaded_date")


def feed_quality_alerts(feed: DataFrame, n: int = 14, sensitivity: float = 3.0) -> DataFrame:
    """Arrival days whose volume or quality departs strongly from the ``n`` calendar days before.

    One row per day and metric, from ``n`` days after the first day on: the
    number of rows, the percentage of invalid rows and the percentage of
    upserts without popularity. A day without rows counts as 0 rows and has no
    percentages. A value is an alert when it lies more than ``sensitivity``
    sample deviations from the mean of the days before.
    """
    upsert = normalized_op() == "upsert"
    days = feed.groupBy(utc_date("loaded_at").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(~F.coalesce(is_valid(), F.lit(False))).alias("n_invalid"),
        F.count_if(upsert).alias("n_upserts"), F.count_if(upsert & F.col("popularity").isNull()).alias("n_without"))
    calendar = days.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    metrics = {
        "n_rows": F.coalesce(F.col("n"), F.lit(0)).cast("double"),
        "pct_invalid": F.try_divide(100.0 * F.col("n_invalid"), F.col("n")),
        "pct_null_popularity": F.try_divide(100.0 * F.col("n_without"), F.col("n_upserts")),
    }
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in metrics.items()]))
    # From here on there are three rows per calendar day.
    by_day = Window.partitionBy("metric").orderBy("day")
    earlier = by_day.rowsBetween(-n, -1)
    away = F.abs(F.col("value") - F.col("expected")) > sensitivity * F.col("deviation")
    return (calendar.join(days, "day", "left").select("day", values)
            .select("*", F.avg("value").over(earlier).alias("expected"), F.stddev_samp("value").over(earlier).alias("deviation"),
                    F.row_number().over(by_day).alias("_day"))
            .where(F.col("_day") > n).drop("_day").withColumn("is_alert", F.coalesce(away, F.lit(False))))


def department_rank_movers(feed: DataFrame, t1: datetime, t2: datetime, k: int = 20) -> DataFrame:
    """The ``k`` people whose department rank changed most between ``t1`` and ``t2``.

    Both moments' current people are staged and enriched on their own rows,
    together in one pass (the moment is a partition of the model). Only people
    present at both moments in the same department are compared. ``change`` is
    the old rank minus the new one, so moving up is positive; ties in the size
    of the change are broken by person_id.
    """
    from limelight.plans.people import people_model

    def at(moment: datetime, label: int) -> DataFrame:
        return people_as_of(feed, moment).select(F.lit(label).alias("moment"), "person_id", *PAYLOAD)

    snaps = at(t1, 1).unionByName(at(t2, 2))
    model = people_model(snaps.select("moment", "person_id", "name", "gender", "known_for_department",
                                      "original_name", "popularity"), partition_by=["moment"], carry=["person_id"])
    ranks = model.select("moment", "person_id", "department", "person_name", "popularity_rank_in_department")
    before = ranks.where(F.col("moment") == 1).select(
        "person_id", "department", F.col("popularity_rank_in_department").alias("rank_before"))
    after = ranks.where(F.col("moment") == 2).select(
        "person_id", "department", "person_name", F.col("popularity_rank_in_department").alias("rank_after"))
    moved = before.join(after, ["person_id", "department"]).withColumn(
        "change", F.col("rank_before") - F.col("rank_after"))
    top = moved.orderBy(F.abs("change").desc(), F.col("person_id").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(F.abs("change").desc(), F.col("person_id").asc())).cast("long")
    return top.select(position.alias("position"), "person_id", "person_name", "department", "rank_before",
                      "rank_after", "change").orderBy("position")


def namesakes_across_departments(feed: DataFrame) -> DataFrame:
    """Trimmed names that valid upserts place in two or more departments.

    ``n_moved`` counts the people who held the name in several departments
    themselves: one such person alone is a move, several people without any
    are namesakes. Two aggregates, first per person, so a common name does not
    gather its events in one task.
    """
    # Copies of one event can differ; distinct_events picks the one that counts.
    events = distinct_events(valid_events(feed)).where(F.col("op") == "upsert")
    held = (events.select(trim_spaces("name").alias("person_name"), "person_id", F.col("known_for_department").alias("department"))
            .where("person_name <> '' and department is not null").distinct())
    people = held.groupBy("person_name", "person_id").agg(F.count("*").alias("n"))
    names = people.groupBy("person_name").agg(F.count("*").alias("n_people"), F.count_if(F.col("n") > 1).alias("n_moved"))
    departments = (held.select("person_name", "department").distinct().groupBy("person_name")
                   .agg(F.count("*").alias("n_departments")).where("n_departments > 1"))
    kind = F.when(F.col("n_people") == 1, "move").when(F.col("n_moved") == 0, "namesakes").otherwise("both")
    return names.join(departments, "person_name").select("person_name", "n_people", "n_departments", "n_moved", kind.alias("kind"))
