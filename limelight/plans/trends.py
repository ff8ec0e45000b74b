"""Who stood out when: the history of the daily charts, and scores far above a person's own past month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limelight.functions.numeric import exact_mean
from limelight.plans.feed import distinct_events, latest_state, utc_date, valid_events

MICROS_PER_DAY = 86_400_000_000


def daily_charts(feed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most popular people at the end of every UTC day: day, person_id, rank.

    A score holds for a span of days. Each span is cut into blocks of 1, 2, 4,
    ... days that start at multiples of their length, and only the ``k`` best
    of a block can be in the charts of its days. So only these few are spread
    over single days, not everyone.
    """
    events = valid_events(feed).withColumn("day", F.unix_date(utc_date("observed_at")))
    first, last = events.agg(F.min("day"), F.max("day")).first()
    first, n_days = first or 0, (last or 0) - (first or 0) + 1
    following = F.lead("day", 1, first + n_days).over(Window.partitionBy("person_id").orderBy("day"))
    spans = (latest_state(events, ["day"])
             .select("person_id", "op", "popularity", (F.col("day") - first).alias("start"), (following - first).alias("until"))
             .where("op = 'upsert' and popularity is not null"))

    # An odd block at either edge of a span has no larger block within the span.
    blocks = (spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_days.bit_length()))).alias("level"))
              .selectExpr("*", "shiftright(start + shiftleft(1, level) - 1, level) as low", "shiftright(until, level) as high")
              .where("low < high")
              .selectExpr("person_id", "popularity", "level", "explode(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))) as block")
              .where("block is not null"))
    best = Window.partitionBy("level", "block").orderBy(F.desc("popularity"), "person_id")
    leaders = blocks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    days = F.expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
    of_day = Window.partitionBy("day").orderBy(F.desc("popularity"), "person_id")
    return (leaders.select("person_id", "popularity", F.explode(days).alias("day"))
            .withColumn("rank", F.row_number().over(of_day)).where(F.col("rank") <= k)
            .select(F.date_from_unix_date(F.col("day") + first).alias("day"), "person_id", F.col("rank").cast("long").alias("rank")))


def top_100_history(feed: DataFrame, k: int = 100) -> DataFrame:
    """Per person who was ever in the daily chart: days and unbroken stays in it, the best rank and the days at it."""
    in_order = Window.partitionBy("person_id").orderBy("day")
    # Within an unbroken stay, the day and its number among the person's days grow together.
    stays = (daily_charts(feed, k)
             .withColumns({"stay": F.unix_date("day") - F.row_number().over(in_order),
                           "best_rank": F.min("rank").over(Window.partitionBy("person_id"))})
             .groupBy("person_id", "best_rank", "stay")
             .agg(F.count("*").alias("n"), F.count_if(F.col("rank") == F.col("best_rank")).alias("at_best"),
                  F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    return stays.groupBy("person_id").agg(
        F.sum("n").alias("n_days"), F.count("*").alias("n_stays"), F.max("n").alias("longest_stay"), F.min("best_rank").alias("best_rank"),
        F.sum("at_best").alias("days_at_best"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def popularity_breakouts(feed: DataFrame, min_events: int = 5, factor: float = 1.5, days: int = 30) -> DataFrame:
    """Updates whose score is more than ``factor`` times the mean of the person's updates in the ``days`` before.

    Every score is added to a running total at its own time and taken out
    again ``days`` later, so the total always covers the window. Totals run
    within one day of a person and start from those of the days before: a
    person with a large part of all events is spread over many tasks.
    """
    events = distinct_events(valid_events(feed)).where("op = 'upsert' and popularity is not null")
    at, score = F.unix_micros("observed_at"), F.col("popularity").cast("decimal(38,12)")
    event = F.struct("event_id", "observed_at", "popularity")
    steps = events.select("person_id", F.inline(F.array(
        F.struct(at.alias("at"), F.lit(1).alias("n"), score.alias("score"), event.alias("event")),
        F.struct((at + days * MICROS_PER_DAY).alias("at"), F.lit(-1).alias("n"), (-score).alias("score"), F.lit(None).alias("event")))))
    steps = steps.withColumn("day", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)))

    earlier_days = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = (steps.groupBy("person_id", "day").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
             .select("person_id", "day", F.sum("n").over(earlier_days).alias("n_start"), F.sum("score").over(earlier_days).alias("score_start")))
    # Steps at the same moment do not count for each other.
    earlier = Window.partitionBy("person_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = (steps.withColumns({"n": F.sum("n").over(earlier), "score": F.sum("score").over(earlier)})
              .where("event is not null").join(start, ["person_id", "day"]))

    def total(name: str):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_start", F.lit(0))

    return (totals.select("event.event_id", "person_id", "event.observed_at", "event.popularity", total("n").alias("n_baseline"),
                          exact_mean(total("score"), total("n")).alias("baseline_mean"))
            .where((F.col("n_baseline") >= min_events) & (F.col("baseline_mean") > 0)
                   & (F.col("popularity") > factor * F.col("baseline_mean")))
            .withColumn("ratio", F.col("popularity") / F.col("baseline_mean")))
