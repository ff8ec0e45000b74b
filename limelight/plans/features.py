"""Monthly person features as they were known at each moment, and a forecast learned from them.

The feed has two clocks: when something was observed and when it arrived. A
feature for a cutoff may only use rows that had been observed and had arrived
before it; the outcome beside it may have arrived at any time.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limelight.functions.numeric import exact_mean
from limelight.plans.feed import distinct_events, utc_month_start, valid_events
from limelight.sources.intermediate import stored

RECENT_DAYS = 30
FEATURE_COLUMNS = ["cutoff", "person_id", "popularity", "days_since_update", "n_updates_30d", "mean_popularity_30d", "next_popularity"]


def _start(month: Column) -> Column:
    """The first moment (UTC) of a month given by its first day."""
    return F.timestamp_micros(F.unix_date(month).cast("long") * 86_400_000_000)


def _next_month(month: Column) -> Column:
    return F.add_months(month, 1)


def _log(popularity: Column) -> Column:
    """Scores are compared on a logarithmic scale, on which a change means the same for everyone."""
    return F.log1p(F.greatest(popularity, F.lit(0.0)))


def point_in_time_features(feed: DataFrame) -> DataFrame:
    """The columns FEATURE_COLUMNS of :func:`known_features`."""
    return known_features(feed).select(*FEATURE_COLUMNS)


def known_features(feed: DataFrame) -> DataFrame:
    """One row per month start (UTC) and person whose latest event known by then is an upsert.

    Beside FEATURE_COLUMNS it has ``n_scores`` and ``mean_log``: the number of
    scores known so far and the mean of their logarithms.

    Months run from the one after the earliest valid event to the one after the
    latest. Every event is reduced to the month it becomes known in and the one
    or two months whose recent updates it belongs to, so a person with a tenth
    of all rows is a few rows per month before anything is sorted.
    """
    events = distinct_events(valid_events(feed)).select(
        "person_id", "event_id", "op", "popularity", "observed_at", utc_month_start("observed_at").alias("observed_month"),
        F.greatest(_next_month(utc_month_start("observed_at")), _next_month(utc_month_start("loaded_at"))).alias("known"))
    latest = F.max(F.struct("observed_at", "event_id", "op", "popularity"))
    upserts = events.where(F.col("op") == "upsert")

    # The latest event known at each month start is the latest of those that became known up to it.
    last = events.agg(F.max(_next_month(F.col("observed_month")))).first()[0]
    scores = F.when(F.col("op") == "upsert", _log(F.col("popularity")))
    learned = (events.where(F.col("known") <= F.lit(last)).groupBy("person_id", "known")
               .agg(latest.alias("event"), F.sum(scores).alias("sum_log"), F.count(scores).alias("n_scores")))
    first = learned.groupBy("person_id").agg(F.min("known").alias("first"))
    months = first.select("person_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("person_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = (months.join(learned.withColumnRenamed("known", "month"), ["person_id", "month"], "left")
             .withColumns({"event": F.max("event").over(so_far), "n_scores": F.sum("n_scores").over(so_far),
                           "mean_log": F.sum("sum_log").over(so_far) / F.sum("n_scores").over(so_far)})
             .where("event.op = 'upsert'"))

    # A span of 30 days holds one or two month starts.
    following = F.explode(F.array(_next_month(F.col("observed_month")), F.add_months("observed_month", 2)))
    recent = (upserts.select("person_id", "popularity", "observed_at", "known", following.alias("month"))
              .where((F.col("known") <= F.col("month")) & (F.col("observed_at") >= _start(F.date_sub("month", RECENT_DAYS))))
              .groupBy("person_id", "month")
              .agg(F.count("*").alias("n_updates_30d"),
                   exact_mean(F.sum(F.col("popularity").cast("decimal(38,9)")), F.count("popularity")).alias("mean_popularity_30d")))
    outcomes = (upserts.groupBy("person_id", F.col("observed_month").alias("month"))
                .agg(F.max(F.struct("observed_at", "event_id", "popularity"))["popularity"].alias("next_popularity")))

    cutoff = _start(F.col("month"))
    age = (F.unix_micros(cutoff) - F.unix_micros("event.observed_at")) / F.lit(86_400_000_000.0)
    return (state.join(recent, ["person_id", "month"], "left").join(outcomes, ["person_id", "month"], "left")
            .select(cutoff.alias("cutoff"), "person_id", "event.popularity", age.alias("days_since_update"),
                    F.coalesce("n_updates_30d", F.lit(0)).alias("n_updates_30d"), "mean_popularity_30d", "next_popularity",
                    "n_scores", "mean_log"))


def _with_signals(known: DataFrame) -> DataFrame:
    """How far the person's recent and long-term means lie from their present score; the latter also damped for few scores."""
    now = _log(F.col("popularity"))
    level = F.coalesce(F.col("mean_log"), now) - now
    return known.where(F.col("popularity").isNotNull()).withColumns({
        "now": now, "to_recent": _log(F.coalesce("mean_popularity_30d", "popularity")) - now,
        "to_level": level, "to_level_damped": level / F.greatest("n_scores", F.lit(1))})


def forecast_popularity(feed: DataFrame) -> DataFrame:
    """Forecast the scores of the latest month that has outcomes: person_id, popularity, next_popularity, predicted_popularity.

    The model predicts the change of a score from earlier months. It sees only
    rows that were observed and had arrived before the forecast month, also for
    the outcomes it learns from. Without any, scores are forecast unchanged.
    """
    table = stored(_with_signals(known_features(feed)))
    latest = table.where(F.col("next_popularity").isNotNull()).agg(F.max("cutoff")).first()[0]
    now = table.where(F.col("cutoff") == F.lit(latest))
    before = feed.where((F.col("observed_at") < F.lit(latest)) & (F.col("loaded_at") < F.lit(latest)))
    examples = stored(_with_signals(known_features(before)).where(F.col("next_popularity").isNotNull() & (F.col("cutoff") < F.lit(latest)))
                      .withColumn("change", _log(F.col("next_popularity")) - F.col("now")))
    predicted = F.col("popularity")
    if not examples.isEmpty():
        signals = VectorAssembler(inputCols=["to_recent", "to_level", "to_level_damped"], outputCol="signals")
        # Few outcomes lie far off; the Huber loss keeps them from deciding the model.
        model = LinearRegression(featuresCol="signals", labelCol="change", loss="huber", maxIter=50).fit(signals.transform(examples))
        now = model.transform(signals.transform(now))
        predicted = F.greatest(F.expm1(F.col("now") + F.col("prediction")), F.lit(0.0))
    return now.select("person_id", "popularity", "next_popularity", predicted.alias("predicted_popularity"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: people with an outcome, and the mean error on the logarithmic scale of the forecast and of the unchanged scores."""
    def error(column: str) -> Column:
        return F.avg(F.abs(_log(F.col(column)) - _log(F.col("next_popularity"))))

    known = forecast.where(F.col("next_popularity").isNotNull())
    return known.agg(F.count("*").alias("n_people"), error("predicted_popularity").alias("model_error"), error("popularity").alias("unchanged_error"))
