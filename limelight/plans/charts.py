"""The data of the report charts, read from the stored marts alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limelight.functions.text import display_label
from limelight.plans import reports
from limelight.plans.marts import GENDERS


def _points(df: DataFrame, chart: str, item: Column, measures: Sequence[str], label: Column | None = None) -> DataFrame:
    """One row per row and measure of ``df``: chart, item, measure, label (the item unless given) and value."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    item = item.cast("string")
    points = df.select(F.lit(chart).alias("chart"), item.alias("item"), (item if label is None else label).alias("label"), F.inline(values))
    return points.select("chart", "item", "measure", "label", "value")


def chart_data(marts: Mapping[str, DataFrame]) -> DataFrame:
    """The points of all nine charts: chart, item, measure, label and value.

    People are labelled ``name (department)``, NULL for a NULL name. ``marts``
    holds the stored marts by name; nothing else is read.
    """
    people, departments, genders = (marts[n] for n in ("fct_people", "dim_department_stats", "dim_gender_stats"))
    person = display_label("person_name", "department")
    counts = marts["mart_department_gender_matrix"].groupBy("department").agg(
        *[F.coalesce(F.sum(F.when(F.col("gender") == g, F.col("n_people"))), F.lit(0)).alias(g) for g in GENDERS])
    leaders = reports.top_k_by_category(people.withColumn("best_first", F.col("person_sk")))
    charts = [
        _points(reports.leaderboard(marts["mart_top_100"]), "top15", F.col("rank"), ["popularity_score"], person),
        _points(departments, "people_by_department", F.col("department"), ["n_people"]),
        _points(genders, "gender_distribution", F.col("gender"), ["n_people", "pct_of_total"]),
        _points(departments, "avg_popularity_by_department", F.col("department"), ["avg_popularity", "median_popularity", "n_people"]),
        _points(reports.diversity_ranking(departments), "diversity_by_department", F.col("department"), ["pct_female", "n_people"]),
        _points(reports.score_histogram(people), "popularity_distribution", F.col("bin"), ["bin_start", "bin_end", "n_people", "mean_score"]),
        _points(counts, "department_gender_heatmap", F.col("department"), GENDERS),
        _points(reports.tier_summary(people), "popularity_tiers", F.col("popularity_tier"),
                ["n_people", "avg_score", "min_score", "max_score", "pct_of_total"]),
        _points(leaders, "top10_by_gender", F.concat_ws(" ", "gender", "rank"), ["popularity_score"], person),
    ]
    return reduce(DataFrame.unionByName, charts)
