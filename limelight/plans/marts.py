"""The six published marts, built from the enriched people.

Each function is a pure DataFrame builder; publishing (replacing the stored
table) is done by :mod:`limelight.sources.warehouse`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limelight.functions.numeric import exact_mean, percent, round_decimal, round_half_away
from limelight.operators.sizing import broadcast_if_small
from limelight.operators.summaries import (
    category_counts,
    median_from_ranks,
    null_safe_join,
    rank_median,
    score_summary,
    tier_counts,
)
from limelight.plans.people import ENRICHED_COLUMNS

# The columns that tell a mart's rows apart.
MART_KEYS = {
    "fct_people": ["person_sk"],
    "dim_department_stats": ["department"],
    "dim_gender_stats": ["gender"],
    "mart_top_100": ["rank"],
    "mart_department_gender_matrix": ["department", "gender"],
    "mart_global_kpis": [],
}

GENDERS = ("female", "male", "non_binary", "not_specified")

MART_NAMES = (
    "fct_people",
    "dim_department_stats",
    "dim_gender_stats",
    "mart_top_100",
    "mart_department_gender_matrix",
    "mart_global_kpis",
)


def fct_people(enriched: DataFrame) -> DataFrame:
    """The fact mart: every enriched person with all 17 columns unchanged."""
    return enriched.select(*ENRICHED_COLUMNS)



def _segment_stats(enriched: DataFrame, by: list[str], rank_col: str, n_col: str) -> DataFrame:
    """One aggregate pass per group; the median comes from the in-group ranks.

    With the score counts of :func:`limelight.plans.people.people_model` the
    median is part of the same aggregate; otherwise it is located by a second,
    filtered pass over the rows.
    """
    one_pass = n_col in enriched.columns
    stats = enriched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_people"),
        *category_counts("gender", GENDERS),
        *score_summary(),
        *tier_counts(),
        # The leader is the row ranked first in its group, whatever its name.
        F.min_by("person_name", rank_col).alias("top_person_name"),
        *([median_from_ranks(rank_col, n_col).alias("median_popularity")] if one_pass else []),
    )
    if one_pass:
        return stats
    if len(by) != 1:
        raise ValueError("partitioned statistics need the score counts of people_model")
    med = rank_median(enriched, by[0], rank_col)
    return null_safe_join(stats, broadcast_if_small(med), by[0])


def dim_department_stats(enriched: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Per department: size, gender counts, score statistics, tiers, share of women and leader.

    With ``partition_by`` (for example a snapshot month) one row per partition and department.
    """
    p = list(partition_by)
    s = _segment_stats(enriched, p + ["department"], "popularity_rank_in_department", "n_scores_in_department")
    return s.select(
        *p,
        "department", "n_people", "n_female", "n_male", "n_non_binary", "n_not_specified",
        "avg_popularity", "median_popularity", "max_popularity", "min_popularity",
        "stddev_popularity", "sum_popularity", "n_high_tier", "n_medium_tier", "n_low_tier",
        percent(F.col("n_female"), F.col("n_people")).alias("pct_female"),
        "top_person_name",
        F.col("max_popularity").alias("top_person_popularity"),
    ).orderBy(*p, F.col("n_people").desc(), F.col("department").asc())


def dim_gender_stats(enriched: DataFrame) -> DataFrame:
    """Per gender (NULL is one row): size, share of all people, statistics, tiers and leader."""
    s = _segment_stats(enriched, ["gender"], "popularity_rank_in_gender", "n_scores_in_gender")
    total = F.sum("n_people").over(Window.partitionBy())  # over the aggregated rows only
    return s.select(
        "gender", "n_people",
        percent(F.col("n_people"), total).alias("pct_of_total"),
        "avg_popularity", "median_popularity", "max_popularity", "min_popularity",
        "stddev_popularity", "sum_popularity", "n_high_tier", "n_medium_tier", "n_low_tier",
        "top_person_name",
        F.col("max_popularity").alias("top_person_popularity"),
    ).orderBy(F.col("n_people").desc(), F.col("gender").asc_nulls_last())


def mart_top_100(enriched: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best overall ranks: a filter on the exact rank, no global sort."""
    return (enriched.where(F.col("popularity_rank_overall") <= F.lit(n))
            .select(F.col("popularity_rank_overall").alias("rank"), "person_name", "department",
                    "popularity_score", "gender")
            .orderBy("rank"))


def top_people(people: DataFrame, n: int = 100) -> DataFrame:
    """The same rows as :func:`mart_top_100` from scored people: each task keeps its ``n`` best."""
    rank = F.row_number().over(Window.orderBy("best_first"))  # over the n rows that are left
    return (people.orderBy("best_first").limit(n)
            .select(rank.cast("long").alias("rank"), "person_name", "department", "popularity_score", "gender")
            .orderBy("rank"))


def department_sizes(people: DataFrame) -> DataFrame:
    """Per department its people and the share of women: one aggregate."""
    sizes = people.groupBy("department").agg(F.count(F.lit(1)).alias("n_people"), *category_counts("gender", ("female",)))
    return sizes.select("department", "n_people", percent(F.col("n_female"), F.col("n_people")).alias("pct_female"))


def mart_department_gender_matrix(fct: DataFrame) -> DataFrame:
    """Observed (department, gender) pairs: size, mean score and share of the department."""
    pairs = fct.groupBy("department", "gender").agg(
        F.count(F.lit(1)).alias("n_people"),
        round_half_away(exact_mean(F.sum("popularity_score"), F.count("popularity_score")), 3).alias("avg_popularity"),
    )
    dept_total = F.sum("n_people").over(Window.partitionBy("department"))
    return pairs.select(
        "department", "gender", "n_people", "avg_popularity",
        percent(F.col("n_people"), dept_total).alias("pct_of_department"),
    ).orderBy("department", F.col("gender").asc_nulls_last())


def mart_global_kpis(fct: DataFrame, best_first: str = "popularity_rank_overall") -> DataFrame:
    """One row of headline figures; on empty input the counts are 0 and the rest NULL.

    The top person is the one with the least ``best_first``.
    """
    k = fct.agg(
        F.count(F.lit(1)).alias("total_people"),
        F.count_distinct("department").alias("n_departments"),
        round_half_away(exact_mean(F.sum("popularity_score"), F.count("popularity_score")), 3).alias("avg_popularity_score"),
        round_decimal(F.max("popularity_score"), 3, 10).alias("max_popularity_score"),
        F.count_if(F.col("gender") == "female").alias("_n_female"),
        F.min_by("person_name", best_first).alias("top_person_name"),
        F.count_if(F.col("popularity_tier") == "high").alias("n_high_tier"),
    )
    return k.select(
        F.col("total_people").cast("long"), F.col("n_departments").cast("long"),
        "avg_popularity_score", "max_popularity_score",
        percent(F.col("_n_female"), F.col("total_people")).alias("pct_female"),
        "top_person_name", F.col("n_high_tier").cast("long"),
    )


def kpi_cube(people: DataFrame) -> DataFrame:
    """The headline figures for every choice of department, gender and tier, each fixed to a value or left open.

    Takes scored people. They are first counted per department, gender and
    tier; the choices are worked out from these few rows, so no person is
    copied. A column left open is NULL and flagged by its ``all_`` column.
    """
    keys = {"department": "all_departments", "gender": "all_genders", "popularity_tier": "all_tiers"}
    score = F.col("popularity_score")
    cells = people.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(score).alias("total"), F.count(score).alias("n_scores"),
                                      F.max(score).alias("highest"), F.min(F.struct("best_first", "person_name")).alias("top"))
    # The figures need the values of the columns that are left open, too.
    cells = cells.withColumns({"in_department": F.col("department"), "women": F.when(F.col("gender") == "female", F.col("n")).otherwise(0),
                               "high": F.when(F.col("popularity_tier") == "high", F.col("n")).otherwise(0)})
    total = F.sum("n")
    return cells.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
        total.alias("total_people"), F.count_distinct("in_department").alias("n_departments"),
        round_half_away(exact_mean(F.sum("total"), F.sum("n_scores")), 3).alias("avg_popularity_score"),
        round_decimal(F.max("highest"), 3, 10).alias("max_popularity_score"),
        percent(F.sum("women"), total).alias("pct_female"), F.min("top")["person_name"].alias("top_person_name"),
        F.sum("high").alias("n_high_tier"))


def build_marts(enriched: DataFrame) -> dict[str, DataFrame]:
    """All six marts from one enriched frame (persist it first: every mart reads it)."""
    fct = fct_people(enriched)
    return {
        "fct_people": fct,
        "dim_department_stats": dim_department_stats(enriched),
        "dim_gender_stats": dim_gender_stats(enriched),
        "mart_top_100": mart_top_100(enriched),
        "mart_department_gender_matrix": mart_department_gender_matrix(fct),
        "mart_global_kpis": mart_global_kpis(fct),
    }


def changed_values(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per column outside ``keys``: the rows of ``before`` and how many have another value in ``after``.

    Both hold the same keys. Values are compared exactly, NULL equal to NULL.
    """
    columns = [c for c in before.columns if c not in keys]
    rows = before.select(*keys, F.struct(*columns).alias("before"))
    later = after.select(*keys, F.struct(*columns).alias("after"))
    # Without keys both have one row.
    pairs = null_safe_join(rows, later, *keys) if keys else rows.join(later, F.lit(True), "left")
    counts = pairs.agg(F.count("*").alias("n_rows"), *[
        F.count_if(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))).alias(f"changed_{c}") for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), "n_rows", F.col(f"changed_{c}").alias("n_changed")) for c in columns])))


QUANTILES = (("p10", "0.10"), ("p25", "0.25"), ("p50", "0.50"), ("p75", "0.75"), ("p90", "0.90"))


def department_score_quantiles(enriched: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Per department: the nearest-rank quantiles of the non-NULL scores, exactly, in one pass.

    The q-quantile is the score at ascending position ``ceil(q * n)``. Scores
    are ranked descending with NULLs last, so that position is descending rank
    ``n - ceil(q * n) + 1``: each quantile is one conditional aggregate over
    the exact in-department rank, and no department's scores are gathered.
    """
    from decimal import Decimal
    n = F.col("n_scores_in_department")
    rank = F.col("popularity_rank_in_department")
    picks = []
    for name, q in quantiles:
        pos = F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(q)))
        picks.append(F.max(F.when(rank == n - pos + 1, F.col("popularity_score"))).alias(name))
    s = enriched.where(n > 0).groupBy("department").agg(F.max(n).alias("n_scores"), *picks)
    return s.orderBy("department")
