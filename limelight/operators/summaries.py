"""Segment summaries shared by the marts: counts, score statistics and rank-based medians."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from limelight.functions.numeric import exact_mean, round_decimal, round_half_away
from limelight.operators.sizing import broadcast_if_small


def category_counts(col: str, values: Sequence[str], prefix: str = "n_") -> list[Column]:
    """One count per category value (0 when absent); NULL counts in none."""
    return [F.count_if(F.col(col) == F.lit(v)).cast("long").alias(prefix + v) for v in values]


def score_summary(score: str = "popularity_score", digits: int = 3) -> list[Column]:
    """Mean, max, min, sample deviation and sum of the non-NULL scores, rounded.

    The mean is ``sum / count`` as a double and the deviation is NULL below
    two values; max, min and sum are decimals rounded exactly.
    """
    s = F.col(score)
    return [
        round_half_away(exact_mean(F.sum(s), F.count(s)), digits).alias("avg_popularity"),
        round_decimal(F.max(s), digits, 10).alias("max_popularity"),
        round_decimal(F.min(s), digits, 10).alias("min_popularity"),
        round_half_away(F.stddev_samp(s), digits).alias("stddev_popularity"),
        round_decimal(F.sum(s), digits, 20).alias("sum_popularity"),
    ]


def rank_median(
    df: DataFrame, by: str, rank_col: str, score: str = "popularity_score", digits: int = 3
) -> DataFrame:
    """Exact median of the non-NULL scores per group, read off an exact in-group rank.

    Scores are ranked descending with NULLs last, so the non-NULL scores hold
    ranks 1..n and the median sits at ranks ``n // 2 + 1`` and ``(n + 1) // 2``.
    Only those rows are kept, so no group's values are ever held together in
    memory, however large or skewed the group.
    """
    n = (df.groupBy(by).agg(F.count(score).alias("_n_scores")).where(F.col("_n_scores") > 0)
         .withColumnRenamed(by, "_by"))
    rows = df.select(by, rank_col, score)
    mid = (rows.join(broadcast_if_small(n), rows[by].eqNullSafe(n["_by"]))
           .where((F.col(rank_col) == F.floor(F.col("_n_scores") / 2) + 1)
                  | (F.col(rank_col) == F.floor((F.col("_n_scores") + 1) / 2))))
    med = (F.min(score) + F.max(score)) / F.lit(2)
    return mid.groupBy(by).agg(round_decimal(med, digits, 10).alias("median_popularity"))


def median_from_ranks(rank_col: str, n_col: str, score: str = "popularity_score", digits: int = 3) -> Column:
    """Aggregate: exact median of the group's non-NULL scores, given each row's in-group rank and score count.

    Scores are ranked descending with NULLs last, so the median sits at ranks
    ``n // 2 + 1`` and ``(n + 1) // 2``; two conditional aggregates pick those
    rows in the same pass as the other statistics.
    """
    n = F.col(n_col)
    r = F.col(rank_col)
    upper = F.max(F.when(r == F.floor(n / 2) + 1, F.col(score)))
    lower = F.max(F.when(r == F.floor((n + 1) / 2), F.col(score)))
    return round_decimal((upper + lower) / F.lit(2), digits, 10)


def null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on keys where NULL matches NULL, keeping the left key columns."""
    r = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, [left[k].eqNullSafe(r[f"_right_{k}"]) for k in keys])
    return left.join(r, same, "left").drop(*[f"_right_{k}" for k in keys])


def tier_counts(tier: str = "popularity_tier") -> list[Column]:
    """Rows per popularity tier."""
    return [F.count_if(F.col(tier) == F.lit(t)).cast("long").alias(f"n_{t}_tier") for t in ("high", "medium", "low")]


def score_to_decimal3(col: Column) -> Column:
    """A rounded score as ``decimal(10,3)``."""
    return round_decimal(col, 3, 10).cast(DecimalType(10, 3))
