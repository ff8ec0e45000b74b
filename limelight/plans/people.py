"""Staging and enrichment of the raw people list.

``stage_people`` cleans and types the raw rows and gives each a deterministic
surrogate key; ``enrich_people`` adds tiers, exact ranks, percentiles,
department z-scores, the top-1% flag and group sizes. Both keep one row per
raw row: repeated rows stay separate people.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from limelight.functions.classify import decode_codes, popularity_tier
from limelight.functions.numeric import exact_mean, round_half_away, score_decimal
from limelight.functions.text import trim_spaces
from limelight.operators.ranking import RANGE, group_offsets, number_rows, rank_in_groups
from limelight.operators.summaries import null_safe_join
from limelight.sources.intermediate import stored

RAW_COLUMNS = ["name", "gender", "known_for_department", "original_name", "popularity"]

STAGED_COLUMNS = [
    "person_sk", "person_name", "original_name", "gender", "gender_code",
    "department", "popularity_score", "has_translated_name",
]

ENRICHED_COLUMNS = STAGED_COLUMNS + [
    "popularity_tier", "popularity_rank_overall", "popularity_rank_in_department",
    "popularity_rank_in_gender", "popularity_percentile", "popularity_zscore_in_department",
    "is_top_1_pct", "department_size", "gender_size",
]

# Extra columns of :func:`people_model`: the number of non-NULL scores in the
# row's department and gender. With the in-group ranks they locate each
# group's median rows, so the marts need no second pass.
SCORE_COUNT_COLUMNS = ["n_scores_in_department", "n_scores_in_gender"]

UNKNOWN_DEPARTMENT = "Unknown"

# The surrogate key's order: raw score descending, then the raw text columns
# and the code ascending, NULLs last throughout. Rows tied on all of it are
# identical, so the numbering of ties cannot be told apart.
_TEXT_KEYS = ["_raw_name", "_raw_original_name", "gender_code", "_raw_department"]


def _cleaned(raw: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        *[F.col(c) for c in partition_by],
        trim_spaces("name").alias("person_name"),
        trim_spaces("original_name").alias("original_name"),
        decode_codes("gender").alias("gender"),
        F.col("gender").cast("int").alias("gender_code"),
        F.coalesce(F.col("known_for_department"), F.lit(UNKNOWN_DEPARTMENT)).alias("department"),
        score_decimal("popularity").alias("popularity_score"),
        (F.col("name") != F.col("original_name")).alias("has_translated_name"),
        F.col("popularity").alias("_raw_popularity"),
        F.col("name").alias("_raw_name"),
        F.col("original_name").alias("_raw_original_name"),
        F.col("known_for_department").alias("_raw_department"),
    )


def with_tier(people: DataFrame) -> DataFrame:
    """Add the popularity tier."""
    return people.withColumn("popularity_tier", popularity_tier("popularity_score"))


def scored_people(raw: DataFrame) -> DataFrame:
    """The cleaned people with their tier, but without keys and ranks: one scan of the raw rows.

    Enough for counts, means and top lists. ``best_first`` sorts the rows as
    the surrogate key does.
    """
    keys = [-F.col("_raw_popularity"), *map(F.col, _TEXT_KEYS)]
    best_first = F.struct(*[F.struct(k.isNull(), k) for k in keys])
    return with_tier(_cleaned(raw).select("person_name", "gender", "department", "popularity_score", "has_translated_name",
                                          best_first.alias("best_first")))


def _numbered(raw: DataFrame, partition_by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The staged people, stored in key order, with their partition's number of rows and of scores."""
    p = list(partition_by)
    order = [*map(F.col, p), F.desc_nulls_last("_raw_popularity"), *map(F.asc_nulls_last, [*_TEXT_KEYS, *carry])]
    keep = [*p, *carry, *[c for c in STAGED_COLUMNS if c != "person_sk"]]
    rows = number_rows(_cleaned(raw, [*p, *carry]), order, keep, "_number")
    totals = rows.groupBy(*p).agg((F.min("_number") - 1).alias("_start"), F.count("*").alias("_n_people"),
                                  F.count("popularity_score").alias("_n_scores"))
    if p:
        rows = null_safe_join(rows, stored(totals), *p)
    else:
        rows = rows.withColumns({c: F.lit(v).cast("long") for c, v in totals.first().asDict().items()})
    return rows.withColumn("person_sk", F.col("_number") - F.col("_start")).drop("_number", "_start")


def stage_people(raw: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """The staging model: eight typed columns and the surrogate key ``person_sk`` (1..N).

    With ``partition_by`` (for example a snapshot month) each partition is
    staged on its own rows: keys restart at 1 in every partition.
    """
    return _numbered(raw, partition_by).select(*partition_by, *STAGED_COLUMNS)


def _zscore(score: Column, mean: Column, sd: Column) -> Column:
    z = round_half_away((score.cast("double") - mean) / sd, 4)
    return (F.when(sd.isNull() | (sd == 0), F.lit(0))
            .when(score.isNull(), F.lit(None))
            .otherwise(z)).cast(DecimalType(14, 4))


def enrich_people(raw: DataFrame, high: float = 10.0, medium: float = 3.0, top_fraction: str = "0.01") -> DataFrame:
    """The intermediate model: staging plus tier, ranks, percentile, z-score, top flag and sizes."""
    return people_model(raw, high, medium, top_fraction).select(*ENRICHED_COLUMNS)


def people_model(
    raw: DataFrame,
    high: float = 10.0,
    medium: float = 3.0,
    top_fraction: str = "0.01",
    partition_by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """The enriched people plus :data:`SCORE_COUNT_COLUMNS`, the input of the marts.

    All ranks follow score descending (NULLs last) then ``person_sk``, which is
    the surrogate key's own order, so the overall rank equals ``person_sk``. The
    raw rows are sorted and stored once; all else reads the stored rows.
    With ``partition_by`` each partition (for example a snapshot month) is
    enriched on its own rows, all partitions in the same pass. ``carry``
    columns of the input (for example a source id) are passed through and
    order people whose records are identical.
    """
    p, carry = list(partition_by), [c for c in carry if c not in partition_by]
    by_department, by_gender, by_score = [*p, "department"], [*p, "gender"], [*p, "popularity_score"]
    rows = _numbered(raw, p, carry)
    score = F.col("popularity_score")

    # The small tables are stored, so that Spark picks each join by the table's actual size.
    spread = stored(rows.groupBy(*by_department).agg(exact_mean(F.sum(score), F.count(score)).alias("_mean"),
                                                     F.stddev_samp(score).alias("_deviation")))
    counts = stored(rows.groupBy(RANGE, *by_department, "gender").agg(F.count("*").alias("_size"), F.count(score).alias("_scored")))
    # Equal scores follow one another, so the last of them tells how many people score less.
    ties = stored(rows.groupBy(RANGE, *by_score).agg(F.max("person_sk").alias("_last"))
                  .withColumn("_last", F.max("_last").over(Window.partitionBy(*by_score))))

    ranked = rows.repartition(RANGE)
    for groups, name in ((by_department, "department"), (by_gender, "gender")):
        named = counts.withColumnsRenamed({"_size": f"{name}_size", "_scored": f"n_scores_in_{name}"})
        rank = f"popularity_rank_in_{name}"
        offsets = group_offsets(named, groups, [f"{name}_size", f"n_scores_in_{name}"], rank)
        ranked = rank_in_groups(ranked, offsets, groups, "person_sk", rank)
    ranked = null_safe_join(null_safe_join(ranked, ties, RANGE, *by_score), spread, *by_department)

    lower = F.col("_n_scores") - F.when(score.isNull(), 0).otherwise(F.col("_last"))
    others = F.col("_n_people") - 1
    percentile = F.when(others <= 0, F.lit(0.0)).otherwise(round_half_away(lower / others.cast("double"), 4))
    top = F.ceil(F.col("_n_people").cast("decimal(20,0)") * F.lit(Decimal(top_fraction)))
    return ranked.select(
        *p,
        *carry,
        *STAGED_COLUMNS,
        popularity_tier("popularity_score", high, medium).alias("popularity_tier"),
        F.col("person_sk").alias("popularity_rank_overall"),
        "popularity_rank_in_department",
        "popularity_rank_in_gender",
        percentile.cast(DecimalType(5, 4)).alias("popularity_percentile"),
        _zscore(score, F.col("_mean"), F.col("_deviation")).alias("popularity_zscore_in_department"),
        (F.col("person_sk") <= top).alias("is_top_1_pct"),
        "department_size",
        "gender_size",
        *SCORE_COUNT_COLUMNS,
    )
