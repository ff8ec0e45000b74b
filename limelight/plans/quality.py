"""Data-quality checks: each returns the violating rows, so an empty result passes.

``quality_report`` runs the whole suite, fusing the row-level checks of each
table into one aggregate pass over it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limelight.operators.sizing import broadcast_if_small

TIERS = ("high", "medium", "low")

STAGED_NOT_NULL = ("person_sk", "person_name", "original_name", "gender", "department", "popularity_score")


def check_not_null(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row (column_name, key) per checked column that is NULL in a row; one pass over ``df``."""
    hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.explode(F.array_compact(hits)).alias("column_name"), F.col(key))
            .select("column_name", key))


def check_unique(df: DataFrame, columns: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Keys (all non-NULL) held by two or more rows, with their counts."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str, accepted: DataFrame, accepted_col: str) -> DataFrame:
    """Non-NULL values of ``col`` missing from ``accepted``, with row counts.

    Values are counted first, so the lookup joins one row per distinct value.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    ok = accepted.select(F.col(accepted_col).alias("_v")).distinct()
    return counts.join(broadcast_if_small(ok), counts[col] == ok["_v"], "left_anti").orderBy(col)


def check_duplicate_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), with their sizes."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_freshness(df: DataFrame, loaded_at: str, as_of: datetime, warn_days: float = 7,
                    error_days: float = 30) -> DataFrame:
    """One row: latest arrival, its age in days and ``pass``/``warn``/``error``; empty input is ``error``."""
    latest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = (F.lit(as_of).cast("timestamp").cast("double") - F.col("max_loaded_at").cast("double")) / F.lit(86400.0)
    return latest.select(
        "max_loaded_at", age.alias("age_days"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age > error_days, "error").when(age > warn_days, "warn").otherwise("pass").alias("status"))


def check_rank_within_size(enriched: DataFrame) -> DataFrame:
    """People whose department rank exceeds their department's size."""
    return (enriched.where(F.col("popularity_rank_in_department") > F.col("department_size"))
            .select("person_sk", "person_name", "department", "popularity_rank_in_department", "department_size"))


def check_ranks_contiguous(enriched: DataFrame, rank: str = "popularity_rank_overall") -> DataFrame:
    """One row when the largest global rank differs from the row count; empty input passes."""
    a = enriched.agg(F.max(rank).alias("_max"), F.count(F.lit(1)).alias("_n"))
    return a.where(F.col("_max") != F.col("_n")).select(F.lit("gap in global ranks").alias("failure"))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row (n_rows, expected) when the table's row count differs from ``expected``."""
    a = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (a.where(F.col("n_rows") != F.lit(expected))
            .select(F.col("n_rows").cast("long"), F.lit(expected).cast("long").alias("expected")))


def quality_report(spark: SparkSession, raw: DataFrame, gender_codes: DataFrame, enriched: DataFrame,
                   marts: dict[str, DataFrame]) -> DataFrame:
    """Run the suite; one row per check with its failure count and status.

    Source checks only warn; model checks fail. Row-level checks of a table
    share one aggregate pass over it; key checks are one aggregation each. The
    result is one lazy query: the whole suite runs when it is read.
    """
    def row(df: DataFrame, name: str, n: Column, fail_status: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("long").alias("n_failures"),
                         F.lit(fail_status).alias("_on_fail"))

    def dups(df: DataFrame, key: list[str]) -> DataFrame:
        return check_unique(df, key).agg(F.count(F.lit(1)).alias("n"))

    r = raw.agg(F.count_if(F.col("name").isNull()).alias("name_null"),
                F.count_if(F.col("popularity").isNull()).alias("pop_null"),
                F.count(F.lit(1)).alias("n_raw"))
    bad_codes = check_accepted_values(raw, "gender", gender_codes, "code").agg(F.count(F.lit(1)).alias("n"))
    e = enriched.agg(
        F.count_if(F.col("person_sk").isNull()).alias("sk_null"),
        F.count_if(F.col("department").isNull()).alias("dept_null"),
        F.count_if(~F.coalesce(F.col("popularity_tier").isin(list(TIERS)), F.lit(False))).alias("tier_bad"),
        F.count_if(F.col("popularity_rank_in_department") > F.col("department_size")).alias("rank_bad"),
        F.max("popularity_rank_overall").alias("max_rank"),
        F.count(F.lit(1)).alias("n"))
    # Fact rows minus raw rows, as one sum over the two counts.
    fct_vs_raw = (marts["fct_people"].agg(F.count(F.lit(1)).alias("d"))
                  .unionByName(r.select((-F.col("n_raw")).alias("d")))
                  .agg(F.sum("d").alias("diff")))
    def rows(df: DataFrame, checks: list[tuple[str, Column, str]]) -> DataFrame:
        # Several checks read off one aggregate row, which is evaluated once.
        packed = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(c, F.lit(0)).cast("long").alias("n_failures"),
                                    F.lit(st).alias("_on_fail")) for n, c, st in checks])
        return df.select(F.explode(packed).alias("_c")).select("_c.*")

    parts = [
        rows(r, [("raw_name_not_null", F.col("name_null"), "warn"),
                 ("raw_popularity_not_null", F.col("pop_null"), "warn")]),
        row(bad_codes, "raw_gender_accepted", F.col("n"), "warn"),
        row(dups(enriched, ["person_sk"]), "stg_person_sk_unique", F.col("n"), "fail"),
        rows(e, [("stg_person_sk_not_null", F.col("sk_null"), "fail"),
                 ("stg_department_not_null", F.col("dept_null"), "fail"),
                 ("stg_popularity_tier_accepted", F.col("tier_bad"), "fail"),
                 ("rank_within_department_size", F.col("rank_bad"), "fail"),
                 ("ranks_contiguous", F.when((F.col("n") > 0) & (F.col("max_rank") != F.col("n")), 1).otherwise(0),
                  "fail")]),
        row(fct_vs_raw, "fct_row_count", F.when(F.col("diff") != 0, 1).otherwise(0), "fail"),
        row(dups(marts["dim_department_stats"], ["department"]), "dim_department_unique", F.col("n"), "fail"),
        row(dups(marts["mart_top_100"], ["rank"]), "top_100_rank_unique", F.col("n"), "fail"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "n_failures",
                      F.when(F.col("n_failures") == 0, "pass").otherwise(F.col("_on_fail")).alias("status"))


def name_variants(raw: DataFrame, col: str = "name") -> DataFrame:
    """Raw spellings of one name that differ only by case, edge spaces or Unicode form.

    Names are compared after trimming Unicode edge spaces under the
    case-insensitive Unicode collation (canonically equivalent forms are
    equal; accents still count). One row per spelling in every group with two
    or more spellings: the group's first spelling in code-point order, the
    spelling and its row count. Long format, so no group is gathered into one
    value however many spellings it has.
    """
    from pyspark.sql import Window

    from limelight.functions.text import trim_spaces

    key = F.collate(trim_spaces(col), "UNICODE_CI")
    spellings = (raw.where(F.col(col).isNotNull())
                 .groupBy(key.alias("_k"), F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("n_rows")))
    group = Window.partitionBy("_k")
    ranked = spellings.select(
        "_k", "name", "n_rows",
        F.min(F.collate("name", "UTF8_BINARY")).over(group).alias("variant_of"),
        F.count(F.lit(1)).over(group).alias("_n"))
    return (ranked.where(F.col("_n") > 1)
            .select(F.collate("variant_of", "UTF8_BINARY").alias("variant_of"),
                    F.collate("name", "UTF8_BINARY").alias("name"), F.col("n_rows").cast("long"))
            .orderBy("variant_of", "name"))
