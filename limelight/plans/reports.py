"""Report datasets behind the charts, notebook queries and dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from limelight.functions.classify import career_seniority, membership_flag, share_band, UNDERREPRESENTED
from limelight.functions.numeric import exact_mean, percent, round_decimal, round_half_away
from limelight.functions.text import contains_ignore_case, display_label
from limelight.operators.sizing import broadcast_if_small
from limelight.plans.marts import GENDERS


def _position(order_cols) -> F.Column:
    # Numbers an already small result (a limit or an aggregate) in display order.
    return F.row_number().over(Window.orderBy(*order_cols)).cast("long")


def browse_people(enriched: DataFrame, sort_by: str = "popularity_score", ascending: bool = False,
                  limit: int = 100) -> DataFrame:
    """Page through the fact table sorted by any column, NULLs last, ties by ``person_sk``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``limit`` rows, never a global sort.
    """
    first = F.col("_sort").asc_nulls_last() if ascending else F.col("_sort").desc_nulls_last()
    order = [first, F.col("person_sk").asc()]
    cols = ["person_sk", "person_name", "department", "gender", "popularity_score",
            "popularity_tier", "popularity_rank_overall"]
    page = enriched.select(*cols, F.col(sort_by).alias("_sort")).orderBy(*order).limit(limit)
    return page.select(_position(order).alias("position"), *cols).orderBy("position")


def person_vs_department(enriched: DataFrame, dept_stats: DataFrame, person_sk: int) -> DataFrame:
    """One person's score beside their department's mean and median, with the gap and z-score."""
    person = enriched.where(F.col("person_sk") == F.lit(person_sk))
    stats = dept_stats.select("department", F.col("avg_popularity").alias("department_avg"),
                              F.col("median_popularity").alias("department_median"))
    j = person.join(broadcast_if_small(stats), "department", "left")
    return j.select(
        "person_sk", "person_name", "department", "popularity_score", "department_avg", "department_median",
        round_half_away(F.col("popularity_score").cast("double") - F.col("department_avg"), 3).alias("gap"),
        "popularity_zscore_in_department",
    )


def top_person_per_gender(people: DataFrame) -> DataFrame:
    """The leader of each gender of the scored people, largest gender first, as in the gender mart."""
    leaders = people.groupBy("gender").agg(
        F.min_by("person_name", "best_first").alias("top_person_name"),
        round_decimal(F.max("popularity_score"), 3, 10).alias("top_person_popularity"),
        F.count(F.lit(1)).alias("_n"))
    return leaders.orderBy(F.col("_n").desc(), F.col("gender").asc_nulls_last()).drop("_n")


def seniority_counts(staged: DataFrame) -> DataFrame:
    """People per department and seniority label (A-list, Star, Established, Rising)."""
    return (staged.groupBy("department", career_seniority("popularity_score").alias("seniority"))
            .agg(F.count(F.lit(1)).alias("n_people"))
            .orderBy("department", "seniority"))


def underrepresented_share(staged: DataFrame, values: Sequence[str] = UNDERREPRESENTED) -> DataFrame:
    """Per department: people, people flagged as under-represented, and their share."""
    flagged = membership_flag("gender", values)
    a = staged.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.sum(flagged).cast("long").alias("n_underrepresented"))
    return a.select("department", "n_people", "n_underrepresented",
                    percent(F.col("n_underrepresented"), F.col("n_people")).alias("pct_underrepresented")
                    ).orderBy("department")


def department_sector_stats(staged: DataFrame, sectors: DataFrame, unmapped: str = "unmapped") -> DataFrame:
    """Roll departments up to sectors through the seed table; unmatched rows are ``unmapped``.

    People are pre-aggregated per department before the seed lookup, so the
    join sees one row per department, not one per person.
    """
    per_dept = staged.groupBy("department").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("popularity_score").alias("_sum"),
        F.count("popularity_score").alias("_cnt"),
        F.count_if(F.col("gender") == "female").alias("_female"))
    seed = sectors.select(F.col("department").alias("_d"), "sector")
    j = per_dept.join(broadcast_if_small(seed), per_dept["department"] == seed["_d"], "left")
    s = j.withColumn("sector", F.coalesce("sector", F.lit(unmapped))).groupBy("sector").agg(
        F.sum("_n").alias("n_people"),
        F.count(F.lit(1)).alias("n_departments"),
        round_half_away(exact_mean(F.sum("_sum"), F.sum("_cnt")), 3).alias("avg_popularity"),
        F.sum("_female").alias("_female"))
    return s.select("sector", F.col("n_people").cast("long"), F.col("n_departments").cast("long"),
                    "avg_popularity", percent(F.col("_female"), F.col("n_people")).alias("pct_female")
                    ).orderBy("sector")


def top_n_per_group(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best people of each department: a filter on the exact in-department rank."""
    return (enriched.where(F.col("popularity_rank_in_department") <= F.lit(n))
            .select("department", F.col("popularity_rank_in_department").alias("rank"), "person_sk",
                    "person_name", "popularity_score")
            .orderBy("department", "rank"))


_TIER_ORDER = ("high", "medium", "low")


def tier_summary(enriched: DataFrame) -> DataFrame:
    """Per tier: people, mean/min/max score at 2 decimals and share of all people; high first."""
    t = enriched.groupBy("popularity_tier").agg(
        F.count(F.lit(1)).alias("n_people"),
        round_half_away(exact_mean(F.sum("popularity_score"), F.count("popularity_score")), 2).alias("avg_score"),
        round_half_away(F.min("popularity_score"), 2).alias("min_score"),
        round_half_away(F.max("popularity_score"), 2).alias("max_score"))
    total = F.sum("n_people").over(Window.partitionBy())
    order = F.when(F.col("popularity_tier") == "high", 0).when(F.col("popularity_tier") == "medium", 1).otherwise(2)
    return t.select("popularity_tier", "n_people", "avg_score", "min_score", "max_score",
                    percent(F.col("n_people"), total).alias("pct_of_total")).orderBy(order)


def score_histogram(staged: DataFrame, bins: int = 50) -> DataFrame:
    """Scores in ``bins`` equal-width bins over [min, max] (max in the last bin), empty bins kept.

    Bins are computed exactly on the unscaled 4-decimal scores with integer
    division. A constant column is widened by 0.5 on each side.
    """
    spark = staged.sparkSession
    lo, hi, mean, n = staged.agg(
        F.min("popularity_score"), F.max("popularity_score"),
        exact_mean(F.sum("popularity_score"), F.count("popularity_score")),
        F.count("popularity_score")).collect()[0]
    if not n:
        return spark.range(0).select(F.lit(0).alias("bin"), F.lit(0.0).alias("bin_start"), F.lit(0.0).alias("bin_end"),
                                     F.lit(0).cast("long").alias("n_people"), F.lit(0.0).alias("mean_score"))
    lo_u, hi_u = int(lo * 10000), int(hi * 10000)
    if lo_u == hi_u:
        lo_u, hi_u = lo_u - 5000, hi_u + 5000
    width_u = hi_u - lo_u
    x = (F.col("popularity_score") * F.lit(10000)).cast("long")
    b = F.least(((x - F.lit(lo_u)) * F.lit(bins)).cast("long") / F.lit(width_u), F.lit(float(bins - 1)))
    counts = (staged.where(F.col("popularity_score").isNotNull())
              .groupBy(F.floor(b).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_people")))
    lo_d, w = lo_u / 10000.0, width_u / 10000.0 / bins
    # ``bins`` rows: bounded by the parameter.
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo_d) + F.col("bin") * F.lit(w)).alias("bin_start"),
        (F.lit(lo_d) + (F.col("bin") + 1) * F.lit(w)).alias("bin_end"),
        F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people"),
        F.lit(mean).alias("mean_score")).orderBy("bin"))


def department_gender_pivot(staged: DataFrame, values: Sequence[str] = GENDERS) -> DataFrame:
    """Wide people counts per department and gender, with a total; largest first."""
    counts = [F.count_if(F.col("gender") == F.lit(v)).cast("long").alias(v) for v in values]
    p = staged.groupBy("department").agg(*counts)
    total = sum((F.col(v) for v in values), F.lit(0)).cast("long")
    return p.select("department", *values, total.alias("total")).orderBy(F.col("total").desc(), "department")


def translated_name_share(staged: DataFrame) -> DataFrame:
    """One row: people, people whose display name differs from the original, and the share."""
    a = staged.agg(F.count(F.lit(1)).alias("n_people"),
                   F.count_if(F.col("has_translated_name")).alias("n_translated"))
    return a.select(F.col("n_people").cast("long"), F.col("n_translated").cast("long"),
                    percent(F.col("n_translated"), F.col("n_people")).alias("pct_translated"))


def leaderboard(top: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` rows of the top-100 mart with a ``name (department)`` label."""
    return (top.where(F.col("rank") <= F.lit(k))
            .select("rank", "person_name", "department", "popularity_score",
                    display_label("person_name", "department").alias("label"))
            .orderBy("rank"))


def dominant_vs_rest(dept_stats: DataFrame) -> DataFrame:
    """Departments by size, the largest flagged; the dominant one is read from the data."""
    pos = _position([F.col("n_people").desc(), F.col("department").asc()])
    return (dept_stats.select("department", pos.alias("position"), "n_people")
            .withColumn("is_dominant", F.col("position") == 1).orderBy("position"))


def departments_by_average(dept_stats: DataFrame) -> DataFrame:
    """Departments by mean score ascending (NULL last), with median and size."""
    pos = _position([F.col("avg_popularity").asc_nulls_last(), F.col("department").asc()])
    return dept_stats.select("department", pos.alias("position"), "avg_popularity", "median_popularity",
                             "n_people").orderBy("position")


def diversity_ranking(dept_stats: DataFrame, min_size: int = 5) -> DataFrame:
    """Departments of at least ``min_size`` people by share of women, colour-banded."""
    d = dept_stats.where(F.col("n_people") >= F.lit(min_size))
    pos = _position([F.col("pct_female").asc_nulls_last(), F.col("department").asc()])
    return d.select("department", pos.alias("position"), "n_people", "pct_female",
                    share_band("pct_female").alias("band")).orderBy("position")


def top_k_by_category(people: DataFrame, values: Sequence[str] = ("female", "male"), k: int = 10) -> DataFrame:
    """For each listed gender, its ``k`` best of the scored people.

    The filter on the row number lets every task keep only its ``k`` best per gender before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("gender").orderBy("best_first"))
    return (people.where(F.col("gender").isin(list(values))).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("gender", F.col("rank").cast("long").alias("rank"), "person_name", "department", "popularity_score")
            .orderBy("gender", "rank"))


def filtered_top_k(enriched: DataFrame, department: str = "Directing", gender: str = "female",
                   k: int = 10) -> DataFrame:
    """First ``k`` people matching both equalities, keeping their unfiltered department rank.

    The filter runs after enrichment, so ranks are those of the whole department.
    Score descending then ``person_sk`` is ``person_sk`` order itself.
    """
    kept = (enriched.where((F.col("department") == F.lit(department)) & (F.col("gender") == F.lit(gender)))
            .select("person_sk", "person_name", "popularity_score", "popularity_rank_in_department")
            .orderBy("person_sk").limit(k))
    return kept.select(_position([F.col("person_sk")]).alias("position"), "person_sk", "person_name",
                       "popularity_score", "popularity_rank_in_department").orderBy("position")


def _double_text(c: F.Column) -> F.Column:
    """Shortest round-trip text of a double in plain notation, always with a decimal point.

    Spark prints the shortest digits but switches to an exponent outside
    [0.001, 10^7); those digits are re-expanded through an exact decimal.
    """
    s = c.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(s.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0")
    plain = F.when(s.rlike("[eE]"), expanded).otherwise(s)
    return F.when(c.isNull(), F.lit(None)).otherwise(plain)


def kpis_long(kpis: DataFrame) -> DataFrame:
    """The one-row KPI mart as (metric, value) rows, values as text."""
    cols = [
        ("total_people", F.col("total_people").cast("string")),
        ("n_departments", F.col("n_departments").cast("string")),
        ("avg_popularity_score", _double_text(F.col("avg_popularity_score"))),
        ("max_popularity_score", F.col("max_popularity_score").cast(DecimalType(10, 3)).cast("string")),
        ("pct_female", _double_text(F.col("pct_female"))),
        ("top_person_name", F.col("top_person_name")),
        ("n_high_tier", F.col("n_high_tier").cast("string")),
    ]
    wide = kpis.select(*[e.alias(n) for n, e in cols])
    return wide.unpivot([], [n for n, _ in cols], "metric", "value")


def facet_filter(enriched: DataFrame, departments: Sequence[str] | None = None,
                 genders: Sequence[str] | None = None, tiers: Sequence[str] | None = None,
                 min_score: float | None = None, max_score: float | None = None) -> DataFrame:
    """Dashboard filter: every given facet must hold; an absent facet keeps everything.

    Lists match exactly and never match NULL; bounds are inclusive and never
    match a NULL score.
    """
    cond = F.lit(True)
    if departments is not None:
        cond = cond & F.coalesce(F.col("department").isin(list(departments)), F.lit(False))
    if genders is not None:
        cond = cond & F.coalesce(F.col("gender").isin(list(genders)), F.lit(False))
    if tiers is not None:
        cond = cond & F.coalesce(F.col("popularity_tier").isin(list(tiers)), F.lit(False))
    if min_score is not None:
        cond = cond & F.coalesce(F.col("popularity_score") >= F.lit(min_score), F.lit(False))
    if max_score is not None:
        cond = cond & F.coalesce(F.col("popularity_score") <= F.lit(max_score), F.lit(False))
    return enriched.where(cond).select("person_sk", "person_name", "department", "gender",
                                       "popularity_tier", "popularity_score")


def search_name(staged: DataFrame, text: str) -> DataFrame:
    """People whose name contains ``text`` as a literal substring, ignoring case."""
    return (staged.where(contains_ignore_case("person_name", text))
            .select("person_sk", "person_name", "department", "popularity_score"))
