"""Runnable jobs: one function per named query, taking a session and an input folder.

Each job reads its input tables from ``folder`` (one ``NAME.parquet`` per
table), runs the models it needs and returns a DataFrame. Jobs that publish
(replace a stored mart, write a quarantine, export CSV) do so through a
:class:`~limelight.sources.warehouse.Warehouse` rooted at the session's
warehouse folder unless one is given.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limelight.functions.classify import popularity_tier
from limelight.functions.numeric import mean_of_doubles, round_half_away
from limelight.plans import approx, charts, features, feed, marts, quality, reports, trends
from limelight.plans.duplicates import deduplicate_people
from limelight.plans.matching import match_list_to_feed
from limelight.plans.people_views import enriched_people_view, staged_people_view
from limelight.plans.people import enrich_people, people_model, scored_people, stage_people, with_tier
from limelight.sources.csv_files import read_csv
from limelight.sources.csv_lines import RAW_SCHEMA, bad_lines, classify_lines, good_rows
from limelight.sources.tables import read_table, stream_source
from limelight.sources.warehouse import Warehouse, column_report, export_marts, in_parallel, list_tables

RAW_NAMESPACE = "raw"
STAGING_NAMESPACE = "staging"
INTERMEDIATE_NAMESPACE = "intermediate"
MARTS_NAMESPACE = "marts"
PREVIEW_NAMESPACE = "marts_preview"
FEED_NAMESPACE = "feed"


def _utc(y: int, m: int, d: int) -> datetime:
    return datetime(y, m, d, tzinfo=timezone.utc)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people_raw")


def _persist(df: DataFrame) -> DataFrame:
    # Several marts and checks read the same model: keep it (spilling to disk) for the job.
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged people of the folder's raw table."""
    return stage_people(_raw(spark, folder))


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's people with their tiers, without keys and ranks."""
    return scored_people(_raw(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched people with their group score counts (see ``people_model``)."""
    return people_model(_raw(spark, folder))


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark)


# --- load and audit -------------------------------------------------------

def load_people_raw(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace ``raw.popular_people`` with the input rows untransformed; report its columns and rows."""
    wh = _warehouse(spark, warehouse)
    stored = wh.publish(_raw(spark, folder), RAW_NAMESPACE, "popular_people")
    return column_report(spark, stored)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the folder's raw table."""
    return audit(_raw(spark, folder))


def audit(raw: DataFrame) -> DataFrame:
    """Per raw gender code: rows, exact distinct names and mean popularity (2 decimals)."""
    a = raw.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("name").alias("n_unique_names"),
        round_half_away(mean_of_doubles("popularity"), 2).alias("avg_popularity"))
    return a.orderBy(F.col("gender").asc_nulls_last())


def ingest_people_csv(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse the export lines, replace the raw table with the good rows and the quarantine with the bad."""
    wh = _warehouse(spark, warehouse)
    classified = _persist(classify_lines(read_table(spark, folder, "people_csv")))
    good = good_rows(classified)
    stored = wh.publish(good.drop("file_name", "line_no"), RAW_NAMESPACE, "popular_people")
    wh.publish(bad_lines(classified), RAW_NAMESPACE, "popular_people_quarantine")
    # The load report: row count and column types of the stored raw table.
    wh.publish(column_report(spark, stored), RAW_NAMESPACE, "popular_people_load_report")
    return good


def load_csv_files(spark: SparkSession, csv_folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the raw table with the rows of all headed CSV files in a folder.

    A missing or empty folder fails the job and leaves the stored table. The
    load report and the audit per gender code are stored beside the table.
    """
    wh = _warehouse(spark, warehouse)
    rows = read_csv(spark, csv_folder, RAW_SCHEMA, multi_line=True)
    if not rows.inputFiles():
        raise FileNotFoundError(f"no CSV files in {csv_folder}")
    stored = wh.publish(rows, RAW_NAMESPACE, "popular_people")
    wh.publish(column_report(spark, stored), RAW_NAMESPACE, "popular_people_load_report")
    wh.publish(audit(stored), RAW_NAMESPACE, "popular_people_audit")
    return stored


def quarantine_bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that cannot be loaded, each with the first rule it breaks."""
    return bad_lines(classify_lines(read_table(spark, folder, "people_csv")))


def deduplicate_people_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store one row per person of the raw list as a table of its own."""
    return _warehouse(spark, warehouse).publish(deduplicate_people(_raw(spark, folder)), RAW_NAMESPACE, "distinct_people")


# --- models and marts -----------------------------------------------------

def stage_people_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and type the raw people and give each a surrogate key."""
    return staged(spark, folder)


def enrich_people_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add tiers, exact ranks, percentiles, z-scores, the top-1% flag and group sizes."""
    return enrich_people(_raw(spark, folder))


def publish_model_views(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the staging and enriched models as views over the stored raw table; report their columns and rows.

    The views hold no rows: once the raw table is replaced they give the new people.
    """
    wh = _warehouse(spark, warehouse)
    wh.publish(_raw(spark, folder), RAW_NAMESPACE, "popular_people")
    staged_view = wh.publish_view(staged_people_view(wh.qualified(RAW_NAMESPACE, "popular_people")), STAGING_NAMESPACE, "stg_popular_people")
    enriched_view = wh.publish_view(enriched_people_view(wh.qualified(STAGING_NAMESPACE, "stg_popular_people")),
                                    INTERMEDIATE_NAMESPACE, "int_people_enriched")
    reports = [column_report(spark, view).select(F.lit(name).alias("view_name"), "*")
               for name, view in (("stg_popular_people", staged_view), ("int_people_enriched", enriched_view))]
    return reports[0].unionByName(reports[1])


def _publish_mart(spark: SparkSession, df: DataFrame, name: str, warehouse: Warehouse | None) -> DataFrame:
    """Replace ``marts.<name>`` with ``df`` as one unit and return the stored mart."""
    return _warehouse(spark, warehouse).publish(df, MARTS_NAMESPACE, name)


def fct_people(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the enriched people as the fact mart."""
    return _publish_mart(spark, marts.fct_people(enrich_people(_raw(spark, folder))), "fct_people", warehouse)


def dim_department_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the per-department statistics mart (largest department first)."""
    stored = _publish_mart(spark, marts.dim_department_stats(enriched(spark, folder)), "dim_department_stats",
                           warehouse)
    return stored.orderBy(F.col("n_people").desc(), F.col("department").asc())


def dim_gender_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the per-gender statistics mart."""
    return _publish_mart(spark, marts.dim_gender_stats(enriched(spark, folder)), "dim_gender_stats", warehouse)


def mart_top_100(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the hundred best overall ranks."""
    return _publish_mart(spark, marts.top_people(scored(spark, folder)), "mart_top_100", warehouse)


def department_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank score quantiles per department (see ``marts.department_score_quantiles``)."""
    return marts.department_score_quantiles(enriched(spark, folder))


def mart_department_gender_matrix(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the long-format department by gender matrix."""
    df = marts.mart_department_gender_matrix(scored(spark, folder))
    return _publish_mart(spark, df, "mart_department_gender_matrix", warehouse)


def mart_global_kpis(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the one-row headline figures."""
    return _publish_mart(spark, marts.mart_global_kpis(scored(spark, folder), "best_first"), "mart_global_kpis", warehouse)


def kpi_cube(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the headline figures for every choice of department, gender and tier."""
    return _publish_mart(spark, marts.kpi_cube(scored(spark, folder)), "kpi_cube", warehouse)


def preview_thresholds(spark: SparkSession, folder: str, new_high: float = 8.0, new_medium: float = 2.5,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Per mart and column, how many rows other popularity thresholds would change.

    The candidate marts are stored in a namespace of their own; the published ones stay as they are.
    """
    people = _persist(enriched(spark, folder))
    # Thresholds decide the tier only, so both builds share the ranked people.
    candidate = people.withColumn("popularity_tier", popularity_tier("popularity_score", new_high, new_medium))
    built = marts.build_marts(people)
    preview = _warehouse(spark, warehouse).publish_all(marts.build_marts(candidate), PREVIEW_NAMESPACE)
    changes = [marts.changed_values(built[name], preview[name], keys).select(F.lit(name).alias("mart"), "*")
               for name, keys in marts.MART_KEYS.items()]
    return reduce(DataFrame.unionByName, changes)


def publish_marts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """Build all six marts from the raw people and replace the stored ones together."""
    return _warehouse(spark, warehouse).publish_all(marts.build_marts(_persist(enriched(spark, folder))), MARTS_NAMESPACE)


def stored_chart_data(spark: SparkSession, warehouse: Warehouse | None = None) -> DataFrame:
    """The data of all report charts from the stored marts, all of the same publication; a missing mart is an error."""
    return charts.chart_data(_warehouse(spark, warehouse).read_together(MARTS_NAMESPACE, marts.MART_NAMES))


# --- reports --------------------------------------------------------------

def browse_people(spark: SparkSession, folder: str, sort_by: str = "popularity_score", ascending: bool = False,
                  limit: int = 100) -> DataFrame:
    """One page of the fact table sorted by any column, NULLs last, ties by key."""
    return reports.browse_people(enrich_people(_raw(spark, folder)), sort_by, ascending, limit)


def person_vs_department(spark: SparkSession, folder: str, person_sk: int = 1) -> DataFrame:
    """One person's score beside their department's mean and median."""
    e = enriched(spark, folder)
    return reports.person_vs_department(e, marts.dim_department_stats(e), person_sk)


def top_person_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    """The leader of each gender."""
    return reports.top_person_per_gender(scored(spark, folder))


def seniority_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People per department and seniority label."""
    return reports.seniority_counts(scored(spark, folder))


def underrepresented_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, the count and share of women and non-binary people."""
    return reports.underrepresented_share(scored(spark, folder))


def department_sector_stats(spark: SparkSession, folder: str) -> DataFrame:
    """People rolled up from departments to sectors through the seed table."""
    return reports.department_sector_stats(scored(spark, folder), read_table(spark, folder, "department_sectors"))


def top3_per_department(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` best people of each department."""
    return reports.top_n_per_group(enrich_people(_raw(spark, folder)), n)


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tier: size, mean/min/max score and share of all people."""
    return reports.tier_summary(scored(spark, folder))


def score_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Scores in equal-width bins with the overall mean."""
    return reports.score_histogram(scored(spark, folder), bins)


def department_gender_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Wide people counts per department and gender."""
    return reports.department_gender_pivot(scored(spark, folder))


def translated_name_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people whose display name differs from the original."""
    return reports.translated_name_share(scored(spark, folder))


def leaderboard(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The first ``k`` people of the top-100 mart with a display label."""
    return reports.leaderboard(marts.top_people(scored(spark, folder), k), k)


def dominant_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Departments by size with the largest flagged."""
    return reports.dominant_vs_rest(marts.department_sizes(scored(spark, folder)))


def departments_by_average(spark: SparkSession, folder: str) -> DataFrame:
    """Departments ordered by mean score."""
    return reports.departments_by_average(marts.dim_department_stats(enriched(spark, folder)))


def diversity_ranking(spark: SparkSession, folder: str, min_size: int = 5) -> DataFrame:
    """Departments of at least ``min_size`` people ranked by share of women, banded."""
    return reports.diversity_ranking(marts.department_sizes(scored(spark, folder)), min_size)


def top10_women_and_men(spark: SparkSession, folder: str, values: Sequence[str] = ("female", "male"),
                        k: int = 10) -> DataFrame:
    """The ``k`` best people of each listed gender."""
    return reports.top_k_by_category(scored(spark, folder), values, k)


def women_in_directing_top10(spark: SparkSession, folder: str, department: str = "Directing",
                             gender: str = "female", k: int = 10) -> DataFrame:
    """The first ``k`` people of one department and gender, with unfiltered department ranks."""
    return reports.filtered_top_k(enrich_people(_raw(spark, folder)), department, gender, k)


def kpis_long(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures as (metric, value) text rows."""
    return reports.kpis_long(marts.mart_global_kpis(scored(spark, folder), "best_first"))


def facet_filter(spark: SparkSession, folder: str, departments: Sequence[str] | None = ("Acting", "Directing"),
                 genders: Sequence[str] | None = ("female", "non_binary"), tiers: Sequence[str] | None = None,
                 min_score: float | None = 2.0, max_score: float | None = 20.0) -> DataFrame:
    """Dashboard facets: departments, genders, tiers and an inclusive score range."""
    return reports.facet_filter(with_tier(staged(spark, folder)), departments, genders, tiers, min_score, max_score)


def search_name(spark: SparkSession, folder: str, text: str = "loqui") -> DataFrame:
    """People whose name contains ``text``, ignoring case."""
    return reports.search_name(staged(spark, folder), text)


# --- checks ---------------------------------------------------------------

def check_not_null_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose critical columns are NULL."""
    return quality.check_not_null(staged(spark, folder), quality.STAGED_NOT_NULL, "person_sk")


def check_unique_raw_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names held by two or more rows."""
    return quality.check_unique(_raw(spark, folder), ["name"])


def check_accepted_gender_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw gender codes missing from the code list."""
    return quality.check_accepted_values(_raw(spark, folder), "gender", read_table(spark, folder, "gender_codes"),
                                         "code")


def check_source_freshness(spark: SparkSession, folder: str, as_of: datetime = _utc(2026, 8, 1)) -> DataFrame:
    """Whether the feed's latest arrival is fresh as of ``as_of``."""
    return quality.check_freshness(read_table(spark, folder, "people_feed"), "loaded_at", as_of)


def check_rank_within_department_size(spark: SparkSession, folder: str) -> DataFrame:
    """People whose department rank exceeds the department size."""
    return quality.check_rank_within_size(enrich_people(_raw(spark, folder)))


def check_ranks_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """A failure row when the global ranks have a gap."""
    return quality.check_ranks_contiguous(enrich_people(_raw(spark, folder)))


def check_row_count(spark: SparkSession, folder: str, expected: int = 9980) -> DataFrame:
    """A failure row when the fact table does not hold ``expected`` rows."""
    return quality.check_row_count(scored(spark, folder), expected)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw name spellings that differ only by case, edge spaces or Unicode form."""
    return quality.name_variants(_raw(spark, folder))


def check_duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows identical in every column, with their copy counts."""
    return quality.check_duplicate_rows(_raw(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole data-quality suite, one row per check."""
    e = _persist(enriched(spark, folder))
    return quality.quality_report(spark, _raw(spark, folder), read_table(spark, folder, "gender_codes"), e,
                                  marts.build_marts(e))


# --- publication ----------------------------------------------------------

def export_marts_job(spark: SparkSession, folder: str, directory: str | None = None,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Build the six marts and export each as a headed CSV folder under ``directory``."""
    wh = _warehouse(spark, warehouse)
    built = marts.build_marts(_persist(enriched(spark, folder)))
    return export_marts(spark, built, directory or os.path.join(wh.root, "exports"))


class QualityGateError(RuntimeError):
    """A model check failed, so nothing was published."""


def refresh_warehouse(spark: SparkSession, folder: str, directory: str | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Full refresh from the CSV export lines: load, model, check, publish all marts or none, export.

    The raw table and quarantine are replaced first; the marts are written to
    fresh folders and only switched in when every model check passes, so a
    failed or stopped run leaves the published marts as they were. Row counts
    are observed while writing, so no table is read twice for them.
    """
    wh = _warehouse(spark, warehouse)
    classified = _persist(classify_lines(read_table(spark, folder, "people_csv")))
    wh.ensure_namespace(RAW_NAMESPACE)
    (raw, n_raw), (_, n_quarantine) = in_parallel([
        lambda: wh.publish_counted(good_rows(classified).drop("file_name", "line_no"), RAW_NAMESPACE,
                                   "popular_people"),
        lambda: wh.publish_counted(bad_lines(classified), RAW_NAMESPACE, "popular_people_quarantine"),
    ])
    e = _persist(people_model(raw))
    built = marts.build_marts(e)
    report = quality.quality_report(spark, raw, read_table(spark, folder, "gender_codes"), e, built)
    # The checks and the (unpublished) mart writes run side by side; the marts
    # are switched in only after every check has passed.
    checks, paths = in_parallel([
        lambda: [r["check_name"] for r in report.where(F.col("status") == "fail").collect()],
        lambda: wh.write_versions(built, MARTS_NAMESPACE),
    ])
    if checks:
        raise QualityGateError(f"checks failed, marts not published: {', '.join(checks)}")
    published = wh.switch_all(MARTS_NAMESPACE, paths)
    exported = {r["mart"]: r["n_rows"] for r in
                export_marts(spark, published, directory or os.path.join(wh.root, "exports")).collect()}
    rows = [("raw.popular_people", n_raw)]
    rows += [(f"marts.{n}", exported[n]) for n in marts.MART_NAMES]
    rows += [("raw.popular_people_quarantine", n_quarantine)]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def list_warehouse_tables(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the raw table and publish the marts, then list every stored table and view."""
    wh = _warehouse(spark, warehouse)
    wh.publish(_raw(spark, folder), RAW_NAMESPACE, "popular_people")
    wh.publish_all(marts.build_marts(enriched(spark, folder)), MARTS_NAMESPACE)
    return list_tables(spark)


# --- change feed ----------------------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people_feed")


def _state_table(spark: SparkSession, folder: str, base: str = "people_state") -> str:
    """Name of the stored state fed from ``folder``: one per source address, so reruns merge idempotently."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    address = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{base}_{hashlib.sha1(address.encode()).hexdigest()[:10]}"


def validate_feed_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine feed rows that cannot be applied and return them."""
    bad = feed.validate_feed_rows(_feed(spark, folder))
    return _warehouse(spark, warehouse).publish(bad, FEED_NAMESPACE, "people_feed_quarantine")


def upsert_current_people(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the whole feed into the stored latest-state table and return the current people."""
    from limelight.streaming.merge import merge_feed_batch
    wh = _warehouse(spark, warehouse)
    state = merge_feed_batch(wh, _feed(spark, folder), FEED_NAMESPACE, _state_table(spark, folder),
                             _state_table(spark, folder, "current_people"))
    return feed.state_as_current(state)


def people_as_of(spark: SparkSession, folder: str, as_of: datetime = _utc(2026, 4, 1)) -> DataFrame:
    """The current people as of ``as_of`` in event time."""
    return feed.people_as_of(_feed(spark, folder), as_of)


def people_history_scd2(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the feed files not applied yet to the stored history (and its event store) and return the history."""
    from limelight.streaming.feed_stream import history_stream
    wh = _warehouse(spark, warehouse)
    checkpoint, root = stream_folders(spark, wh, "history", folder)
    ns = "feed_live_" + os.path.basename(root)
    source, pattern = stream_source(spark, folder, "people_feed")
    history_stream(spark, source, wh, ns, checkpoint, pattern)
    return wh.read(ns, "people_history") if wh.exists(ns, "people_history") else feed.people_history_scd2(_feed(spark, folder).limit(0))


def late_arrivals_report(spark: SparkSession, folder: str, late_after: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per event day, late arrivals and the longest delay."""
    return feed.late_arrivals_report(_feed(spark, folder), late_after)


def department_rank_movers(spark: SparkSession, folder: str, t1: datetime = _utc(2026, 3, 1),
                           t2: datetime = _utc(2026, 6, 1), k: int = 20) -> DataFrame:
    """The ``k`` biggest department-rank moves between two moments (see ``feed.department_rank_movers``)."""
    return feed.department_rank_movers(_feed(spark, folder), t1, t2, k)


def person_popularity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each current person's popularity at every UTC day end (see ``feed.person_popularity_series``)."""
    return feed.person_popularity_series(_feed(spark, folder))


def feed_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, feed volume by kind (see ``feed.feed_daily_volume``)."""
    return feed.feed_daily_volume(_feed(spark, folder))


def feed_quality_alerts(spark: SparkSession, folder: str, n: int = 14, sensitivity: float = 3.0) -> DataFrame:
    """Arrival days on which the feed's volume or quality is unusual (see ``feed.feed_quality_alerts``)."""
    return feed.feed_quality_alerts(_feed(spark, folder), n, sensitivity)


def namesakes_across_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen in two or more departments: people who moved, or different people of one name."""
    return feed.namesakes_across_departments(_feed(spark, folder))


def tier_migrations(spark: SparkSession, folder: str, t1: datetime = _utc(2026, 3, 1),
                    t2: datetime = _utc(2026, 6, 1)) -> DataFrame:
    """Moves between tiers from ``t1`` to ``t2``."""
    return feed.tier_migrations(_feed(spark, folder), t1, t2)


def _merged_feed(spark: SparkSession, folder: str, warehouse: Warehouse | None) -> DataFrame:
    """Merge the feed files not merged yet into the stored state; return its current people in the raw table's columns."""
    return feed.current_as_raw(streaming_current_people(spark, folder, warehouse))


def feed_global_kpis(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Scorecard row of the current people, republished after the feed is merged."""
    k = marts.mart_global_kpis(scored_people(_merged_feed(spark, folder, warehouse)), "best_first")
    return _warehouse(spark, warehouse).publish(k, FEED_NAMESPACE, "global_kpis")


def feed_department_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Department mart of the current people, republished after the feed is merged into the stored state."""
    d = marts.dim_department_stats(people_model(_merged_feed(spark, folder, warehouse)))
    return _warehouse(spark, warehouse).publish(d, FEED_NAMESPACE, "department_stats")


def feed_top_100(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Top-100 leaderboard of the current people, republished after the feed is merged."""
    t = marts.top_people(scored_people(_merged_feed(spark, folder, warehouse)))
    return _warehouse(spark, warehouse).publish(t, FEED_NAMESPACE, "top_100")


def department_stats_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Department statistics at each UTC month end, each month enriched on its own snapshot, in one plan."""
    snaps = feed.month_end_snapshots(_feed(spark, folder))
    raw = snaps.select("month", "name", "gender", "known_for_department", "original_name", "popularity")
    model = people_model(raw, partition_by=["month"])
    return marts.dim_department_stats(model, partition_by=["month"])


def match_people(spark: SparkSession, folder: str) -> DataFrame:
    """The source person id of everyone in the raw list whom the feed knows (see ``matching.match_list_to_feed``)."""
    return match_list_to_feed(staged(spark, folder), feed.upsert_current_people(_feed(spark, folder)))


def top_100_history(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """How often, how long and how high each person stood in the daily top ``k``."""
    return trends.top_100_history(_feed(spark, folder), k)


def popularity_breakouts(spark: SparkSession, folder: str, min_events: int = 5, factor: float = 1.5) -> DataFrame:
    """Updates far above the person's own past month."""
    return trends.popularity_breakouts(_feed(spark, folder), min_events, factor)


def point_in_time_features(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the stored monthly feature table with what the feed tells now (see ``features.known_features``)."""
    return _warehouse(spark, warehouse).publish(features.point_in_time_features(_feed(spark, folder)), FEED_NAMESPACE, "person_features")


def forecast_popularity(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store a forecast of everyone's popularity for the latest month, and its mean error beside that of no change."""
    wh = _warehouse(spark, warehouse)
    forecast = wh.publish(features.forecast_popularity(_feed(spark, folder)), FEED_NAMESPACE, "popularity_forecast")
    wh.publish(features.forecast_errors(forecast), FEED_NAMESPACE, "popularity_forecast_errors")
    return forecast


# --- approximate ----------------------------------------------------------

def approx_people_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's percentile within 0.001."""
    return approx.approx_percentiles(stage_people(_raw(spark, folder)))


def approx_distinct_names_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names per raw gender code, within 5%."""
    return approx.approx_distinct_names(_raw(spark, folder))


def approx_department_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median score per department."""
    return approx.approx_group_median(scored(spark, folder))


def approx_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """The nine approximate score deciles."""
    return approx.approx_deciles(scored(spark, folder))


# --- streaming ------------------------------------------------------------

def stream_folders(spark: SparkSession, wh: Warehouse, name: str, folder: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job over one source, the same in every run.

    A later run therefore takes up only what has arrived since. Progress lies
    beside the output, so that one is never kept without the other.
    """
    root = os.path.join(wh.root, "streams", _state_table(spark, folder, name))
    return root + "-progress", root


def stream_feed_to_bronze(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the feed into the landing table, then return one row per landed event."""
    from limelight.streaming.feed_stream import bronze_events, feed_to_bronze
    wh = _warehouse(spark, warehouse)
    checkpoint, root = stream_folders(spark, wh, "bronze", folder)
    source, pattern = stream_source(spark, folder, "people_feed")
    feed_to_bronze(spark, source, root, checkpoint, pattern)
    return bronze_events(spark, root)


def streaming_current_people(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the feed into the stored current-state table and return the current people."""
    from limelight.streaming.feed_stream import current_people_stream
    wh = _warehouse(spark, warehouse)
    checkpoint, root = stream_folders(spark, wh, "current", folder)
    ns = "feed_live_" + os.path.basename(root)
    source, pattern = stream_source(spark, folder, "people_feed")
    current_people_stream(spark, source, wh, ns, checkpoint, pattern=pattern)
    if not wh.exists(ns, "people_state"):  # nothing arrived
        return feed.upsert_current_people(_feed(spark, folder).where(F.lit(False)))
    return feed.state_as_current(wh.read(ns, "people_state"))


def streaming_department_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the feed and republish the department statistics of the current people after each batch."""
    from limelight.streaming.feed_stream import department_stats_stream
    wh = _warehouse(spark, warehouse)
    checkpoint, root = stream_folders(spark, wh, "deptstats", folder)
    ns = "feed_live_" + os.path.basename(root)
    source, pattern = stream_source(spark, folder, "people_feed")
    department_stats_stream(spark, source, wh, ns, checkpoint, pattern=pattern)
    if not wh.exists(ns, "department_stats_live"):  # nothing arrived
        empty = feed.current_as_raw(feed.upsert_current_people(_feed(spark, folder).where(F.lit(False))))
        return marts.dim_department_stats(people_model(empty))
    return wh.read(ns, "department_stats_live")


def streaming_hourly_department_counts(spark: SparkSession, folder: str,
                                       warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the feed into hourly per-department event counts and return the table."""
    from limelight.streaming.feed_stream import hourly_counts_result, hourly_department_counts_stream
    wh = _warehouse(spark, warehouse)
    checkpoint, root = stream_folders(spark, wh, "hourly_events", folder)
    ns = "feed_live_" + os.path.basename(root)
    source, pattern = stream_source(spark, folder, "people_feed")
    hourly_department_counts_stream(spark, source, wh, ns, checkpoint, pattern=pattern)
    return hourly_counts_result(spark, wh, ns)
