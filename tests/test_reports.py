"""Report datasets against the cross-check SQL on the odd tables, plus parameter edge cases."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from limelight.plans import marts, reports
from limelight.plans import reports_sql as q
from limelight.plans.people import people_model, scored_people, stage_people
from tests.conftest import duck_on
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(path, "people_raw.parquet"))
    model = people_model(raw).cache()
    return {
        "con": duck_on(path),
        "staged": stage_people(raw).cache(),
        "model": model,
        "scored": scored_people(raw),
        "enriched": model,
        "dept": marts.dim_department_stats(model),
        "gender": marts.dim_gender_stats(model),
        "top": marts.mart_top_100(model),
        "kpis": marts.mart_global_kpis(model),
        "sectors": spark.read.parquet(os.path.join(path, "department_sectors.parquet")),
    }


CASES = [
    ("browse", lambda d: reports.browse_people(d["enriched"]).drop(), q.BROWSE_BY_SCORE_SQL),
    ("person", lambda d: reports.person_vs_department(d["enriched"], d["dept"], 1), q.PERSON_1_VS_DEPARTMENT_SQL),
    ("top_gender", lambda d: reports.top_person_per_gender(d["scored"]), q.TOP_PERSON_PER_GENDER_SQL),
    ("seniority", lambda d: reports.seniority_counts(d["staged"]), q.SENIORITY_COUNTS_SQL),
    ("underrep", lambda d: reports.underrepresented_share(d["staged"]), q.UNDERREPRESENTED_SHARE_SQL),
    ("sector", lambda d: reports.department_sector_stats(d["staged"], d["sectors"]), q.DEPARTMENT_SECTOR_STATS_SQL),
    ("top3", lambda d: reports.top_n_per_group(d["enriched"]), q.TOP3_PER_DEPARTMENT_SQL),
    ("tiers", lambda d: reports.tier_summary(d["enriched"]), q.TIER_SUMMARY_SQL),
    ("tiers_scored", lambda d: reports.tier_summary(d["scored"]), q.TIER_SUMMARY_SQL),
    ("hist", lambda d: reports.score_histogram(d["staged"]), q.SCORE_HISTOGRAM_SQL),
    ("pivot", lambda d: reports.department_gender_pivot(d["staged"]), q.DEPARTMENT_GENDER_PIVOT_SQL),
    ("translated", lambda d: reports.translated_name_share(d["staged"]), q.TRANSLATED_NAME_SHARE_SQL),
    ("leaderboard", lambda d: reports.leaderboard(d["top"]), q.LEADERBOARD_15_SQL),
    ("leaderboard_scored", lambda d: reports.leaderboard(marts.top_people(d["scored"], 15)), q.LEADERBOARD_15_SQL),
    ("dominant_scored", lambda d: reports.dominant_vs_rest(marts.department_sizes(d["scored"])), q.DOMINANT_VS_REST_SQL),
    ("diversity_scored", lambda d: reports.diversity_ranking(marts.department_sizes(d["scored"])), q.DIVERSITY_RANKING_SQL),
    ("kpis_scored", lambda d: reports.kpis_long(marts.mart_global_kpis(d["scored"], "best_first")), q.KPIS_LONG_SQL),
    ("dominant", lambda d: reports.dominant_vs_rest(d["dept"]), q.DOMINANT_VS_REST_SQL),
    ("by_avg", lambda d: reports.departments_by_average(d["dept"]), q.DEPARTMENTS_BY_AVERAGE_SQL),
    ("diversity", lambda d: reports.diversity_ranking(d["dept"]), q.DIVERSITY_RANKING_SQL),
    ("top10", lambda d: reports.top_k_by_category(d["scored"]), q.TOP10_WOMEN_AND_MEN_SQL),
    ("directing", lambda d: reports.filtered_top_k(d["enriched"]), q.WOMEN_IN_DIRECTING_TOP10_SQL),
    ("kpis_long", lambda d: reports.kpis_long(d["kpis"]), q.KPIS_LONG_SQL),
    ("facets", lambda d: reports.facet_filter(d["enriched"], ["Acting", "Directing"], ["female", "non_binary"], None,
                                              2.0, 20.0), q.FACET_FILTER_SQL),
    ("search", lambda d: reports.search_name(d["staged"], "LOQUI"), q.SEARCH_NAME_LOQUI_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_cross_check_sql(odd, name, build, sql):
    assert_same_rows(build(odd), odd["con"].sql(sql))


def test_histogram_of_a_constant_column(spark):
    raw = spark.createDataFrame([("a", 1, "X", "a", 2.0)] * 3,
                                "name string, gender int, known_for_department string, original_name string, "
                                "popularity double")
    rows = reports.score_histogram(stage_people(raw)).collect()
    assert len(rows) == 50 and sum(r["n_people"] for r in rows) == 3
    assert [r["bin"] for r in rows if r["n_people"]] == [25]
    assert rows[0]["bin_start"] == 1.5 and rows[-1]["bin_end"] == 2.5


def test_top_lists_read_the_input_once(odd):
    for df in (marts.top_people(odd["scored"]), reports.top_k_by_category(odd["scored"]),
               marts.mart_global_kpis(odd["scored"], "best_first")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
    assert "WindowGroupLimit" in reports.top_k_by_category(odd["scored"])._jdf.queryExecution().executedPlan().toString()


def test_facets_absent_keep_everything(odd):
    e = odd["enriched"]
    assert reports.facet_filter(e).count() == e.count()
    assert reports.facet_filter(e, tiers=[]).count() == 0


def test_browse_any_column_both_directions(odd):
    e = odd["enriched"]
    page = reports.browse_people(e, "person_name", ascending=True, limit=5).collect()
    assert [r["position"] for r in page] == [1, 2, 3, 4, 5]
    names = [r["person_name"] for r in page]
    assert names == sorted(names)
    last = reports.browse_people(e, "popularity_score", ascending=True, limit=3).collect()
    assert last[0]["popularity_score"] is not None


def test_kpi_text_forms(spark):
    kpis = spark.createDataFrame(
        [(12, 3, 12345678.5, Decimal("48.1"), 0.0001, None, 0)],
        "total_people long, n_departments long, avg_popularity_score double, max_popularity_score decimal(10,3), "
        "pct_female double, top_person_name string, n_high_tier long")
    got = {r["metric"]: r["value"] for r in reports.kpis_long(kpis).collect()}
    assert got == {"total_people": "12", "n_departments": "3", "avg_popularity_score": "12345678.5",
                   "max_popularity_score": "48.100", "pct_female": "0.0001", "top_person_name": None,
                   "n_high_tier": "0"}


def test_counts_and_shares_store_no_table(spark, data_dir, monkeypatch):
    """One aggregate over the raw people answers them; only rankings sort and store everyone."""
    from limelight.operators import ranking
    from limelight.plans import jobs, people

    def unexpected(df):
        raise AssertionError("stored a table")

    for module in (ranking, people):
        monkeypatch.setattr(module, "stored", unexpected)
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.seniority_counts, jobs.underrepresented_share, jobs.department_sector_stats, jobs.score_histogram,
                jobs.department_gender_pivot, jobs.translated_name_share, jobs.approx_department_median, jobs.approx_score_deciles):
        assert job(spark, folder).count() > 0
