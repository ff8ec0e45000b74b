"""Chart data comes from stored marts of one publication and agrees with the single reports."""

from __future__ import annotations

import os

import pytest

from limelight.plans import jobs, reports
from limelight.plans.people import stage_people
from limelight.sources.tables import read_table
from limelight.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def wh(spark, scratch, folder):
    wh = Warehouse(spark, os.path.join(scratch, "charts"))
    jobs.publish_marts(spark, folder, wh)
    return wh


def test_charts_agree_with_the_reports(spark, folder, wh):
    rows = jobs.stored_chart_data(spark, wh).collect()
    found = {(r.chart, r.item, r.measure): (r.label, r.value) for r in rows}
    assert len(found) == len(rows)
    expected = {}

    def expect(chart, df, item, measures, label=None):
        for r in df.collect():
            for m in measures:
                name = item(r)
                person = None if label and r.person_name is None else f"{r.person_name} ({r.department})" if label else name
                expected[chart, name, m] = (person, None if r[m] is None else float(r[m]))

    department = lambda r: r.department
    stats = jobs.marts.dim_department_stats(jobs.enriched(spark, folder)).persist()
    staged = stage_people(read_table(spark, folder, "people_raw"))
    expect("top15", jobs.leaderboard(spark, folder), lambda r: str(r["rank"]), ["popularity_score"], True)
    expect("people_by_department", stats, department, ["n_people"])
    expect("gender_distribution", jobs.marts.dim_gender_stats(jobs.enriched(spark, folder)), lambda r: r.gender, ["n_people", "pct_of_total"])
    expect("avg_popularity_by_department", stats, department, ["avg_popularity", "median_popularity", "n_people"])
    expect("diversity_by_department", jobs.diversity_ranking(spark, folder), department, ["pct_female", "n_people"])
    expect("popularity_distribution", jobs.score_histogram(spark, folder), lambda r: str(r.bin), ["bin_start", "bin_end", "n_people", "mean_score"])
    expect("department_gender_heatmap", reports.department_gender_pivot(staged), department, ["female", "male", "non_binary", "not_specified"])
    expect("popularity_tiers", jobs.tier_summary(spark, folder), lambda r: r.popularity_tier,
           ["n_people", "avg_score", "min_score", "max_score", "pct_of_total"])
    expect("top10_by_gender", jobs.top10_women_and_men(spark, folder), lambda r: f"{r.gender} {r['rank']}", ["popularity_score"], True)
    assert found == expected


def test_new_raw_data_changes_nothing_until_the_marts_are_rebuilt(spark, data_dir, wh):
    before = sorted(jobs.stored_chart_data(spark, wh).collect(), key=str)
    jobs.load_people_raw(spark, os.path.join(data_dir, "sf0.001"), wh)
    assert sorted(jobs.stored_chart_data(spark, wh).collect(), key=str) == before


def test_a_missing_mart_is_an_error(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "charts_missing"))
    wh.publish(spark.range(1), "marts", "fct_people")
    with pytest.raises(LookupError, match="mart_top_100"):
        jobs.stored_chart_data(spark, wh)
