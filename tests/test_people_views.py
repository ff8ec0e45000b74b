"""The models as stored views: same rows as the DataFrame models, following the raw table."""

from __future__ import annotations

import os

import pytest

from limelight.plans import jobs
from limelight.plans.people import enrich_people, stage_people
from limelight.sources.tables import read_table
from limelight.sources.warehouse import Warehouse
from tests.helpers import normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_equal_the_models_and_follow_the_raw_table(spark, data_dir, scratch, folder):
    wh = Warehouse(spark, os.path.join(scratch, "views_" + folder))
    report = jobs.publish_model_views(spark, os.path.join(data_dir, folder), wh).collect()
    raw = read_table(spark, os.path.join(data_dir, folder), "people_raw")
    views = {"stg_popular_people": ("staging", stage_people), "int_people_enriched": ("intermediate", enrich_people)}
    for name, (namespace, model) in views.items():
        view, expected = spark.table(f"{namespace}.{name}"), model(raw)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert rows(view) == rows(expected)
        assert [(r.position, r.column_name, r.data_type, r.n_rows) for r in report if r.view_name == name] == [
            (i, c, t, raw.count()) for i, (c, t) in enumerate(expected.dtypes, 1)]
    some = raw.where("popularity > 1 or popularity is null").limit(300)
    wh.publish(some, "raw", "popular_people")
    stored = wh.read("raw", "popular_people")
    assert rows(spark.table("intermediate.int_people_enriched")) == rows(enrich_people(stored))


def test_views_spread_rows_over_tasks(spark, data_dir, scratch):
    """Neither tied scores nor the largest department end up in one range."""
    wh = Warehouse(spark, os.path.join(scratch, "views_spread"))
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "people_raw")
    wh.publish(raw.selectExpr("name", "gender", "'Acting' as known_for_department", "original_name", "0.6D as popularity"), "raw", "popular_people")
    text = jobs.staged_people_view("raw.popular_people")
    # The same query, ending in the sizes of its ranges.
    sizes = spark.sql(text[:text.index("SELECT\n    before")] + "SELECT n FROM sizes").collect()
    total = sum(r.n for r in sizes)
    assert total == raw.count() and max(r.n for r in sizes) < 0.2 * total
