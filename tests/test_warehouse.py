"""Publishing tables as a unit, CSV export round trips, the catalog listing and the full refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from limelight.plans import jobs
from limelight.sources.warehouse import Warehouse, column_report, export_csv, list_tables, read_export


def test_publish_replaces_and_reruns(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh1"))
    wh.publish(spark.range(5), "t_ns", "nums")
    assert wh.read("t_ns", "nums").count() == 5
    wh.publish(spark.range(3), "t_ns", "nums")
    assert sorted(r[0] for r in wh.read("t_ns", "nums").collect()) == [0, 1, 2]


def test_failed_write_leaves_table(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh2"))
    wh.publish(spark.range(4), "t_ns2", "nums")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.publish(bad, "t_ns2", "nums")
    assert wh.read("t_ns2", "nums").count() == 4


def test_column_report(spark):
    df = spark.createDataFrame([("a", 1, 1.0)], "name string, gender int, popularity double")
    got = [tuple(r) for r in column_report(spark, df).orderBy("position").collect()]
    assert got == [(1, "name", "string", 1), (2, "gender", "int", 1), (3, "popularity", "double", 1)]


def test_csv_round_trip(spark, scratch):
    # Made-up values with commas, quotes, line breaks and edge spaces.
    rows = [("a,b", 1, ' "q" '), ("line\nbreak", None, ""), (None, 3, "  pad"), ("x", 4, None)]
    df = spark.createDataFrame(rows, "s string, n int, t string")
    path = os.path.join(scratch, "export_rt")
    assert export_csv(df, path) == 4
    back = read_export(spark, path, df.schema)
    expect = sorted([("a,b", 1, ' "q" '), ("line\nbreak", None, None), (None, 3, "  pad"), ("x", 4, None)],
                    key=str)
    assert sorted((tuple(r) for r in back.collect()), key=str) == expect
    written = "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert ',"  pad"\n' in written and '"a,b",1," ""q"" "\n' in written and "x,4,\n" in written
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    first = open(os.path.join(path, header[0]), encoding="utf-8").readline().strip()
    assert first == "s,n,t"


def test_export_of_no_rows_has_a_header(spark, scratch):
    path = os.path.join(scratch, "export_none")
    df = spark.createDataFrame([], "s string, n int")
    assert export_csv(df, path) == 0
    assert "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv")) == "s,n\n"
    assert read_export(spark, path, df.schema).count() == 0


def test_load_csv_files(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "people_raw.parquet"))
    folder, wh = os.path.join(scratch, "csv_in"), Warehouse(spark, os.path.join(scratch, "wh_csv"))
    export_csv(raw.repartition(3), folder)
    stored = jobs.load_csv_files(spark, folder, wh)
    want = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    assert stored.exceptAll(want.select(stored.columns)).count() == 0
    assert stored.count() == raw.count()
    os.makedirs(os.path.join(scratch, "csv_none"))
    for missing in ("csv_none", "csv_nowhere"):
        with pytest.raises(Exception):
            jobs.load_csv_files(spark, os.path.join(scratch, missing), wh)
    assert wh.read("raw", "popular_people").count() == raw.count()


def test_refresh_publishes_all_or_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh_refresh"))
    out = {r["table_name"]: r["n_rows"] for r in
           jobs.refresh_warehouse(spark, folder, os.path.join(scratch, "exports"), warehouse=wh).collect()}
    assert list(out)[0] == "raw.popular_people" and len(out) == 8
    assert out["marts.fct_people"] == out["raw.popular_people"]
    before = wh.read("marts", "fct_people").count()
    # A failing gate: the row-count check cannot fail here, so break the top-100 uniqueness instead.
    from limelight.plans import marts as m
    original = m.mart_top_100
    try:
        m.mart_top_100 = lambda e, n=100: original(e, n).unionByName(original(e, n).limit(1))
        with pytest.raises(jobs.QualityGateError):
            jobs.refresh_warehouse(spark, folder, os.path.join(scratch, "exports2"), warehouse=wh)
    finally:
        m.mart_top_100 = original
    assert wh.read("marts", "fct_people").count() == before
    assert wh.read("marts", "mart_top_100").count() == 100


def test_list_tables(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh_list"))
    wh.publish(spark.range(1), "listing_ns", "one")
    rows = [tuple(r) for r in list_tables(spark).collect()]
    assert ("listing_ns", "one", "EXTERNAL") in rows


def test_catalog_entry_lost_in_a_stop_is_restored(spark, scratch):
    from limelight.sources.warehouse import Warehouse
    w = Warehouse(spark, os.path.join(scratch, "restored"))
    w.publish(spark.range(3), "restored", "t")
    w.publish(spark.range(5), "restored", "t")
    spark.sql("DROP TABLE restored.t")
    assert w.exists("restored", "t") and w.read("restored", "t").count() == 5


def test_stop_before_the_catalog_changes_keeps_all_tables_in_step(spark, scratch, monkeypatch):
    from limelight.sources.warehouse import Warehouse
    w = Warehouse(spark, os.path.join(scratch, "in_step"))
    w.publish_all({"a": spark.range(1), "b": spark.range(1)}, "in_step")
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_register", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            w.publish_all({"a": spark.range(2), "b": spark.range(2)}, "in_step")
    assert [w.read("in_step", t).count() for t in "ab"] == [2, 2]
