"""Streaming jobs: results equal the batch models after stops, restarts and redelivered files."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import functions as F

from limelight.plans import feed, jobs
from limelight.sources.csv_lines import classify_lines, good_rows
from limelight.sources.warehouse import Warehouse
from limelight.streaming.csv_stream import ingest_csv_stream, ingested_rows, quarantined_lines
from tests.helpers import normalized


def _split_feed(spark, data_dir, folder, parts):
    """Write the odd feed as several Parquet files, by arrival time, into a fresh landing folder."""
    f = spark.read.parquet(os.path.join(data_dir, "odd", "people_feed.parquet"))
    edges = f.select(F.percentile_approx(F.unix_micros("loaded_at"), [i / parts for i in range(1, parts)])).collect()[0][0]
    micros = F.unix_micros("loaded_at")
    out = []
    lo = None
    for i, hi in enumerate(edges + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        out.append(f.where(cond))
        lo = hi
    return f, out


def land(df, landing, name, scratch):
    """Write ``df`` as Parquet and copy its files into the landing folder under fresh names."""
    tmp = os.path.join(scratch, f"stage-{uuid.uuid4().hex}")
    df.write.parquet(tmp)
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(sorted(x for x in os.listdir(tmp) if x.endswith(".parquet"))):
        shutil.copy(os.path.join(tmp, f), os.path.join(landing, f"{name}-{i}.parquet"))


def test_csv_stream_processes_each_file_once(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "people_csv.parquet"))
    pdf = lines.toPandas().sort_values(["file_name", "line_no"])
    landing = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    os.makedirs(landing)
    root = os.path.join(scratch, f"csvout-{uuid.uuid4().hex}")
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    names = sorted(pdf["file_name"].unique())
    for wave in (names[1::2], names[0::2]):
        for name in wave:
            with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(pdf.loc[pdf["file_name"] == name, "line"]) + "\n")
        ingest_csv_stream(spark, landing, root, ck, max_files_per_trigger=1)
    # Touching nothing and running again adds nothing.
    ingest_csv_stream(spark, landing, root, ck)
    got = normalized(tuple(r) for r in ingested_rows(spark, root).collect())
    want = normalized(tuple(r) for r in good_rows(classify_lines(lines)).collect())
    assert got == want
    assert quarantined_lines(spark, root).count() == classify_lines(lines).where("status = 'bad'").count()


def test_streaming_jobs_take_up_only_new_files(spark, data_dir, scratch):
    f, parts = _split_feed(spark, data_dir, "again", 2)
    folder = os.path.join(scratch, f"again-{uuid.uuid4().hex}")
    landing = os.path.join(folder, "people_feed.parquet")
    wh = Warehouse(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    land(parts[0], landing, "a", scratch)
    assert jobs.stream_feed_to_bronze(spark, folder, wh).count() == parts[0].select("event_id").distinct().count()
    jobs.streaming_current_people(spark, folder, wh)
    land(parts[1], landing, "b", scratch)
    for _ in range(2):  # the second run finds nothing new
        events = jobs.stream_feed_to_bronze(spark, folder, wh)
        people = jobs.streaming_current_people(spark, folder, wh)
    assert events.agg(F.sum("n_deliveries")).first()[0] == f.count()
    _, root = jobs.stream_folders(spark, wh, "bronze", folder)
    assert sorted(d for d in os.listdir(os.path.join(root, "bronze")) if "=" in d) == ["batch_id=0", "batch_id=1"]
    assert normalized(map(tuple, people.collect())) == normalized(map(tuple, feed.upsert_current_people(f).collect()))
