"""Continuous ingest of CSV export files as they land in a folder.

The file source records every file it has handed out in the checkpoint, so
each file is processed once even when it is listed again, and a restart
resumes after the last committed batch. Each batch's good rows and
quarantined lines overwrite their own ``batch_id`` partition, so replaying a
batch cannot duplicate rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from limelight.sources.csv_lines import RAW_SCHEMA, bad_lines, classify_lines, file_lines, good_rows
from limelight.sources.tables import path_exists
from limelight.streaming.feed_stream import run_available


def read_landing_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files under ``landing`` as a stream of (path, value) rows."""
    r = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(landing).select(F.col("_metadata.file_path").alias("path"), "value")


def ingest_csv_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Parse each landed file; append good rows to ``root/raw`` and bad lines to ``root/quarantine``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(file_lines(batch)).persist()
        good = good_rows(classified).select(
            "file_name", "line_no", *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
        good.write.mode("overwrite").parquet(os.path.join(root, "raw", f"batch_id={batch_id}"))
        bad_lines(classified).write.mode("overwrite").parquet(
            os.path.join(root, "quarantine", f"batch_id={batch_id}"))
        classified.unpersist()

    run_available(read_landing_files(spark, landing, max_files_per_trigger), checkpoint, apply)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every good row appended so far (none before the first file)."""
    path = os.path.join(root, "raw")
    if path_exists(spark, path):
        return spark.read.parquet(path).drop("batch_id")
    schema = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()),
                         *RAW_SCHEMA.fields])
    return spark.createDataFrame([], schema)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined line so far (none before the first file)."""
    path = os.path.join(root, "quarantine")
    if path_exists(spark, path):
        return spark.read.parquet(path).drop("batch_id")
    schema = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()),
                         StructField("line", StringType()), StructField("reason", StringType())])
    return spark.createDataFrame([], schema)
