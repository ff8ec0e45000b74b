"""Intermediate tables in shared storage: computed once, read column by column, safe from lost executors."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet and return the table read back.

    The files lie in the folder of ``spark.checkpoint.dir``, or under the
    warehouse folder where that is unset; both are shared by all executors.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_intermediate")
    path = os.path.join(root, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
