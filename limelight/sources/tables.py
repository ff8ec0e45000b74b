"""Input tables stored as one Parquet folder or file per table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder`` (``NAME.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than a single file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def rename_files(spark: SparkSession, folder: str, pattern: str, new_name: Callable[[str], str],
                 target: str | None = None) -> None:
    """Rename the files that match ``pattern`` under ``folder``, into ``target`` if given.

    ``new_name`` takes the path below ``folder``. Files without content, which
    tasks without rows leave, and files whose new name is taken stay where they are.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(base).toString()
    for found in fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, pattern)) or []:
        if not found.getLen():
            continue
        name = found.getPath().toString()[len(root):].lstrip("/")
        to = jvm.org.apache.hadoop.fs.Path(target or folder, new_name(name))
        if not fs.exists(to) and not fs.rename(found.getPath(), to):
            raise OSError(f"cannot rename {name} in {folder}")


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(folder, file-name pattern) that a file stream reads table ``name`` from.

    A table stored as one ``NAME.parquet`` file is picked out of ``folder`` by
    name; a table stored as a folder is read whole.
    """
    path = table_path(folder, name)
    return (path, "*.parquet") if is_directory(spark, path) else (folder, os.path.basename(path))
