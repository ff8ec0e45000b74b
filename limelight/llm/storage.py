"""Intermediate tables that survive the loss of an executor, and Python steps over Arrow batches."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

# Most files per core that a table of small rows is stored in.
FILES_PER_CORE = 4


def saved(df: DataFrame, small_rows: bool = False) -> DataFrame:
    """Compute ``df`` once into the folder of ``spark.checkpoint.dir`` and read it from there.

    All executors share that folder, so a lost executor costs a re-read and
    not a recomputation. Only a session without the setting (a local trial)
    gets a temporary folder.

    Every partition becomes a file, which costs a task whenever the table is
    read, and on a local file system the executor starts processes to set each
    file's permissions. Tables of ``small_rows`` (a few numbers) therefore go
    into a few files per core, each written from several partitions in turn.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    if small_rows:
        df = df.coalesce(FILES_PER_CORE * spark.sparkContext.defaultParallelism)
    return df.checkpoint()


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package on the Python path of the tasks.

    Executors on other machines need the package installed, or passed with ``--py-files``.
    """
    environment = df.sparkSession.sparkContext.environment
    root = str(Path(__file__).parents[2])
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, environment.get("PYTHONPATH")]))
    return df.mapInArrow(function, schema)
