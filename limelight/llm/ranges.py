"""Contiguous key ranges of similar size, so that an ordered pass runs as independent streams.

Split points are fixed before the rows move. Unlike a range partitioning that
samples its input, this reads the key column alone, and a repeated run deals
the same rows to the same ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per range, and the most ranges; beyond it ranges grow, which a stream bears.
ROWS_PER_RANGE = 4_000
MOST_RANGES = 10_000


def split_points(df: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE) -> list[float]:
    """Increasing values of the numeric column ``key`` that cut its rows into ranges of about equal size."""
    parts = min(MOST_RANGES, -(-df.count() // rows_per_range))
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    return sorted(set(df.select(F.col(key).cast("double").alias("key")).approxQuantile("key", shares, 0.2 / parts)))


def in_ranges(df: DataFrame, key: str, splits: list[float], out: str = "range") -> DataFrame:
    """Add ``out``: how many split points are at most ``key`` (NULL: 0)."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    df = df.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    found = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol="_key", outputCol=out).transform(df)
    return found.withColumn(out, F.col(out).cast("int")).drop("_key")


def stream_ranges(df: DataFrame, splits: list[float], *order, range_column: str = "range") -> DataFrame:
    """One partition per range, sorted by ``order``."""
    return df.repartitionById(len(splits) + 1, F.col(range_column)).sortWithinPartitions(*order)
