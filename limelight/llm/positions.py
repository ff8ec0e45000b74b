"""Running totals inside groups of any size, without one task per group.

A window over a group puts the whole group in one task. Here each group is cut
into buckets along its order; bucket totals give every bucket's offset and a
window inside a bucket gives the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts.
ROWS_PER_BUCKET = 50_000


def hash_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Leading bits of a uniform 64-bit hash that cut ``rows`` rows into buckets of about the given size."""
    return max(0, math.ceil(math.log2(max(1, rows) / rows_per_bucket)))


def leading_bits(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit key, which never decrease along the key's unsigned order."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def running_total(df: DataFrame, group: Column, bucket: Column, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group (0 for its first row).

    Rows are ordered by ``bucket``, then ``order``. A NULL group is a group.
    """
    df = df.withColumns({"_group": group, "_bucket": bucket, "_value": value.cast("long")})
    whole = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy("_group", "_bucket").agg(F.sum("_value").alias("_sum"))
               .select(F.col("_group").alias("_g"), F.col("_bucket").alias("_b"),
                       F.coalesce(F.sum("_sum").over(whole), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_group", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_value").over(inside), F.lit(0)) + F.col("_offset")
    return (df.join(offsets, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(out, total)
            .drop("_group", "_bucket", "_value", "_g", "_b", "_offset"))
