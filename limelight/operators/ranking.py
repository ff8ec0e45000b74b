"""Exact row numbers over a total order, at any size and skew.

A global ``row_number()`` sends every row to one task, and a window over a
skewed group sends that group to one task. Here Spark's range partitioning
cuts the rows into contiguous ranges along all sort columns, each sorted by one
task, and the result is stored once. A row's number is its place in its range
plus the sizes of the ranges before it; the same holds inside every group.
``spark.sql.shuffle.partitions`` sets the number of ranges, and adaptive
execution merges small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limelight.functions.numeric import double_array
from limelight.operators.summaries import null_safe_join
from limelight.sources.intermediate import stored

# The column that holds a row's range; ranges follow one another in the order.
RANGE = "_range"
# monotonically_increasing_id() holds the partition above these bits and the place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], keep: Sequence[str], out: str) -> DataFrame:
    """Return the columns ``keep``, each row's number in ``order`` (1..N, as ``out``) and its :data:`RANGE`.

    Rows tied on the whole order are numbered arbitrarily, but only once: the
    numbers are stored with the rows.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ordered.select(*keep, F.monotonically_increasing_id().alias("_at")))
    rows = rows.withColumn(RANGE, F.shiftright("_at", PLACE_BITS))
    # One number per range, so never more than there are shuffle partitions.
    sizes = dict(map(tuple, rows.groupBy(RANGE).agg(F.count("*")).collect()))
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    start = F.element_at(double_array(before), (F.col(RANGE) + 1).cast("int")).cast("long")
    return rows.withColumn(out, start + place).drop("_at")


def group_offsets(counts: DataFrame, groups: Sequence[str], values: Sequence[str], out: str) -> DataFrame:
    """Per range and group: the group's rows in earlier ranges (``out``) and its totals of ``values``.

    ``counts`` holds counts per range and at least these groups; the first of
    ``values`` counts the rows.
    """
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.groupBy(RANGE, *groups).agg(*[F.sum(v).alias(v) for v in values])
            .select(RANGE, *groups, F.coalesce(F.sum(values[0]).over(before), F.lit(0)).alias(out),
                    *[F.sum(v).over(whole).alias(v) for v in values]))


def rank_in_groups(rows: DataFrame, offsets: DataFrame, groups: Sequence[str], number: str, out: str) -> DataFrame:
    """Add each row's rank in its group, by ascending ``number``, and the totals of ``offsets``.

    ``offsets`` comes from :func:`group_offsets` with the same ``out``. Ranking
    per range and group splits a hot group over as many tasks as it has ranges;
    rows already partitioned by :data:`RANGE` do not move again.
    """
    place = F.row_number().over(Window.partitionBy(RANGE, *groups).orderBy(number))
    placed = rows.withColumn("_place", place)
    return null_safe_join(placed, offsets, RANGE, *groups).withColumn(out, F.col(out) + F.col("_place")).drop("_place")
