"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limelight.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Return node and component (its least node) for every node of the links ``a``, ``b``.

    Each round ties the larger neighbours of every node to its least neighbour,
    then the smaller ones. It ends when no link moves, so that every node hangs
    on its component's least node, after a number of rounds that grows with the
    logarithm of the longest path. A round shuffles the links twice and never
    adds any. Nodes without links are not returned.
    """
    # A node's links meet in one task. They are two numbers each and spill to disk.
    least = F.min("v").over(Window.partitionBy("u"))
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), F.lit(True).alias("moved")).where("u > v"),
                  small_rows=True)
    while not edges.where("moved").isEmpty():
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        near = both.repartition("u").distinct().withColumn("least", F.least("u", least))
        larger = near.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"), (F.col("least") < F.col("u")).alias("moved"))
        # A node itself takes the place of its least neighbour, on which all now hang.
        tied = larger.withColumn("least", least)
        edges = saved(tied.select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v"),
                                  (F.col("moved") | (F.col("v") > F.col("least"))).alias("moved")), small_rows=True)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
