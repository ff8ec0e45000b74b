"""Size-checked broadcast and partition sizing.

A side of a join is broadcast only after its row count has been measured
against a bound; above the bound the join stays a shuffle join (where
adaptive execution can still split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs a job, so call this on small, aggregated inputs whose plan is
    cheap or cached.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
