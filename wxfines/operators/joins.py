"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is replicated to every task. Dimensions here are narrow
# (a key and a handful of measures, well under 200 bytes a row), so this bounds a broadcast at
# a few hundred MB.
MAX_BROADCAST_ROWS = 2_000_000


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    dim_rows: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension only when its row
    count (given, or counted here) is within ``max_rows``.

    Beyond the bound it is a shuffle join; adaptive execution then splits fact partitions that
    a hot key makes much larger than the rest.
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    n = dim.count() if dim_rows is None else dim_rows
    side = F.broadcast(dim) if n <= limit else dim
    return facts.join(side, on, how)


def default_parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)
