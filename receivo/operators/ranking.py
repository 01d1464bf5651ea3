"""Exact global ranks without funnelling rows through one task.

`Window.orderBy(...)` with no partition moves every row to a single task.
Instead the rows are range-partitioned and sorted, numbered inside each
sorted partition, and offset by the sizes of the partitions before them
(a table with one row per partition, broadcast back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def ranked(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """`df` with `rank_col` = 1..n in `order` (which must be a total order)."""
    # monotonically_increasing_id = (partition index << 33) + position in the partition;
    # taken right after the sort it follows the global order. The result is
    # checkpointed so both uses below see the very same partitioning.
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition: a window over it is tiny
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    out = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int")
    return out.withColumn(rank_col, rank).drop("_mid", "_part", "_offset").orderBy(rank_col)


def top_ranked(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows of `df` in `order`, numbered 1..n (a top-k, then a window on k rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
