"""Exact interpolated quantiles without holding a column in one task.

Spark's exact `percentile` merges every distinct value of a group in one
aggregation buffer. Here equal values are counted first, the counts are sorted
over all tasks, and each task finds the wanted ranks among its own values, given
how many values of the group come before. The interpolation at position
p * (n - 1) is the one of pandas, NumPy and SQL `quantile_cont`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, value_col: str, probs: list[float], group_cols: list[str] | tuple = ()) -> DataFrame:
    """One row per group: the group columns, `n` (non-null values) and `quantiles`,
    an array with the quantile of each of `probs`. Groups without a value have no row."""
    keys = list(group_cols)
    values = df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Checkpointed, so that sums and ranks below see the very same partitions.
    counts = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    # One row per group and partition that holds some of it.
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_s"))
    sums = sums.select(*keys, "_part", F.sum("_s").over(whole).alias("_n"), F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_before"))

    same = F.col("l._part") == F.col("r._part")
    for k in keys:
        same &= F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    placed = counts.alias("l").join(sums.alias("r"), same).select("l.*", "_n", "_before")
    upto = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_end", F.col("_before") + F.sum("_c").over(upto))

    def at(rank):
        return F.max(F.when((rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end")), F.col("_v")))

    picked = []
    for k, p in enumerate(probs):
        rank = F.floor(F.lit(float(p)) * (F.col("_n") - 1))
        picked += [at(rank).alias(f"_a{k}"), at(F.least(rank + 1, F.col("_n") - 1)).alias(f"_b{k}")]
    found = placed.groupBy(*keys).agg(F.max("_n").alias("n"), *picked)
    quantiles = []
    for k, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("n") - 1)
        quantiles.append(F.col(f"_a{k}") + (F.col(f"_b{k}") - F.col(f"_a{k}")) * (place - F.floor(place)))
    return found.where(F.col("n").isNotNull()).select(*keys, "n", F.array(*quantiles).alias("quantiles"))


def exact_percentile(df: DataFrame, value_col: str, p: float) -> DataFrame:
    """One row: `n` and `q`, the interpolated quantile p of a column (null without values)."""
    r = exact_percentiles(df, value_col, [p])
    return r.agg(F.max("n").alias("n"), F.max(F.get("quantiles", 0)).alias("q")).select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q"
    )
