"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, n: str, by_shuffle: bool = False) -> DataFrame:
    """Inner join of `rows` with one row per key, where a few keys may hold most rows.

    `per_key` has the number of rows of its key in column `n`. Keys with at
    least a ten-thousandth of all rows, and a thousand rows, number ten thousand
    at most, so they are broadcast; the others are joined by a shuffle that no
    key can unbalance. Spark may send few of them to the rows instead, unless
    `by_shuffle` is set.
    """
    total = per_key.agg(F.sum(n).alias("_total"))
    marked = per_key.crossJoin(F.broadcast(total)).withColumn("_hot", (F.col(n) * 10000 >= F.col("_total")) & (F.col(n) >= 1000))
    hot = marked.where("_hot").drop("_hot", "_total")
    cold = marked.where("not _hot").drop("_hot", "_total")
    cold = cold.hint("merge") if by_shuffle else cold
    keys = F.broadcast(hot.select(key))
    return rows.join(F.broadcast(hot), key).unionByName(rows.join(keys, key, "left_anti").join(cold, key))
