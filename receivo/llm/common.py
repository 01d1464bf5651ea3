"""Helpers shared by the training-text operators: staging, tiles, grouped batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.session import new_work_dir

# Arrow batches hold at most this many bytes, so a Python worker's memory does
# not depend on how long the texts are (a single longer text is its own batch).
BATCH_BYTES = "2m"


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Limit the bytes of the batches that Python functions receive."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


# Folders of the tables staged since the innermost `scratch` was opened.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside when it ends. None of them may be read later."""
    outer = _STAGED.set([])
    try:
        yield
    finally:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for made in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _STAGED.get()):
            made.getFileSystem(conf).delete(made, True)
        _STAGED.reset(outer)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts lineage, so a lost executor costs the current stage only, and an
    expensive result that is used twice is computed once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    if (made := _STAGED.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tiled(rows: DataFrame, key: list[str], spread: str, limit: int) -> DataFrame:
    """Split the groups that are to be compared within, so that no task holds a large one.

    A group of more than `limit` rows is dealt into parts of about `limit` rows
    by the hash of column `spread`, and every pair of parts becomes a tile
    (`_a`, `_b`) that holds both. Comparing part `_a` with part `_b` in every
    tile covers each pair of rows of the group exactly once. `_part` is the
    row's own part. Smaller groups are one tile (0, 0).
    """
    large = rows.groupBy(*key).count().where(F.col("count") > limit)
    large = large.select(*key, F.ceil(F.col("count") / limit).cast("int").alias("_parts"))
    # Large groups number rows / limit at most; past a million of them Spark joins by shuffle.
    if (n := large.count()) == 0:
        zero = F.lit(0)
        return rows.withColumns({"_part": zero, "_a": zero, "_b": zero})
    large = F.broadcast(large) if n <= 1_000_000 else large
    parts = F.coalesce("_parts", F.lit(1))
    rows = rows.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    rows = rows.withColumns({"_a": F.least("_part", "_other"), "_b": F.greatest("_part", "_other")})
    return rows.drop("_other")


def grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The groups of two or more rows in batches that are sorted by `key`."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        cut = np.zeros(table.num_rows - 1, bool)
        for k in key:
            v = table[k].to_numpy()
            cut |= v[1:] != v[:-1]
        edges = np.concatenate(([0], np.flatnonzero(cut) + 1))
        for i in np.flatnonzero(np.diff(edges) > 1):
            yield table.slice(edges[i], edges[i + 1] - edges[i])
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of `i[k]` and `j[k]`; a set's label is its smallest index."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up
