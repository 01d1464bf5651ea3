"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key
from receivo.llm.common import bounded_batches, grouped, merge_labels, staged, tiled
from receivo.llm.components import connected_components

# Cosines computed at once, which bounds a task's memory.
_BLOCK = 1 << 21


def signatures(vectors: np.ndarray, tables: int, planes: int, seed: int) -> np.ndarray:
    """Per vector and table the sides of random hyperplanes it lies on, as one integer."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * planes))
    side = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return side @ (1 << np.arange(planes))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _links(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For one tile: rows linked to each row that no earlier table has brought together, and set labels."""
    x = _matrix(group["embedding"])
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    seen, copies = _matrix(group["seen"]).astype(np.int64), group["copies"].to_numpy()
    table, part = group["table"][0].as_py(), group["_part"].to_numpy()
    a, b = group["_a"][0].as_py(), group["_b"][0].as_py()
    left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
    linked, labels = np.zeros(len(x), np.int64), np.arange(len(x))
    step = max(1, _BLOCK // max(1, len(right)))
    for k in range(0, len(left), step):
        rows = left[k : k + step]
        i, j = np.nonzero(x[rows] @ x[right].T >= least)
        i, j = rows[i], right[j]
        once = i < j if a == b else slice(None)
        i, j = i[once], j[once]
        merge_labels(labels, i, j)
        if table:
            new = np.ones(len(i), bool)
            for t in range(table):
                new &= seen[i, t] != seen[j, t]
            i, j = i[new], j[new]
        linked += np.bincount(i, copies[j], len(x)).astype(np.int64) + np.bincount(j, copies[i], len(x)).astype(np.int64)
    return linked, labels


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.98,
    tables: int = 12,
    planes: int = 14,
    seed: int = 7,
    group_limit: int = 4096,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `least_cosine`.

    Returns one row per row of `vectors`: `id`, `n_links` (other rows linked
    directly) and `component` (the smallest id reachable over links, itself
    included). A row whose label is null, or whose vector is null, empty, zero
    or has null or non-finite components, links with nothing and is its own
    component. Vectors of different lengths never link. Ids are distinct
    integers; other columns are not read.

    Equal vectors are collapsed first. The others are looked for in `tables`
    hash tables of `planes` random hyperplanes each; a pair at the threshold
    (0.98) shares a bucket of at least one of the 12 tables with probability
    0.995, closer pairs with more. Cosines are then computed in double
    precision. Buckets of more than `group_limit` vectors are compared in tiles
    over several tasks. A pair counts in the first table that holds it, and a
    task returns counts and set labels, never pairs.
    """
    bounded_batches(vectors.sparkSession)

    @F.arrow_udf("array<int>")
    def hashed(column: pa.Array) -> pa.Array:
        length = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), tables), np.int32)
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            out[rows] = signatures(_matrix(column.take(pa.array(rows))), tables, planes, seed)
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * tables, out.ravel())

    vec = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & vec.isNotNull() & F.exists(vec, lambda x: x != 0)
    usable &= F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, F.struct(F.col(label_col).alias("label"), vec.alias("embedding"))).alias("v"))
    distinct = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("signature", hashed("v.embedding")), "distinct_vectors")

    tabled = distinct.select("node", "copies", "v.label", "v.embedding", F.col("signature").alias("seen"), F.posexplode("signature").alias("table", "bucket"))
    tabled = tabled.withColumn("key", F.xxhash64("label", F.size("embedding"), "table", "bucket"))
    key = ["key", "_a", "_b"]
    tabled = tiled(tabled, ["key"], "node", group_limit).repartition(*key).sortWithinPartitions(*key)

    def compare(batches):
        for group in grouped(batches, key):
            linked, labels = _links(group, least_cosine)
            node, some = group["node"].to_numpy(), (linked > 0) | (labels != np.arange(len(labels)))
            if some.any():
                yield pa.RecordBatch.from_arrays([node[some], node[labels[some]], linked[some]], ["u", "v", "linked"])

    found = staged(tabled.select("node", "copies", "embedding", "seen", "table", "_part", *key).mapInArrow(compare, "u long, v long, linked long"), "vector_links")
    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("linked").alias("linked"))
    member = distinct.select("node", "v", "copies").join(counts, "node", "left").join(connected_components(found.select("u", "v")), "node", "left")
    member = member.select("v", "copies", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = join_per_key(rows.where("v is not null").select("id", "v"), member, "v", "copies").select("id", "n_links", "component")
    alone = rows.where("v is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)
