"""Hard negatives for contrastive training, by exact integer scores looked up in tables of subset sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches, grouped, staged

# Dimensions that share a table: one byte of a bit plane picks one of its 256 sums.
GROUP = 8
# Anchors and rows that meet in one task at a time; together they bound its memory.
BLOCK_ANCHORS, PART_ROWS = 1024, 4096
# Whole components from this size on would let a score pass 64 bits.
LARGEST = 1 << 19
_LOWEST = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions the sum of each anchor's components over each of their 256 subsets."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    dims = padded.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(dims), 1, len(anchors)), np.int64)
    for k in range(GROUP):
        sums = np.concatenate([sums, sums + dims[:, k, None]], axis=1)
    return sums


def bit_planes(rows: np.ndarray) -> Iterator[np.ndarray]:
    """The rows' bits in two's complement, sign first, each plane packed to a byte for eight dimensions."""
    bits = int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length()
    for b in range(bits, -1, -1):
        yield np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little")


def inner_products(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner product of each row with each anchor, of which `sums` has the subset sums."""
    total = np.zeros((len(rows), sums.shape[2]), np.int64)
    for sign, plane in enumerate(bit_planes(rows)):
        part = np.zeros_like(total)
        for table, picked in zip(sums, plane.T):
            part += table[picked]
        total = total * 2 + part if sign else -part
    return total


def first_rows(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column the allowed rows with the `n` highest scores, the earlier row first among equals."""
    size = len(scores)
    order = np.where(allowed, scores * size + np.arange(size - 1, -1, -1)[:, None], _LOWEST)
    if size > n:
        allowed = allowed & (order >= np.partition(order, size - n, axis=0)[size - n])
    return np.nonzero(allowed)


def _meet(rows: DataFrame, anchors: DataFrame, found: Callable[[pa.Table, pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring every anchor together with every row, in blocks of bounded size, and return what `found` picks.

    `found` gets the anchors and rows of one block and part, the rows by id, and the
    rows' scores. Both sides are dealt by hash, so blocks are alike whatever the labels.
    """
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    parts = rows.count() // PART_ROWS + 1
    block, part = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = anchors.withColumns({"block": block, "asks": F.lit(True)}).withColumn("part", every(parts))
    asked = asked.unionByName(rows.withColumns({"part": part, "asks": F.lit(False)}).withColumn("block", every(blocks)), allowMissingColumns=True)
    key = ["block", "part", "size"]
    asked = asked.withColumn("size", F.size("x")).repartition(*key).sortWithinPartitions(*key, "id")

    def search(batches):
        for group in grouped(batches, key):
            asks = group["asks"].to_numpy()
            a, r = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
            if a.num_rows and r.num_rows:
                matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(t.num_rows, -1)
                yield found(a, r, inner_products(matrix(r), subset_sums(matrix(a))))

    return asked.mapInArrow(search, schema)


def _same_label(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    return rows["label"].to_numpy()[:, None] == anchors["label"].to_numpy()


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256.0,
    positives: int = 5,
    negatives: int = 10,
    least_pct: int = 30,
    most_pct: int = 90,
) -> DataFrame:
    """Mine, for each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    `anchors` is a condition on `vectors`. Components become whole numbers,
    `floor(scale * x)`, and a row's score is its inner product with the anchor;
    higher scores come first, then smaller ids. Positives are the anchor's first
    `positives` other rows of its label. Negatives of a positive are the first
    `negatives` rows of another label whose score is from `least_pct` to
    `most_pct` percent of the positive's, so that they are hard but not copies.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score`, `negative_score`; anchors without a positive, and positives
    without a negative, have no row. Rows take no part if their id, label or
    vector is null, or if a component is null, not finite or 2**19 or more once
    scaled. Vectors of different lengths never meet. Of rows with one id, the
    smallest by label and vector counts. Other columns are not read.

    Every score is computed: the anchors' sums over all subsets of eight
    dimensions are tabled, a row's bits of these dimensions pick one, and bit
    planes are shifted and added. Work grows with anchors times rows, in blocks
    of bounded size that any number of tasks can share.
    """
    bounded_batches(vectors.sparkSession)
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & usable)
    row = F.struct(F.xxhash64(label_col).alias("label"), whole.cast("array<int>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = staged(rows.select("id", "row.*"), "whole_vectors")
    asked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def nearest(a: pa.Table, r: pa.Table, scores: np.ndarray) -> pa.RecordBatch:
        a_id, r_id = a["id"].to_numpy(), r["id"].to_numpy()
        i, j = first_rows(scores, _same_label(a, r) & (r_id[:, None] != a_id), positives)
        return pa.RecordBatch.from_arrays([a_id[j], r_id[i], scores[i, j]], ["id", "positive_id", "positive_score"])

    near = _meet(rows, asked, nearest, "id long, positive_id long, positive_score long")
    order = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("n", order).where(F.col("n") <= positives)
    near = near.groupBy("id").agg(F.collect_list("positive_id").alias("positive_id"), F.collect_list("positive_score").alias("positive_score"))
    asked = staged(asked.join(near, "id"), "anchors")

    def hardest(a: pa.Table, r: pa.Table, scores: np.ndarray) -> pa.RecordBatch:
        a_id, r_id, other = a["id"].to_numpy(), r["id"].to_numpy(), ~_same_label(a, r)
        of, size = a["positive_id"].combine_chunks(), a["positive_score"].combine_chunks()
        begin, count = of.offsets.to_numpy(), of.value_lengths().to_numpy()
        of, size = of.values.to_numpy(), size.values.to_numpy()
        out = []
        for k in range(positives):
            has = np.flatnonzero(count > k)
            at = begin[has] + k
            limit, hundredfold = size[at], 100 * scores[:, has]
            i, j = first_rows(scores[:, has], other[:, has] & (hundredfold >= least_pct * limit) & (hundredfold <= most_pct * limit), negatives)
            out.append((a_id[has[j]], of[at[j]], r_id[i], limit[j], scores[i, has[j]]))
        return pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*out)], names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    hard = _meet(rows, asked, hardest, ", ".join(f"{n} long" for n in names))
    order = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", order).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
