"""Near-duplicate texts by SimHash, found with a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key
from receivo.llm.common import bounded_batches, grouped, merge_labels, staged, tiled
from receivo.llm.components import connected_components

SEED = 42
BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Node pairs with at most this many fingerprint pairs are compared bit by bit.
_LEAF_PAIRS = 64
# Fingerprint pairs compared at once, which bounds a task's memory.
_CHUNK_PAIRS = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. Bit b is set if
    more than half of the shingles' XXH64 values have it. A text of fewer words
    than a shingle has is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - shingle_words + 1)]
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[k : k + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """Per row of `docs` its id and the fingerprint of its whole text, as columns `id` and `bits` (signed long)."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), bits(F.col(text_col)).alias("bits"))


def close_pairs(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of a sorted unsigned array whose values differ in at most `max_bits` bits.

    The sorted array is a binary trie: a node at some depth is the range of the
    values that share that many leading bits. The walk starts with the root
    beside itself, steps down in both nodes of a pair together, adds a bit to a
    pair's distance when the branches differ, and drops a pair as soon as the
    distance is over `max_bits`. Pairs of small nodes are compared directly.
    """
    n = len(values)
    if n < 2:
        return
    stack = [(BITS, *(np.array([x]) for x in (0, n, 0, n, 0)))]
    while stack:
        bit, a, a_end, b, b_end, far = stack.pop()
        pairs = (a_end - a) * (b_end - b)
        small = (pairs <= _LEAF_PAIRS) | (bit == 0)
        yield from _compared(values, max_bits, *(x[small] for x in (a, a_end, b, b_end)))
        a, a_end, b, b_end, far = (x[~small] for x in (a, a_end, b, b_end, far))
        if not len(a):
            continue
        bit -= 1
        below = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)))
        a_mid, b_mid = a + below[a_end] - below[a], b + below[b_end] - below[b]
        steps = [(a, a_mid, b, b_mid, far), (a_mid, a_end, b_mid, b_end, far)]
        steps += [(a, a_mid, b_mid, b_end, far + 1), (a_mid, a_end, b, b_mid, far + 1)]
        a, a_end, b, b_end, far = (np.concatenate(x) for x in zip(*steps))
        keep = (a < a_end) & (b < b_end) & (far <= max_bits) & (a <= b)
        nodes = [x[keep] for x in (a, a_end, b, b_end, far)]
        # A wide level is walked in parts, depth first, so that it need not be held at once.
        for k in range(0, len(nodes[0]), _CHUNK_PAIRS):
            stack.append((bit, *(x[k : k + _CHUNK_PAIRS] for x in nodes)))


def _compared(values, max_bits, a, a_end, b, b_end):
    """The close pairs of whole node pairs, in blocks of bounded size."""
    wide = b_end - b
    count = (a_end - a) * wide
    total = np.cumsum(count)
    done = 0
    while done < len(count):
        base = total[done - 1] if done else 0
        to = max(done + 1, int(np.searchsorted(total, base + _CHUNK_PAIRS, "right")))
        c = count[done:to]
        node = np.repeat(np.arange(done, to), c)
        k = np.arange(len(node)) - np.repeat(np.cumsum(c) - c, c)
        i, j = a[node] + k // wide[node], b[node] + k % wide[node]
        near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
        yield i[near], j[near]
        done = to


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, group_limit: int = 100_000) -> DataFrame:
    """Links that connect all fingerprints at `max_bits` or fewer differing bits.

    `nodes` has one row per distinct fingerprint: `node` (long) and `bits`. Cut
    into `max_bits + 1` blocks, close fingerprints agree in at least one block,
    so each block deals the fingerprints out by its value and the tries are
    walked within these groups only. A task returns links from each fingerprint
    to the smallest position of its connected set (`u`, `v`), not all pairs.
    Groups of more than `group_limit` fingerprints are compared in tiles.
    """
    n = max_bits + 1
    edges = [BITS * k // n for k in range(n + 1)]
    block = lambda k: F.shiftrightunsigned(F.shiftleft("bits", edges[k]), BITS - edges[k + 1] + edges[k])
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), block(k).alias("value")) for k in range(n))))
    rows = nodes.select("node", "bits", keys.alias("b")).select("node", "bits", "b.k", "b.value")
    key = ["k", "value", "_a", "_b"]
    rows = tiled(rows, key[:2], "bits", group_limit).repartition(*key).sortWithinPartitions(*key)

    def walk(batches):
        for group in grouped(batches, key):
            bits = group["bits"].to_numpy().view(np.uint64)
            order = np.argsort(bits)
            labels = np.arange(len(order))
            for i, j in close_pairs(bits[order], max_bits):
                merge_labels(labels, i, j)
            node, linked = group["node"].to_numpy()[order], labels != np.arange(len(order))
            if linked.any():
                yield pa.RecordBatch.from_arrays([node[linked], node[labels[linked]]], ["u", "v"])

    return rows.mapInArrow(walk, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by chains of close fingerprints.

    Returns one row per row of `docs` with columns `id`, `bits` (the fingerprint
    as a signed long) and `component`, the smallest id reachable over links of
    at most `max_bits` differing bits. Texts that are null, empty or white space
    have fingerprint 0. Rows with equal fingerprints, repeated rows included,
    are in one component. Rows with a null id get the component of their
    fingerprint, null if no row of that component has an id. Ids must be
    integers. Other columns of `docs` are not read.
    """
    bounded_batches(docs.sparkSession)
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = staged(rows.groupBy("bits").agg(F.min("id").cast("long").alias("id"), F.count("*").alias("n")), "fingerprint_nodes")
    # A fingerprint stands for itself in the graph; ids come in when the components are known.
    links = fingerprint_links(nodes.select(F.col("bits").alias("node"), "bits"), max_bits)
    member = connected_components(links).withColumnRenamed("node", "bits")
    member = nodes.join(member, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = member.groupBy("component").agg(F.min("id").alias("smallest"), F.count("*").alias("m"))
    member = join_per_key(member, smallest, "component", "m").select("bits", "n", F.col("smallest").alias("component"))
    return join_per_key(rows, member, "bits", "n").select("id", "bits", "component")
