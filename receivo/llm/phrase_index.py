"""Positional inverted index of a corpus, and benchmark passages looked up in it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches, staged

# Words of whole documents that one index block holds, about.
BLOCK_WORDS = 1 << 18
# Benchmark words that are looked up in one pass over the index; more take more passes.
PASS_WORDS = 1 << 21
# A-Z become lower case; all other ASCII characters but digits and a-z end a word.
_WORDS = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of digits, letters a-z and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write and return the index: a row per block of whole documents.

    A block has its documents (`doc_ids`, `n_words`) and, for each term in them,
    the ascending positions at which it occurs (`terms`, `counts`, `positions`),
    counted through the block. Documents stay in the partition they are in, so
    nothing is shuffled and a frequent term is spread over all blocks.
    """
    id_type = dict(docs.dtypes)[id_col]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        ids, sizes, words = [], [], []

        def block() -> pa.RecordBatch:
            vocabulary = defaultdict(count().__next__)
            terms = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
            positions = np.argsort(terms, kind="stable").astype("<u4")
            row = [next(number), b" ".join(vocabulary), np.bincount(terms).astype("<u4").tobytes(), positions.tobytes()]
            lists = [pa.ListArray.from_arrays([0, len(x)], pa.array(x, t)) for x, t in ((ids, id_kind), (sizes, pa.int64()))]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row] + lists, ["block", "terms", "counts", "positions", "doc_ids", "n_words"])

        for batch in batches:
            id_kind = batch["id"].type
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                found = words_of(text)
                ids.append(i)
                sizes.append(len(found))
                words += found
                if len(words) >= BLOCK_WORDS or len(ids) >= BLOCK_WORDS:
                    yield block()
                    ids, sizes, words = [], [], []
        if ids:
            yield block()

    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"block long, terms binary, counts binary, positions binary, doc_ids array<{id_type}>, n_words array<long>"
    return staged(rows.mapInArrow(blocks, schema), "phrase_index")


def _find(block: dict, phrases: dict[int, tuple[np.ndarray, np.ndarray]], known: dict[bytes, int], slop: int) -> np.ndarray:
    """Occurrences in a block as rows (document, item, first word, word after the last)."""
    counts = np.frombuffer(block["counts"], "<u4").astype(np.int64)
    positions = np.frombuffer(block["positions"], "<u4").astype(np.int64)
    term_of = np.full(len(known), -1)
    for k, term in enumerate(block["terms"].split()):
        if (q := known.get(term)) is not None:
            term_of[q] = k
    begins = np.cumsum(counts) - counts
    # Posting lists side by side in one ascending array, so that many are searched at once.
    span = len(positions) + 2 * slop + 1
    postings = np.repeat(np.arange(len(counts)) * span, counts) + positions
    sizes = np.array(block["n_words"], np.int64)
    ends = np.cumsum(sizes)
    found = [np.zeros((0, 4), np.int64)]
    for length, (items, terms) in phrases.items():
        terms = term_of[terms]
        there = (terms >= 0).all(axis=1)
        items, terms = items[there], terms[there]
        if not len(items):
            continue
        order = np.argsort(counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        n = counts[rarest]
        phrase = np.repeat(np.arange(len(terms)), n)
        start = positions[np.repeat(begins[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())] - np.repeat(order[:, 0], n)
        first, last = start + order[phrase, 0], start + order[phrase, 0]
        for k in range(1, length):
            offset = order[phrase, k]
            base = terms[phrase, offset] * span
            low = np.clip(start + offset - slop, 0, span - 1)
            at = np.searchsorted(postings, base + low)
            place = postings[np.minimum(at, len(postings) - 1)] - base
            near = (at < len(postings)) & (place >= low) & (place <= start + offset + slop)
            phrase, start, place = phrase[near], start[near], place[near]
            first, last = np.minimum(first[near], place), np.maximum(last[near], place)
        doc = np.searchsorted(ends, first, "right")
        same = last < ends[doc] if len(doc) else np.zeros(0, bool)
        doc, before = doc[same], (ends - sizes)[doc[same]]
        found.append(np.stack([doc, items[phrase[same]], first[same] - before, last[same] - before + 1], axis=1))
    return np.concatenate(found)


def _merged(found: np.ndarray) -> np.ndarray:
    """Overlapping and adjoining occurrences of an item in a document as one stretch."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    if not len(found):
        return found
    # Stretches of different documents and items are kept apart by a step larger than any position.
    group = np.cumsum(np.r_[0, (found[1:, :2] != found[:-1, :2]).any(axis=1)]) * (found[:, 3].max() + 1)
    reach = np.maximum.accumulate(found[:, 3] + group)
    new = np.flatnonzero(np.r_[True, found[1:, 2] + group[1:] > reach[:-1]])
    out = found[new]
    out[:, 3] = np.maximum.reduceat(found[:, 3], new)
    return out


def _passes(items: DataFrame, window_words: int) -> Iterator[tuple[list, dict, dict]]:
    """The items in runs of bounded size: ids, phrases by length, and the terms they use."""

    def run(ids, texts):
        known = defaultdict(count().__next__)
        phrases = defaultdict(lambda: ([], []))
        for k, words in enumerate(texts):
            terms = [known[w] for w in words]
            n = min(window_words, len(terms))
            for i in range(len(terms) - n + 1):
                phrases[n][0].append(k)
                phrases[n][1].append(terms[i : i + n])
        return ids, {n: (np.array(k), np.array(t)) for n, (k, t) in phrases.items()}, dict(known)

    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if words := words_of(row.text):
            ids.append(row.id)
            texts.append(words)
            size += len(words)
        if size >= PASS_WORDS:
            yield run(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield run(ids, texts)


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", window_words: int = 10, slop: int = 0) -> DataFrame:
    """Stretches of documents that hold passages of the items.

    A passage is any `window_words` consecutive words of an item, or all words
    of a shorter one. With `slop` 0 the words must follow each other as in the
    item; otherwise each may be up to that many words from its place beside the
    passage's rarest word (proximity). Posting lists are shifted by the word's
    place in the passage and intersected from the rarest word on.

    Returns `block`, `doc` (position in the block), `item` (id as text, null if
    the item has none) and the stretch `first`, `after`. Items are read in runs
    of bounded size, each looked up in the whole index.
    """
    spark = items.sparkSession
    found = spark.createDataFrame([], "block long, doc long, item string, first long, after long")
    for ids, phrases, known in _passes(items.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text")), window_words):
        sent = spark.sparkContext.broadcast((ids, phrases, known))

        def search(batches, sent=sent):
            ids, phrases, known = sent.value
            for batch in batches:
                for block in batch.to_pylist():
                    doc, item, first, after = _merged(_find(block, phrases, known, slop)).T
                    columns = [np.full(len(doc), block["block"]), doc, pa.array([ids[i] for i in item], pa.string()), first, after]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "doc", "item", "first", "after"])

        found = found.unionByName(index.select("block", "terms", "counts", "positions", "n_words").mapInArrow(search, found.schema))
    return found


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", window_words: int = 10) -> DataFrame:
    """How much of each document consists of passages of a benchmark's items.

    Returns one row per row of `docs`: `id`, `n_words`, `n_hit` (words inside a
    passage, each counted once) and `items` (sorted distinct ids, as text, of
    the items with passages there). Texts without words, null ones included, and
    documents that share nothing have `n_hit` 0 and no items. Items with equal
    ids count as one item; items without an id count in `n_hit` only.
    """
    index = build_index(docs, id_col)
    found = find_passages(index, items, window_words=window_words)
    stretches = F.sort_array(F.collect_list(F.struct("first", "after")))
    hits = found.groupBy("block", "doc").agg(stretches.alias("stretches"), F.sort_array(F.collect_set("item")).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    add = lambda a, s: F.struct(
        (a.n + F.greatest(s.after - F.greatest(s.first, a.to), F.lit(0))).alias("n"), F.greatest(a.to, s.after).alias("to")
    )
    hits = hits.select("block", "doc", "items", F.aggregate("stretches", start, add, lambda a: a.n).alias("n_hit"))
    rows = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row"))
    rows = rows.join(hits, ["block", "doc"], "left")
    return rows.select(
        F.col("row.doc_ids").alias("id"),
        F.col("row.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", window_words: int = 10) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text shares no passage with an item.

    Texts are told apart by a 64-bit hash, so few bytes are needed for the ones to leave out.
    """
    key = F.xxhash64(text_col)
    texts = docs.select(key.alias("doc_id"), F.col(text_col).alias("text"))
    hit = contamination(texts, items, window_words=window_words).where("n_hit > 0")
    hit = staged(hit.select(F.col("id").alias("key")).distinct(), "contaminated_texts")
    return docs.select(key.alias("key"), F.struct("*").alias("row")).join(hit, "key", "left_anti").select("row.*")
