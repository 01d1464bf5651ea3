"""Token ids of a corpus as directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
id; a bitmap says which ids go on, and the next level holds their next chunks,
and so on. A rank directory counts the set bits before every block of the
bitmap, so any token is found by one look-up per level, without decoding others.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches
from receivo.llm.tokenizer_files import json_tokenizer, send_file

RANK_BYTES = 64
SEGMENT_TOKENS = 1 << 20
END_ID = 0
# Words that are encoded as one text.
RUN_WORDS = 500
# Words a worker remembers, and the longest of them; together they bound its memory.
CACHED_WORDS = 600_000
CACHED_CHARS = 64
_CACHE: dict[str, dict[str, bytes]] = {}
# White space before a space: there a space does not begin a word.
_WIDE_SPACE = re.compile(r"\s ")
_WORD_END = re.compile(r"(?<=\S)(?= )")

SEGMENTS = (
    "part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<binary>, more array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Ids as levels of chunks, with a continuation bitmap and a rank directory for each."""
    code: dict[str, list[bytes]] = {"levels": [], "more": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while len(rest) or not code["levels"]:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits).astype(np.uint32), np.arange(0, len(bits), RANK_BYTES)) if len(bits) else np.zeros(0, np.uint32)
        code["levels"].append((rest & 255).astype(np.uint8).tobytes())
        code["more"].append(bits.tobytes())
        code["ranks"].append(np.concatenate(([0], np.cumsum(blocks)[:-1])).astype("<u4").tobytes() if len(blocks) else b"")
        rest = rest[more] >> 8
    return code


def token_at(levels: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The id at position `i`, read from one place per level."""
    value = 0
    for k, level in enumerate(levels):
        value |= level[i] << 8 * k
        byte, bit = divmod(i, 8)
        if not more[k][byte] >> bit & 1:
            break
        block = byte // RANK_BYTES
        before = int.from_bytes(more[k][block * RANK_BYTES : byte] + bytes([more[k][byte] & ((1 << bit) - 1)]), "little").bit_count()
        i = int.from_bytes(ranks[k][4 * block : 4 * block + 4], "little") + before
    return value


def unpack(levels: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment in order."""
    ids = np.frombuffer(levels[0], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for k in range(1, len(levels)):
        going = np.unpackbits(np.frombuffer(more[k - 1], np.uint8), count=len(at), bitorder="little").astype(bool)
        at = at[going]
        ids[at] |= np.frombuffer(levels[k], np.uint8).astype(np.uint32) << np.uint32(8 * k)
    return ids


def _library(tokenizer, parts: list[str]) -> list[bytes]:
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def encode_words(words: list[str], tokenizer) -> list[bytes]:
    """Ids of a space and each word.

    Words go to the tokenizer many at a time, with a tab between them: a tab
    before a space is a token of its own, so the ids can be told apart.
    """
    tab = tokenizer.encode("\t", add_special_tokens=False).ids
    plain, rest = [], []
    for w in words:
        (plain if w and "\t" not in w and w == w.strip() else rest).append(w)
    runs = [plain[k : k + RUN_WORDS] for k in range(0, len(plain), RUN_WORDS)]
    found = dict(zip(rest, _library(tokenizer, [" " + w for w in rest])))
    for run, ids in zip(runs, _library(tokenizer, [" " + "\t ".join(run) for run in runs])):
        ends = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == tab[0])).tolist()
        found.update(zip(run, (ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)]))))
    return [found[w] for w in words]


def encode_texts(texts: list[str | None], tokenizer, cache: dict[str, bytes]) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers, from remembered words.

    No token reaches from a word over the space behind it, so a text is cut
    there; `cache` has the ids of a space and what follows it.
    """
    cut = []
    for text in texts:
        if text and _WIDE_SPACE.search(text):
            head, *rest = _WORD_END.split(text)
            cut.append([head, *(w[1:] for w in rest)])
        else:
            cut.append((text or "").split(" "))
    heads = _library(tokenizer, [c[0] for c in cut])
    needed = set().union(*(c[1:] for c in cut))
    new = needed - cache.keys()
    if len(cache) + len(new) > CACHED_WORDS:
        cache.clear()
        new = needed
    new = list(new)
    cache.update(zip(new, encode_words(new, tokenizer)))
    out = [head + b"".join(map(cache.__getitem__, islice(c, 1, None))) for head, c in zip(heads, cut)]
    for word in new:
        if len(word) > CACHED_CHARS:
            del cache[word]
    return out


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids to a new folder, in ascending order of the integer id.

    Each document's ids are followed by the end id 0. Null and empty texts have
    the end id only; null ids come first; rows with equal ids are ordered by
    text. Other columns are not read. The folder gets a table of segments of
    whole documents, about a million tokens each.
    """
    source = send_file(bounded_batches(docs.sparkSession), tokenizer_path)
    end = np.array([END_ID], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _CACHE.setdefault(source.value[0], {})
        part, first, held, ids, sizes, parts = TaskContext.get().partitionId(), 0, 0, [], [], []

        def segment():
            tokens = np.frombuffer(b"".join(parts), "<u4")
            row = {"part": part, "first": first, "n_tokens": len(tokens), "doc_ids": ids, "doc_tokens": sizes, **pack(tokens)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for i, encoded in zip(batch["id"].to_pylist(), encode_texts(batch["text"].to_pylist(), json_tokenizer(source), cache)):
                ids.append(i)
                sizes.append(len(encoded) // 4 + 1)
                parts += [encoded, end]
                held += sizes[-1]
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    first, held, ids, sizes, parts = first + held, 0, [], [], []
        if ids:
            yield segment()

    binaries = pa.list_(pa.binary())
    schema = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
        + [(name, binaries) for name in ("levels", "more", "ranks")]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    # Rows are large, so the writer has to look at its buffers after few of them.
    checks = {"parquet.page.size.row.check.min": "4", "parquet.block.size.row.check.min": "4"}
    rows.mapInArrow(segments, SEGMENTS).write.options(**checks).parquet(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of a folder; `first` is the number of ids of the whole corpus before each."""
    stored = spark.read.schema(SEGMENTS).parquet(folder)
    # One row per partition that was written, so this is small for any corpus.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(starts), "part").withColumn("first", F.col("first") + F.col("before")).drop("before", "part")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: `id`, `start` (ids of all documents before it), `n_tokens` and
    `token_ids` (little-endian unsigned 32-bit integers), the end id included."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = unpack(row["levels"], row["more"]).astype("<u4").tobytes()
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                texts = [tokens[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - sizes), pa.array(sizes), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "token_ids"])

    stored = read_segments(bounded_batches(spark), folder).select("first", "doc_ids", "doc_tokens", "levels", "more")
    return stored.mapInArrow(documents, "id long, start long, n_tokens long, token_ids binary")


def tokens_at(spark: SparkSession, folder: str, positions: list[int]) -> DataFrame:
    """The ids at some positions of the whole corpus, as `position` and `token_id`; positions beyond its end have no row."""

    @F.arrow_udf("int")
    def look_up(i: pa.Array, levels: pa.Array, more: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array([token_at(*code, k) for k, *code in zip(*(x.to_pylist() for x in (i, levels, more, ranks)))], pa.int32())

    wanted = F.filter(F.lit(positions).cast("array<bigint>"), lambda p: (p >= F.col("first")) & (p < F.col("first") + F.col("n_tokens")))
    found = read_segments(bounded_batches(spark), folder).select("*", F.explode(wanted).alias("position"))
    return found.select("position", look_up(F.col("position") - F.col("first"), "levels", "more", "ranks").alias("token_id"))
