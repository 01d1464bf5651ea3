"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches, staged
from receivo.llm.tokenizer_files import SPLIT_PATTERN, rank_encoding, send_file

# The split pattern with white space as Unicode has it, which `\s` is not in every library.
_PIECE = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# A piece start this close to the end of a chunk may change with the text that follows ("'r" and "'re").
_UNSURE = 3
# Longer texts are cut into pieces here: the library's own splitter fails on very long white space.
_LIBRARY_CHARS = 200_000
# Copies of a long text that one task joins with its ids.
COPIES = 1000


def piece_starts(chunk: str) -> list[int]:
    """Where the pieces start that the split pattern cuts a chunk into."""
    return [m.start() for m in _PIECE.finditer(chunk)]


def encode_text(text: str, encoding) -> np.ndarray:
    """Token ids of one text, special strings taken as ordinary text."""
    if len(text) <= _LIBRARY_CHARS:
        return encoding.encode_to_numpy(text, disallowed_special=())
    starts = [*piece_starts(text), len(text)]
    parts, at = [], 0
    for a, b in zip(starts, starts[1:]):
        if b - a > _LIBRARY_CHARS // 2:  # one piece, which is merged as a whole
            parts += [encode_text(text[at:a], encoding), np.array(encoding._encode_single_piece(text[a:b]), np.uint32)]
            at = b
        elif b - at > _LIBRARY_CHARS // 2:
            parts.append(encode_text(text[at:b], encoding))
            at = b
    return np.concatenate([*parts, encode_text(text[at:], encoding)])


def _encoder(source: Broadcast):
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = rank_encoding(source)
        return pa.array([encode_text(t or "", encoding).astype("<u4").tobytes() for t in texts.to_pylist()], pa.binary())

    return encode


def _round_trip(source: Broadcast):
    """Ids and the bytes they stand for from one call, so that a task needs one Python worker."""

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encoding = rank_encoding(source)
        ids = [encode_text(t or "", encoding) for t in texts.to_pylist()]
        columns = [[i.astype("<u4").tobytes() for i in ids], [encoding.decode_bytes(i.tolist()) for i in ids]]
        return pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in columns], ["ids", "decoded"])

    return there_and_back.asNondeterministic()


def _encode_long(texts: DataFrame, source: Broadcast, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Token ids of long texts by `key`, for those whose chunks could all be stitched."""

    @F.arrow_udf("array<string>")
    def chunks(column: pa.Array) -> pa.Array:
        cut = lambda t: [t[k : k + chunk_chars + overlap_chars] for k in range(0, len(t), chunk_chars)]
        return pa.array([cut(t) for t in column.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def ends(column: pa.Array) -> pa.Array:
        out = []
        for chunk in column.to_pylist():
            starts = [s for s in piece_starts(chunk) if s < len(chunk) - _UNSURE]
            out.append({"head": [s for s in starts if s < overlap_chars], "tail": [s - chunk_chars for s in starts if s >= chunk_chars]})
        return pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        return pa.array([b"".join(x["ids"] for x in parts) for parts in column.to_pylist()], pa.binary())

    rows = texts.select("key", F.posexplode(chunks("text")).alias("k", "chunk")).dropDuplicates(["key", "k"])
    rows = rows.withColumn("ends", ends("chunk"))
    text = Window.partitionBy("key").orderBy("k")
    # Two chunks agree from the first piece start that both have in their overlap.
    cut = F.array_min(F.array_intersect(F.lag("ends.tail").over(text), F.col("ends.head")))
    rows = rows.withColumn("cut", F.when(F.col("k") == 0, 0).otherwise(cut))
    rows = rows.withColumns({"next": F.lead("cut").over(text), "last": F.lead("k").over(text).isNull()})
    whole = F.min((F.col("cut").isNotNull()).cast("int")).over(Window.partitionBy("key")) == 1
    rows = rows.withColumn("whole", whole).where("whole")
    to = F.when(F.col("last"), F.length("chunk")).otherwise(F.lit(chunk_chars) + F.col("next"))
    pieces = rows.select("key", "k", F.substr("chunk", F.col("cut") + 1, to - F.col("cut")).alias("piece"))
    pieces = pieces.repartition("key", "k").select("key", "k", _encoder(source)("piece").alias("ids"))
    parts = pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    return parts.select("key", joined("parts").alias("ids"))


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
    chunk_chars: int = 50_000,
    overlap_chars: int = 1_000,
    bytes_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Texts of at most `chunk_chars` characters are encoded where they are. Longer
    ones are cut into overlapping chunks that are split into pieces in parallel.
    The split depends only on what follows a piece start, so from the first
    start that two neighbouring chunks share in their overlap they agree; there
    they are stitched, the stretches between are encoded in parallel and their
    ids joined in order. A text with an overlap without a common start (one
    piece longer than the overlap) is encoded in one go. All ways give the same
    ids.

    With `bytes_col`, the ids are decoded again and the bytes added under that name.

    Null and empty texts have no ids. Repeated rows are kept. Columns named
    `ids_col` and `bytes_col` are replaced, all others stay as they are.
    """
    source = send_file(bounded_batches(docs.sparkSession), ranks_path)
    # The input's columns travel in a struct, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long)
    if bytes_col:
        short = short.withColumn("both", _round_trip(source)("text")).select("row", "both.ids", "both.decoded")
    else:
        short = short.select("row", _encoder(source)("text").alias("ids"))
    long = staged(rows.where(is_long).withColumn("key", F.sha2("text", 256)), "long_texts")
    done = _encode_long(long.select("key", "text"), source, chunk_chars, overlap_chars)
    # The ids of a text with very many copies are sent once for every `COPIES` of them.
    counts = long.groupBy("key").agg(F.ceil(F.count("*") / COPIES).cast("int").alias("parts"))
    done = counts.join(done, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(1), "parts"))).drop("parts")
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce("parts", F.lit(1))).cast("int") + 1
    long = long.join(counts.where("parts > 1"), "key", "left").withColumn("part", part).join(done, ["key", "part"])
    # Texts that could not be stitched go through the encoder whole, the others as null.
    rest = _encoder(source)(F.when(F.col("ids").isNull(), F.col("text")))
    long = long.select("row", F.coalesce("ids", rest).alias("ids"))
    if bytes_col:
        long = long.withColumn("decoded", decoder(source)("ids"))
    added = {ids_col: "ids"} | ({bytes_col: "decoded"} if bytes_col else {})
    every = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return short.unionByName(long).select(*every, *(F.col(c).alias(name) for name, c in added.items()))


def decoder(source: Broadcast):
    """A column function that turns token ids back into the bytes of the text."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        encoding = rank_encoding(source)
        return pa.array([None if b is None else encoding.decode_bytes(np.frombuffer(b, "<u4").tolist()) for b in column.to_pylist()], pa.binary())

    return decode


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in `ids_col` stand for, one after another; null stays null."""
    source = send_file(bounded_batches(docs.sparkSession), ranks_path)
    return docs.withColumn(bytes_col, decoder(source)(ids_col))
