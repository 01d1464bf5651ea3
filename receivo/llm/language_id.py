"""Language of a text: the one whose samples help most to compress it."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches

UNKNOWN = "und"
LEVEL = 7
# Long texts are compressed in blocks, so that the dictionary and not the text's own start is what helps.
BLOCK_BYTES = 2048
_BUILT: dict[int, dict] = {}


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = 999, chars: int = 256) -> dict[str, bytes]:
    """Per language stretches of `chars` characters from at most `texts` texts, to be used as a dictionary.

    The texts, and the place of the stretch in each, are picked by hash, so a table
    always gives the same ones; copies count once. Rows without a language or text
    are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    place = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - chars, F.lit(0)) + 1).cast("int") + 1
    rows = rows.select(F.col(lang_col).alias("lang"), F.substring(text_col, place, F.lit(chars)).alias("part")).withColumn("h", F.xxhash64("part"))
    # Hashes are spread evenly, so this share of their range holds about twice the texts
    # wanted: a common language is cut to size where it is read, not sorted in one task.
    # The result goes to the driver by language, so the languages are few enough to broadcast.
    share = rows.groupBy("lang").agg((2 * texts / F.approx_count_distinct("h")).alias("share"))
    rows = rows.join(F.broadcast(share), "lang").where(F.col("h") / 2.0**64 + 0.5 <= F.col("share")).distinct()
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("h", "part"))
    found: dict[str, list[str]] = {}
    for row in rows.withColumn("n", pick).where(F.col("n") <= texts).orderBy("lang", "n").collect():
        found.setdefault(row.lang, []).append(row.part)
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


def compressors(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """One compressor per language with its samples as raw dictionary content."""

    def built(sample: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)

    return {lang: built(sample) for lang, sample in samples.items()}


def classify(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language with the smallest compressed size, and by what share it beats the next."""
    if not text or not by_language or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    raw = text.lower().encode()
    blocks = [raw[k : k + BLOCK_BYTES] for k in range(0, len(raw), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in by_language.items())
    margin = 1.0 if len(sizes) == 1 else (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], margin


def language(text: Column | str, samples: dict[str, bytes], least_margin: float = 0.01) -> Column:
    """Language of whole texts as a struct: `nearest`, `margin` and `lang`.

    `nearest` is the language that compresses the text best (the first by name
    among equals) and `margin` its lead over the next, from 0 to 1. `lang` is
    the same but `und` if the margin is under `least_margin`. Null texts and
    texts without a letter are `und` in both, with margin 0.
    """

    @F.arrow_udf("struct<nearest: string, margin: double, lang: string>")
    def find(texts: pa.Array) -> pa.Array:
        key = hash(tuple(samples.items()))
        if key not in _BUILT:
            _BUILT[key] = compressors(samples)
        found = [classify(t, _BUILT[key]) for t in texts.to_pylist()]
        columns = [[n for n, _ in found], [float(m) for _, m in found], [n if m >= least_margin else UNKNOWN for n, m in found]]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.string()))], ["nearest", "margin", "lang"])

    return find(text)
