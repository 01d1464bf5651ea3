"""Token counts of whole texts by looking words up, without shuffling them."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches
from receivo.llm.tokenizer_files import json_tokenizer, send_file

# Words a worker remembers, and the longest of them; together they bound its memory.
CACHED_WORDS = 400_000
CACHED_CHARS = 64
# Python takes these characters for white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CACHE: dict[str, dict[str, int]] = {}


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 50_000) -> list[str]:
    """The most frequent words of all texts, counted where they are read before any are sent on."""
    words = docs.select(F.explode(F.split(text_col, r"\s+")).alias("word"))
    top = words.where(F.length("word").between(1, CACHED_CHARS)).groupBy("word").count().orderBy(F.desc("count"), "word")
    return [r.word for r in top.limit(size).collect()]


def _lengths(tokenizer, words: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def count_texts(texts: list[str | None], tokenizer, frequent: dict[str, int], cache: dict[str, int]) -> list[int]:
    """Tokens of each text: known lengths of its words, and encoded lengths of the rest.

    No token of this kind of tokenizer (white space dropped) reaches over white
    space, so a text has as many tokens as its words.
    """
    totals, missed = [], []
    for text in texts:
        if not text:
            totals.append(0)
            missed.append(())
        elif _SEPARATORS.search(text):
            totals.append(len(tokenizer.encode(text, add_special_tokens=False)))
            missed.append(())
        else:
            words = text.split()
            known = list(map(frequent.get, words))
            totals.append(sum(filter(None, known)))
            missed.append([w for w, n in zip(words, known) if n is None])
    needed = set().union(*missed)
    new = needed - cache.keys()
    if len(cache) + len(new) > CACHED_WORDS:
        cache.clear()
        new = needed
    new = list(new)
    cache.update(zip(new, _lengths(tokenizer, new)))
    totals = [n + sum(map(cache.__getitem__, words)) for n, words in zip(totals, missed)]
    for word in new:
        if len(word) > CACHED_CHARS:
            del cache[word]
    return totals


def token_count(source: Broadcast, frequent: Broadcast):
    """A column function that counts the tokens of a text column."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        cache = _CACHE.setdefault(source.value[0], {})
        return pa.array(np.array(count_texts(texts.to_pylist(), json_tokenizer(source), frequent.value, cache), np.int64))

    return counted


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, as the tokenizer in a JSON file gives them.

    The tokenizer must drop white space. Lengths of frequent words are
    broadcast; a worker encodes any other word once and remembers its length.
    Special tokens are not added; where a text holds the string of one, it
    counts as that token. Null and empty texts have 0 tokens. A column named
    `count_col` is replaced; all other columns stay as they are.
    """
    spark = bounded_batches(docs.sparkSession)
    source = send_file(spark, tokenizer_path)
    words = frequent_words(docs, text_col)
    frequent = spark.sparkContext.broadcast(dict(zip(words, _lengths(json_tokenizer(source), words))) if words else {})
    return docs.withColumn(count_col, token_count(source, frequent)(F.col(text_col)))
