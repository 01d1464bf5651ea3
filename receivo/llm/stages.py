"""Steps of a corpus pipeline: each takes documents and returns the ones it keeps, with their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key
from receivo.llm import byte_bpe, jobs, line_quality, line_templates, phrase_index, simhash
from receivo.llm.common import staged


def good_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents whose lines are mostly good, by a model learnt from the labelled ones."""
    return docs.where(line_quality.quality("text", jobs.quality_model(docs, labels)) >= least)


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines; those of nothing else go. A column `n_chars` follows the text."""
    found = line_templates.drop_recurring_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"), count_col="dropped")
    found = found.where((F.col("dropped") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so repeated rows are reduced to one,
    rows without a doc_id too, and different texts under one doc_id stay.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text", F.struct("*").alias("row"))
    rows = staged(rows, "keyed_documents")
    groups = staged(simhash.near_duplicates(rows, "key").select(F.col("id").alias("key"), "component"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "key")).alias("first")
    members = rows.select("key", "doc_id").join(groups, "key").select("key", "doc_id", "component")
    kept = members.groupBy("component").agg(first, F.count("*").alias("n")).where("n > 1").select("component", "n", F.col("first.key").alias("kept"))
    # The rows that go are fewer than those that stay, so the texts are joined with them.
    extra = join_per_key(members, staged(kept, "kept_documents"), "component", "n").where("key != kept").select("key")
    return rows.select("key", "row").join(staged(extra, "extra_documents"), "key", "left_anti").select("row.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    return phrase_index.without_benchmark_passages(docs, benchmark).select(docs.columns)


def tokenised(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The documents with their token ids and number of tokens, and whether the ids decode to the text."""
    both = byte_bpe.encode(docs, ranks_path, bytes_col="decoded")
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select(*docs.columns, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), intact.alias("intact"))
