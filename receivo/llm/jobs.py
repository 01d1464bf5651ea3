"""Runnable jobs over the text tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.llm import (
    byte_bpe,
    language_id,
    license_scan,
    line_quality,
    line_templates,
    neural_lm,
    phrase_index,
    simhash,
    token_counts,
    token_store,
    vector_dedup,
)
from receivo.llm.tokenizer_files import default_path
from receivo.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id", one_in: int = 4) -> Column:
    """The share of the documents that no model learns from, so that it can be judged on them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % one_in == 2


def quality_model(documents: DataFrame, labels: DataFrame) -> line_quality.LineModel:
    """The line model learnt from the labelled documents that are not held out."""
    marks = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    # As many labels as the model takes, picked by hash, so that few texts are read for it.
    marks = marks.orderBy(F.xxhash64("doc_id"), "quality").limit(line_quality.TRAINING_TEXTS)
    return line_quality.train(documents.select("doc_id", "text").join(F.broadcast(marks), "doc_id"))


def document_quality(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Every document with its quality from 0 to 1, and whether it reaches `least`."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), line_quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the language that compresses it best, and how sure that is."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language_id.language_samples(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.language("text", samples).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), F.col("found.margin").alias("score"), F.col("found.lang").alias("lang_sure")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.license_notices(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to a new folder and returns, read from there, each
    document's place in the corpus and a checksum of its ids."""
    store = new_work_dir(spark, "token_ids")
    docs = _table(spark, folder, "documents")
    token_store.write_tokens(docs, store, tokenizer_path or default_path("byte_bpe_50k.json"))
    found = token_store.read_tokens(spark, store)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words inside 10-word passages of benchmark items, and those items."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    ranks_path = ranks_path or default_path("byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks_path, bytes_col="decoded")
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document with its size in bytes and tokens, and whether it is over a context of `limit` tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path or default_path("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log-probability by word counts and by a network, both learnt from six sevenths."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = neural_lm.text_scores(docs, ~held_out(one_in=7))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out(one_in=7).alias("held_out"), *columns)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates, their group, and whether it is the one to keep."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
