"""Jobs over a folder of small tables with odd rows, against plain Python, and the steps of the corpus pipeline."""

import hashlib
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from receivo.llm import jobs, stages
from receivo.llm.tokenizer_files import default_path, rank_encoding, send_file
from receivo.session import new_work_dir

rng = np.random.default_rng(8)
WORDS = ["".join(rng.choice(list("aeiounrst"), 5)) for _ in range(900)]


def prose(n):
    return " ".join(rng.choice(WORDS, n)) + "."


PASSAGE = prose(14)
# Made-up texts: copies, an edited copy, junk, a benchmark passage, blanks and no text at all.
TEXTS = [prose(60) for _ in range(40)] + [None, "", " \n\t", "Ünïcode 😀 <|endoftext|> x1", f"{prose(20)} {PASSAGE} {prose(9)}"]
TEXTS += [TEXTS[0]] * 3 + [TEXTS[1].replace(".", " end."), "#### $$$$ %%%% @@@@ ^^^^\n" * 4]


@pytest.fixture(scope="module")
def folder(spark):
    out = new_work_dir(spark, "tables")
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, "web", len(t or "")) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in [*range(30), 49, 41, 42]] + [(3, None, 0), (999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", PASSAGE), ("c", None), ("d", "?")], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def remainder(i, n):
    return zlib.crc32(str(i).encode()) % n


def test_held_out_documents(spark, folder):
    for job, n in ((jobs.document_quality, 4), (jobs.document_languages, 4), (jobs.document_likelihood, 7)):
        rows = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, n) == 2 for i in range(len(TEXTS))}


def test_quality_columns(spark, folder):
    for r in jobs.document_quality(spark, folder).collect():
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_token_columns(spark, folder):
    library = Tokenizer.from_file(default_path("byte_bpe_50k.json"))
    start, got = 0, {r.doc_id: r for r in jobs.stored_token_ids(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    library = Tokenizer.from_file(default_path("word_bpe_49k.json"))
    for r in jobs.document_token_counts(spark, folder, limit=50).collect():
        n = len(library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[r.doc_id] or "").encode()), n, n > 50)
    encoding = rank_encoding(send_file(spark, default_path("byte_bpe_multi_50k.tiktoken")))
    for r in jobs.encoded_documents(spark, folder).collect():
        raw = (TEXTS[r.doc_id] or "").encode()
        ids = encoding.encode_ordinary(raw.decode())
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest, hashlib.sha256(raw).hexdigest())


def test_contamination_columns(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert [i for i, r in got.items() if r.contaminated] == [44]
    assert (got[44].n_hit, got[44].n_items, got[44].items_sha256) == (14, 2, hashlib.sha256(b"a,b").hexdigest())
    assert (got[40].n_words, got[40].n_hit, got[40].items_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())


def test_near_duplicate_columns(spark, folder):
    got = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert {got[i].component_id for i in (0, 45, 46, 47)} == {0}
    assert all(got[i].fingerprint == "0" * 16 and got[i].component_id == 40 for i in (40, 41, 42))


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_steps_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(range(40)) <= set(ids(stages.good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))))
    assert 49 not in ids(stages.good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    assert set(range(40)) <= set(ids(stages.without_boilerplate(docs)))
    assert ids(stages.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))) == [i for i in range(len(TEXTS)) if i != 44]


def test_a_footer_goes_beside_any_number_of_other_documents(spark):
    pages = [f"{prose(30)}\nWrite to the editors of this page" for _ in range(3)]
    rows = [(i, t, len(t)) for i, t in enumerate(pages + [prose(12) for _ in range(1500)])]
    got = {r.doc_id: (r.text, r.n_chars) for r in stages.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, n_chars int")).collect()}
    assert all(got[i] == (t.split("\n")[0], len(t.split("\n")[0])) for i, t in enumerate(pages))


def test_one_row_of_each_group_stays(spark):
    a, b = prose(80), prose(80)
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "y"), (3, b, "z"), (3, prose(80), "other text"), (None, b, "w"), (None, None, "v"), (None, None, "v"), (9, "", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    assert sorted((r.doc_id or 0, r.key) for r in stages.one_of_each_group(docs).collect()) == [(1, "x"), (3, "other text"), (3, "z"), (9, "u")]
    assert stages.one_of_each_group(docs.limit(0)).count() == 0


def test_whole_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens", "intact"]
    assert set(range(40)) <= set(ids(out)) and not {44, 45, 46, 47, 49} & set(ids(out))
    assert out.where(~F.col("intact")).isEmpty()
    empty = new_work_dir(spark, "no_rows")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
