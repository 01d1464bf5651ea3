"""Token ids, counts and stored codes against the tokenizer libraries."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from receivo.llm import byte_bpe, token_counts, token_store
from receivo.llm.tokenizer_files import default_path, rank_encoding, send_file
from receivo.session import new_work_dir

# Made up to hold odd spacing, contractions, special strings and characters of several scripts.
TEXTS = [
    None, "", " ", "  a  b ", "a \n  b<|endoftext|> c <|endoftext|>  d", "x\x1c y\x1c\x1c z", "it's 've \t b 12ab_3 &&&",
    "é à b　　 c", "日本 語 😀 ", "a\tb \tc\t d", "word, " * 700, "l" * 4000 + " 're", "'re 'r" * 300, " " * 3000 + "x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "x", 1) for i, t in enumerate(TEXTS + TEXTS[-4:])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, key string, ids int").repartition(3)


@pytest.mark.parametrize("copies", [1000, 1])
def test_chunked_encoding_and_decoding(spark, docs, monkeypatch, copies):
    monkeypatch.setattr(byte_bpe, "COPIES", copies)
    path = default_path("byte_bpe_multi_50k.tiktoken")
    encoding = rank_encoding(send_file(spark, path))
    for chunk, overlap in ((100, 30), (700, 90), (50_000, 1_000)):
        encoded = byte_bpe.encode(docs, path, chunk_chars=chunk, overlap_chars=overlap, bytes_col="again")
        rows = byte_bpe.decode(encoded, path).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.again == r.decoded
            assert np.frombuffer(r.token_ids, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
            assert bytes(r.decoded) == (r.text or "").encode() and (r.n_tokens, r.key, r.ids) == ("clash", "x", 1)


def test_very_long_white_space_and_words(spark):
    encoding = rank_encoding(send_file(spark, default_path("byte_bpe_multi_50k.tiktoken")))
    text = " " * 1_200_000 + "abc" + "x" * 250_000
    assert encoding.decode_bytes(byte_bpe.encode_text(text, encoding).tolist()) == text.encode()


def test_counts_equal_the_library(docs):
    path = default_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False))
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_stored_ids_come_back_in_order(spark, docs, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 500)
    path = default_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = new_work_dir(spark, "ids")
    token_store.write_tokens(docs, folder, path)
    start, corpus = 0, []
    rows = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(docs.count()))
    for r, text in zip(rows, TEXTS + TEXTS[-4:]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
        corpus += ids
    places = [0, 1, 77, start - 1, start]
    got = {r.position: r.token_id for r in token_store.tokens_at(spark, folder, places).collect()}
    assert got == {p: corpus[p] for p in places[:-1]}


def test_codes_give_any_id_alone():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 50_000, 70_000, 2**24 + 3], 3000)
    code = token_store.pack(ids)
    assert token_store.unpack(code["levels"], code["more"]).tolist() == ids.tolist()
    assert [token_store.token_at(**code, i=i) for i in range(len(ids))] == ids.tolist()
