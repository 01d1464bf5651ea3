"""Language-model scores against plain counts, and the network's probabilities."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from receivo.llm import neural_lm as lm


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(lm, "SENT", 40)
    monkeypatch.setattr(lm, "LISTED", 15)
    monkeypatch.setattr(lm, "_COUNTED", 50)


def sentences(n, seed=1):
    """Made-up sentences in which each word decides the next one's group."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        state, text = 0, []
        for _ in range(rng.randint(1, 60)):
            state = (state + 1) % 3 if rng.random() < 0.9 else rng.randrange(3)
            text.append("abc"[state] + str(min(int(rng.expovariate(0.1)), 70)) + "xyz"[state])
        out.append(" ".join(text))
    return out


def test_counts_and_probabilities(spark, small):
    texts = sentences(1500) + [None, "", " \n", "A0X\x85É é a0x\x1cb", "one  two\tthree\n" * 50, "new" * 3000] + ["a0x b0y"] * 90
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = {r.doc_id: r for r in lm.text_scores(docs, F.col("doc_id") % 5 != 2).collect()}
    count = Counter(w for i, t in enumerate(texts) if i % 5 != 2 for w in words(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        own = words(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    unseen = [i for i in range(1500) if i % 5 == 2]
    assert sum(got[i].score for i in unseen) > 0.95 * sum(got[i].base_score for i in unseen)


def test_probabilities_of_all_words_add_up_to_one(spark, small):
    texts = sentences(60)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    every = sorted({w for t in texts for w in words(t) if w})
    learn = F.col("doc_id") >= 0
    asked = docs.unionByName(spark.createDataFrame([(-1 - k, w) for k, w in enumerate(every)], "doc_id long, text string"))
    known = lm.vocabulary(lm.word_counts(docs))
    network = lm.train(docs, known)
    c = lm.coded(["a0x b1y"], known)
    of = lambda k: lm.Coded(*(np.full(known.size, v) for v in (0, 0)), np.arange(known.size), *(np.full(known.size, v[k]) for v in (c.before, c.last)), [])
    for k in range(3):
        assert np.isclose(np.exp(network.log_probabilities(of(k))).sum(), 1, atol=1e-4)
    # Within a kind the known words and the part for new ones make up the whole.
    number = [w.encode() for w in every]
    count = Counter(w.encode() for t in texts for w in words(t))
    listed = set(list(known.number)[: known.listed])
    for kind in {lm.crc32(w[-2:]) % lm.KINDS for w in number}:
        mine = [count[w] + 1 for w in count if w not in listed and lm.crc32(w[-2:]) % lm.KINDS == kind]
        assert sum(mine) == known.kind_total[kind] + known.kind_words[kind]
    assert lm.text_scores(asked, learn).count() == len(texts) + len(every)


def test_every_token_is_learnt_from_once(spark, small):
    texts = sentences(40)
    known = lm.vocabulary(lm.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")))
    trainer = lm.Trainer(lm.untrained(known.shares()), known.shares(), 0.02, 1)
    for part in (texts[:3], texts[3:]):
        trainer.learn(lm.coded(part, known))
    assert trainer.tokens == sum(len(words(t)) for t in texts)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.text_scores(docs, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0)
    assert got[2].n_tokens == 1 and got[2].score < 0
    assert lm.text_scores(docs.limit(0), F.lit(True)).count() == 0


def test_kinds_go_by_the_last_two_bytes():
    some = [b"", b"a", b"ab", b"xab", "é".encode(), b"\xff", b"", b"b"]
    assert lm.kinds(some).tolist() == [crc32(w[-2:]) % lm.KINDS for w in some]
    assert lm.kinds([]).tolist() == []
