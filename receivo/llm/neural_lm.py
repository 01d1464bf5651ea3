"""Language-model scores of whole texts: a log-bilinear network over the corpus's word counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches, staged

# Stands for the end of a text; no word is empty.
END = b""
# Words the network knows one by one; the others it knows by kinds, which go by their last two bytes.
LISTED, KINDS = 768, 96
# Words whose counts are sent to the workers; the counts of rarer ones are joined.
SENT = 50_000
WIDTH = 24
# The texts are dealt into as many groups as there are rates; the network learns from one after the other.
RATES = (0.02, 0.01, 0.005)
# Tokens that a task learns from, about.
TASK_TOKENS = 1_000_000
_NOISE, _STEP = 96, 512
# Different words a worker counts before it passes the counts on, and contexts scored at once.
_COUNTED, _CONTEXTS = 500_000, 4096
# The kind of words by their last two bytes. A space, which no word has, stands for a missing byte.
_KIND = np.array([[crc32(bytes([a, b]).split(b" ")[-1]) % KINDS for b in range(256)] for a in range(256)])


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, and its end. In UTF-8 no other letter or white space is affected."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each `word` (binary) stands in the texts, their ends included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for text in batch.column(0).to_pylist():
                    found.update(tokens(text))
            if found and (batch is None or len(found) > _COUNTED):
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()

    return docs.select(text_col).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts, and the totals of the kinds of all words not listed."""

    number: dict[bytes, int]
    count: np.ndarray
    listed: int
    kind_total: np.ndarray
    kind_words: np.ndarray
    listed_total: np.ndarray

    @property
    def size(self) -> int:
        """Listed words and kinds."""
        return self.listed + KINDS

    def shares(self) -> np.ndarray:
        """Share of each listed word and kind in the corpus; none is zero."""
        n = np.concatenate([self.listed_total, self.kind_total]) + 1.0
        return n / n.sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The `SENT` most frequent words of a table of word counts, and totals of all the others."""
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).collect()
    words, n = [bytes(r.word) for r in top], np.array([r.n for r in top], np.int64)
    listed = min(LISTED, len(words))
    kind = F.crc32(F.substring("word", -2, 2)) % KINDS
    total, distinct = np.zeros(KINDS), np.zeros(KINDS)
    for row in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[row.kind], distinct[row.kind] = row.n, row.words
    own = np.array([crc32(w[-2:]) % KINDS for w in words[:listed]], np.int64)
    np.subtract.at(total, own, n[:listed])
    np.subtract.at(distinct, own, 1)
    return Vocabulary({w: k for k, w in enumerate(words)}, n, listed, total, distinct, n[:listed])


@dataclass(frozen=True)
class Coded:
    """Tokens of several texts: text, number in the vocabulary (-1: not sent), class, and the classes before it."""

    text: np.ndarray
    number: np.ndarray
    own: np.ndarray
    before: np.ndarray
    last: np.ndarray
    words: list[bytes]


def kinds(words: list[bytes]) -> np.ndarray:
    """The kind of each word, looked up by its last two bytes for all words at once."""
    text = np.frombuffer(b" ".join([b" ", *words]), np.uint8)
    ends = 1 + np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    return _KIND[text[ends - 2], text[ends - 1]]


def coded(texts: list[str | None], known: Vocabulary) -> Coded:
    parts = [tokens(t) for t in texts]
    words = list(chain.from_iterable(parts))
    length = np.array([len(p) for p in parts], np.int64)
    number = np.fromiter(map(known.number.get, words, [-1] * len(words)), np.int64, len(words))
    own = np.where((number < 0) | (number >= known.listed), known.listed + kinds(words), number)
    place = np.arange(len(words)) - np.repeat(np.cumsum(length) - length, length)
    start = np.int64(known.size)
    last = np.where(place > 0, np.roll(own, 1), start)
    before = np.where(place > 1, np.roll(own, 2), start)
    return Coded(np.repeat(np.arange(len(texts)), length), number, own, before, last, words)


@dataclass(frozen=True)
class Network:
    """Vectors of the classes two places and one place before a token, output vectors and biases.

    The score of a class is the product of its output vector with the sum of the
    two context vectors, plus its bias.
    """

    before: np.ndarray
    last: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.before, self.last, self.output, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def like(self, flat: np.ndarray) -> Network:
        """A network of the same shape with other weights."""
        ends = np.cumsum([w.size for w in self.weights()])[:-1]
        return Network(*(f.reshape(w.shape).astype(np.float32) for f, w in zip(np.split(flat, ends), self.weights())))

    def log_probabilities(self, c: Coded) -> np.ndarray:
        """Natural logarithm of the probability of each token's class. Every different context is normalised once."""
        n = len(self.last)
        contexts, which = np.unique(c.before * n + c.last, return_inverse=True)
        h = self.before[contexts // n] + self.last[contexts % n]
        total = np.empty(len(h), np.float32)
        for k in range(0, len(h), _CONTEXTS):
            scores = h[k : k + _CONTEXTS] @ self.output.T + self.bias
            top = scores.max(axis=1)
            total[k : k + _CONTEXTS] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return np.einsum("td,td->t", h[which], self.output[c.own]) + self.bias[c.own] - total[which]


def untrained(shares: np.ndarray, seed: int = 1) -> Network:
    """A network that gives every class its share in any context."""
    n = len(shares)
    context = np.random.default_rng(seed).standard_normal((2, n + 1, WIDTH)).astype(np.float32) / 10
    return Network(context[0], context[1], np.zeros((n, WIDTH), np.float32), np.log(shares).astype(np.float32))


def _summed(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each index."""
    at = at.astype(np.int16)  # classes are few, and short integers are sorted much faster
    order = np.argsort(at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[at[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


class Trainer:
    """Noise-contrastive estimation: tells true tokens from noise drawn by the classes' shares."""

    def __init__(self, network: Network, shares: np.ndarray, rate: float, seed: int):
        self.network = network.like(network.flat())
        self.rate, self.steps, self.tokens = rate, 0, 0
        self.random = np.random.default_rng(seed)
        self.reach, self.expected = np.cumsum(shares), np.log(shares * _NOISE).astype(np.float32)
        self.mean = [np.zeros_like(w) for w in network.weights()]
        self.spread = [np.zeros_like(w) for w in network.weights()]

    def learn(self, c: Coded) -> None:
        places = self.random.permutation(len(c.own))
        for k in range(0, len(places), _STEP):
            at = places[k : k + _STEP]
            self._step(c.before[at], c.last[at], c.own[at])
        self.tokens += len(places)

    def _step(self, before: np.ndarray, last: np.ndarray, own: np.ndarray) -> None:
        net, n = self.network, len(self.network.bias)
        noise = np.minimum(np.searchsorted(self.reach, self.random.random(_NOISE)), n - 1)
        h, drawn = net.before[before] + net.last[last], net.output[noise]
        odds = lambda scores, classes: np.clip(scores + net.bias[classes] - self.expected[classes], -30, 30)
        true = 1 / (1 + np.exp(odds(np.einsum("td,td->t", h, net.output[own]), own)))
        false = -1 / (1 + np.exp(-odds(h @ drawn.T, noise)))
        pull = true[:, None] * net.output[own] + false @ drawn
        classes = np.concatenate([own, noise])
        push = np.vstack([true[:, None] * h, false.T @ h])
        bias = np.bincount(classes, np.concatenate([true, false.sum(axis=0)]), n).astype(np.float32)
        gradients = [_summed(before, pull, n + 1), _summed(last, pull, n + 1), _summed(classes, push, n), bias]
        self.steps += 1
        for w, g, mean, spread in zip(net.weights(), gradients, self.mean, self.spread):
            # in place, since these steps take much of the time
            g /= len(own)
            step = g - mean
            step *= 0.1
            mean += step
            g *= g
            g -= spread
            g *= 0.001
            spread += g
            np.divide(mean, 1 - 0.9**self.steps, out=step)
            step *= self.rate
            np.sqrt(np.divide(spread, 1 - 0.999**self.steps, out=g), out=g)
            g += 1e-7
            step /= g
            w += step


def train(docs: DataFrame, known: Vocabulary, text_col: str = "text") -> Network:
    """Fit the network to all texts.

    The texts are dealt into groups by hash. Every task improves the network of
    the group before on its texts, and the tasks' weights are averaged by the
    tokens they learnt from, so the driver holds one network at any corpus size.
    It learns from every token once.
    """
    shares = known.shares()
    network = untrained(shares)
    sent = docs.sparkSession.sparkContext.broadcast(known)
    group = F.pmod(F.xxhash64(text_col), F.lit(len(RATES)))
    in_group = 1 + (known.listed_total.sum() + known.kind_total.sum()) / len(RATES)
    for turn, rate in enumerate(RATES):

        def improved(batches: Iterator[pa.RecordBatch], start: Network = network, rate: float = rate) -> Iterator[pa.RecordBatch]:
            trainer = None
            for batch in batches:
                texts = batch.column(0).to_pylist()
                if texts:
                    trainer = trainer or Trainer(start, shares, rate, len(texts))
                    trainer.learn(coded(texts, sent.value))
            if trainer:
                w = trainer.network.flat().astype(float) * trainer.tokens
                yield pa.RecordBatch.from_arrays([np.arange(len(w)), w, np.full(len(w), trainer.tokens)], ["at", "w", "tokens"])

        texts = docs.where(group == turn).select(text_col).coalesce(int(in_group // TASK_TOKENS) + 1)
        learnt = texts.mapInArrow(improved, "at long, w double, tokens long")
        mean = learnt.groupBy("at").agg((F.sum("w") / F.sum("tokens")).alias("w")).toPandas().sort_values("at")
        if len(mean):
            network = network.like(mean["w"].to_numpy())
    return network


def text_scores(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by their words, learning from the rows where `learn_from` is true.

    Tokens are the words, A-Z in lower case, and the end of the text; null and
    empty texts have the end alone. Returns one row per row of `docs`: the id
    under its name, `n_tokens`, `n_known` (tokens that stand in the texts learnt
    from), `train_tokens`, and two logarithms to base 10: `base_score`, from word
    counts plus one, and `score`, from the network. The network gives a
    probability to each of the most frequent words and to each kind of the rest;
    within a kind, words share it by their counts plus one, and one part stands
    for all words never met.

    Counts cover every word. Those of frequent words are sent to the workers, the
    others joined, where no word can be frequent enough to weigh on one task.
    """
    spark = bounded_batches(docs.sparkSession)
    learnt = docs.where(learn_from)
    counts = staged(word_counts(learnt, text_col), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    known = vocabulary(counts)
    sent = spark.sparkContext.broadcast((known, train(learnt, known, text_col)))

    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counted", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_tokens: long, n_known: long, counted: double, model: double, rare: array<long>, times: array<long>>")
    def scored(texts: pa.Array) -> pa.Array:
        known, network = sent.value
        c, n = coded(texts.to_pylist(), known), len(texts)
        per_text = lambda values: np.bincount(c.text, values, n)
        found, kinds = c.number >= 0, c.own - known.listed
        counted = np.where(found, np.log10(np.append(known.count, 0)[c.number] + 1.0), 0)
        among = -np.log10(known.kind_total + known.kind_words + 1)
        model = network.log_probabilities(c) / np.log(10) + np.where(kinds >= 0, counted + among[np.maximum(kinds, 0)], 0)
        rest = np.flatnonzero(~found)
        word = np.array([xxhash.xxh64_intdigest(c.words[k], 42) for k in rest], np.uint64).view(np.int64)
        order = np.lexsort((word, c.text[rest]))
        text, word = c.text[rest][order], word[order]
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (word[1:] != word[:-1])])[: len(word)])
        times = np.diff(np.append(first, len(word)))
        ends = np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)
        columns = [per_text(None), per_text(found), per_text(counted), per_text(model)]
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int64())) for v in (word[first], times)]
        arrays = [pa.array(v.astype(np.int64) if k < 2 else v) for k, v in enumerate(columns)] + lists
        return pa.StructArray.from_arrays(arrays, fields=list(kind))

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), scored.asNondeterministic()(text_col).alias("s"))
    rows = staged(rows.select("id", "row", "s.*"), "text_scores")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    rare = rare.join(counts.select(F.xxhash64("word").alias("word"), "n"), "word").groupBy("row")
    rare = rare.agg(F.sum("times").alias("also_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("also_counted"))
    rows = rows.drop("rare", "times").join(rare, "row", "left")
    more = F.coalesce("also_counted", F.lit(0.0))
    return rows.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * float(np.log10(total.n + total.words + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
