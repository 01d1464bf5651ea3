"""Text quality from its lines: a linear-chain conditional random field over good and bad lines."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches

# Kinds of bytes that a line's shares are taken of.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~!", b" \t", bytes(range(128, 256))]
_KIND_OF = sum(k * np.isin(np.arange(256), list(kind)) for k, kind in enumerate(_KINDS, 1))
# Labelled texts that a model is fitted to, at most.
TRAINING_TEXTS = 3000
# Lines of each of them that it learns from, at most: a stretch at a place picked by hash.
TRAINING_LINES = 256
LINE_FEATURES = len(_KINDS) + 4


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the non-empty lines of all texts, each line's bytes, and the number of lines per text.

    A text without any has one empty line. The features of a line are followed
    by those of the line before and the line after it.
    """
    lines, count = [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        own = [line for line in (text or "").split("\n") if line and not line.isspace()] or [""]
        count[k] = len(own)
        lines += own
    own = np.zeros((len(lines), LINE_FEATURES))
    raw = [line.encode() for line in lines]
    size = np.array([len(r) + 1 for r in raw])
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    kinds = np.repeat(np.arange(len(lines)) * (len(_KINDS) + 1), size) + _KIND_OF[data]
    kinds = np.bincount(kinds, minlength=len(lines) * (len(_KINDS) + 1)).reshape(len(lines), -1)
    own[:, : len(_KINDS)] = kinds[:, 1:] / size[:, None]
    for k, line in enumerate(lines):
        words = line.split()
        if words:
            own[k, -4:-1] = len(set(words)) / len(words), sum(map(eq, words, words[1:])) / len(words), len(line) / len(words) / 10
    own[:, -1] = np.log(size) / 5
    around = np.zeros((len(lines), 3 * LINE_FEATURES))
    last = np.cumsum(count) - 1
    around[:, :LINE_FEATURES] = own
    around[1:, LINE_FEATURES : 2 * LINE_FEATURES] = own[:-1]
    around[last - count + 1, LINE_FEATURES : 2 * LINE_FEATURES] = 0
    around[:-1, 2 * LINE_FEATURES :] = own[1:]
    around[last, 2 * LINE_FEATURES :] = 0
    return around, size, count


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features, the bias, and the scores of a change to good and to bad."""

    weights: np.ndarray
    bias: float
    to_good: float
    to_bad: float


def _chains(evidence: np.ndarray, count: np.ndarray, to_good: float, to_bad: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that a line is good, from the lines up to it and from the lines after it, for all texts at once."""
    order = np.argsort(-count, kind="stable")
    begin, longest = (np.cumsum(count) - count)[order], count[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] + 1), "left")
    forward, backward = evidence.copy(), np.zeros(len(evidence))
    for t in range(1, longest[0]):
        at = begin[: active[t]] + t
        a = forward[at - 1]
        forward[at] += np.logaddexp(a, to_good) - np.logaddexp(a + to_bad, 0)
    for t in range(longest[0] - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        b = evidence[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(b, to_bad) - np.logaddexp(b + to_good, 0)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def fit(features: np.ndarray, count: np.ndarray, good: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the lines' labels; a text's lines carry its label."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / spread
    x = np.hstack([x, np.ones((len(x), 1))])
    label = np.repeat(good.astype(float), count)
    # Every text counts alike, however many lines it has.
    share = np.repeat(1 / count, count) / len(count)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(count) - 1] = False
    left = np.flatnonzero(inner)
    w = np.zeros(x.shape[1] + 2)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        evidence = x @ w[:-2]
        forward, backward = _chains(evidence, count, w[-2], w[-1])
        gradient = np.concatenate([x.T @ (share * (label - _sigmoid(forward + backward))), [0, 0]])
        a, b = forward[left], (evidence + backward)[left + 1]
        total = np.logaddexp(np.logaddexp(0, a + b), np.logaddexp(b + w[-2], a + w[-1]))
        # No labelled text changes between good and bad, so the expected changes are all there is.
        gradient[-2] = -(share[left] * np.exp(b + w[-2] - total)).sum()
        gradient[-1] = -(share[left] * np.exp(a + w[-1] - total)).sum()
        gradient -= penalty * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w + 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    weights = w[:-3] / spread
    return LineModel(weights, float(w[-3] - mean @ weights), float(w[-2]), float(w[-1]))


def text_scores(texts: list[str | None], model: LineModel) -> np.ndarray:
    """Mean probability that a text's lines are good, weighted by their length."""
    if not texts:
        return np.zeros(0)
    features, size, count = line_features(texts)
    forward, backward = _chains(features @ model.weights + model.bias, count, model.to_good, model.to_bad)
    begin = np.cumsum(count) - count
    return np.clip(np.add.reduceat(_sigmoid(forward + backward) * size, begin) / np.add.reduceat(size, begin), 0, 1)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", texts: int = TRAINING_TEXTS) -> LineModel:
    """Fit the model to at most `texts` labelled texts, the same ones whenever the table is the same.

    Labels are 1 (good) and 0 (bad); rows with a null label are left out. Only
    features of at most `TRAINING_LINES` lines of each reach the driver. Without both labels the model gives
    every text the share of good ones.
    """
    bounded_batches(labelled.sparkSession)

    @F.arrow_udf("struct<features: binary, n: long>")
    def of(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            features, _, count = line_features([text])
            begin = crc32((text or "").encode()) % (max(0, int(count[0]) - TRAINING_LINES) + 1)
            features = features[begin : begin + TRAINING_LINES]
            out.append({"features": features.astype("<f4").tobytes(), "n": len(features)})
        return pa.array(out, pa.struct([("features", pa.binary()), ("n", pa.int64())]))

    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.orderBy(F.xxhash64("text"), "label").limit(texts).select("label", of("text").alias("x")).select("label", "x.*").collect()
    good = np.array([r.label == 1 for r in rows], bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return LineModel(np.zeros(3 * LINE_FEATURES), float(np.log(share / (1 - share))), 0.0, 0.0)
    features = np.frombuffer(b"".join(r.features for r in rows), "<f4").reshape(-1, 3 * LINE_FEATURES).astype(float)
    return fit(features, np.array([r.n for r in rows]), good)


def quality(text: Column | str, model: LineModel) -> Column:
    """Quality of whole texts from 0 to 1. Null, empty and blank texts count as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(texts.to_pylist(), model))

    return score(text)
