"""Hard negatives against scores of all pairs in plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from receivo.llm import hard_negatives as hn


@pytest.mark.parametrize("dims", [0, 1, 8, 13])
def test_table_lookups_give_inner_products(dims):
    rng = np.random.default_rng(dims)
    rows, anchors = rng.integers(-300, 300, (50, dims)), rng.integers(-300, 300, (7, dims))
    assert (hn.inner_products(rows, hn.subset_sums(anchors)) == rows @ anchors.T).all()
    assert (hn.inner_products(0 * rows - 1, hn.subset_sums(anchors)) == -anchors.sum(axis=1)).all()


def plain(rows, step):
    rows = {i: (label, [math.floor(256 * v) for v in x]) for i, x, label in rows}
    out = []
    for a in (i for i in rows if i % step == 0):
        score = {i: sum(p * q for p, q in zip(rows[a][1], x)) for i, (_, x) in rows.items()}
        ranked = sorted((i for i in rows if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:5]:
            hard = [i for i in ranked if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(hard[:10], 1)]
    return sorted(out)


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hn, "PART_ROWS", 90)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((6, 12)) / 4
    x = np.round(centre[rng.integers(0, 6, 400)] + rng.standard_normal((400, 12)) / 6, 2)
    x[100:220] = x[100]
    good = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x)]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12, [], [0.5]]
    rows = good + good[:5] + [(1000 + 10 * k, v, 1) for k, v in enumerate(odd)] + [(2000, x[0].tolist(), None), (None, x[0].tolist(), 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, block string")
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(good, 10) != []
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
