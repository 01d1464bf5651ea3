"""Exact quantiles agree with NumPy's linear interpolation."""

import numpy as np
import pytest

from receivo.functions.quantiles import exact_percentile, exact_percentiles


@pytest.fixture(params=[1, 3, 60])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_grouped_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(7)
    rows = []
    # a hot group a third of the rows, many tied values, and small groups
    hot = np.concatenate([np.zeros(3000), rng.normal(10, 3, 3000)])
    rows += [("hot", float(v)) for v in hot]
    rows += [("wide", float(v)) for v in rng.exponential(5, 2500)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 3.0)]
    rows += [("wide", None), ("none", None), (None, 5.0), (None, 7.0), (None, -0.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: (r.n, r.quantiles) for r in exact_percentiles(df, "v", probs, ["g"]).collect()}
    for g in ("hot", "wide", "one", "two", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        n, qs = got[g]
        assert "none" not in got
        assert n == len(vals)
        assert qs == pytest.approx(list(np.percentile(vals, [p * 100 for p in probs])), rel=1e-12, abs=1e-12)


def test_global_quantile_and_empty_input(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1001)], "v double")
    r = exact_percentile(df, "v", 0.99).first()
    assert (r.n, r.q) == (1001, 990.0)
    empty = spark.createDataFrame([], "v double")
    r = exact_percentile(empty, "v", 0.5).first()
    assert r.n == 0 and r.q is None


def test_a_million_values_go_the_same_way(spark):
    df = spark.range(1_000_000).selectExpr("cast(id * 7919 % 1000003 as double) / 3 as v")
    r = exact_percentile(df, "v", 0.37).first()
    v = np.arange(1_000_000, dtype=np.int64) * 7919 % 1000003 / 3
    assert (r.n, r.q) == (1_000_000, pytest.approx(np.percentile(v, 37), rel=1e-12))
