"""Global ranks and running sums computed per partition agree with a plain sort."""

import random

from pyspark.sql import functions as F

from receivo.operators.metrics import running_totals_desc
from receivo.operators.ranking import ranked, top_ranked


def test_ranked_over_many_partitions(spark):
    rnd = random.Random(11)
    rows = [(f"k{i:05d}", rnd.choice([0.0, 0.5, 1.0, 2.0])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    got = [(r.rank, r.k) for r in ranked(df, [F.desc("v"), F.asc("k")]).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_top_ranked_is_a_prefix(spark):
    rows = [(f"k{i}", float(i % 7)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = [(r.rank, r.k) for r in top_ranked(df, [F.desc("v"), F.asc("k")], 10).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))[:10])]
    assert got == want


def test_running_totals_match_prefix_sums(spark):
    rnd = random.Random(5)
    rows = [(float(t), rnd.randint(0, 5), rnd.randint(0, 3)) for t in rnd.sample(range(100000), 2500)]
    df = spark.createDataFrame(rows, "t double, a int, b int").repartition(9)
    got = {r.t: (r.cum_a, r.cum_b) for r in running_totals_desc(df, "t", ["a", "b"]).collect()}
    ca = cb = 0
    for t, a, b in sorted(rows, key=lambda r: -r[0]):
        ca, cb = ca + a, cb + b
        assert got[t] == (ca, cb)
