"""Results do not depend on row order or partitioning, and basic invariants hold."""

import pytest
from pyspark.sql import functions as F

from receivo.operators import fraud, graph, payers, portfolio, registry
from receivo.sources.tables import Inputs


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    return i.payers, i.slips, i.candidates


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_change_results(tables, parts):
    p, s, c = tables
    p2 = p.repartition(parts).orderBy(F.rand(3))
    s2 = s.repartition(parts).orderBy(F.rand(5))
    c2 = c.repartition(parts)
    assert _same(payers.scored_payers(p, s), payers.scored_payers(p2, s2))
    assert _same(fraud.duplicate_groups(s), fraud.duplicate_groups(s2))
    assert _same(fraud.fraud_stats(s), fraud.fraud_stats(s2))
    scored, scored2 = payers.scored_payers(p, s), payers.scored_payers(p2, s2)
    assert _same(portfolio.portfolio_coverage(scored, c), portfolio.portfolio_coverage(scored2, c2))
    assert _same(graph.issuer_payer_clusters(s), graph.issuer_payer_clusters(s2))


def test_invariants(tables):
    p, s, c = tables
    scored = payers.scored_payers(p, s)
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1000)).isEmpty()
    assert scored.count() == registry.registry(p).count()
    cov = portfolio.portfolio_coverage(scored, c).first()
    assert cov.with_history + cov.without_history == cov.total_payers
    assert cov.n_ab + cov.n_c + cov.n_de == cov.with_history
    stats = fraud.fraud_stats(s).first()
    assert stats.n_dup_any <= stats.n_dup_id + stats.n_dup_content
    assert stats.n_rows == s.count()


def test_score_matches_plain_python(spark):
    import random

    import numpy as np

    from receivo.sources.schemas import PAYERS

    rnd = random.Random(17)

    def maybe(x):
        return None if rnd.random() < 0.15 else x

    rows = []
    for k in range(400):
        rows.append(
            (
                f"P{k}", None, None,
                maybe(rnd.uniform(-0.2, 1.3)), None,
                maybe(rnd.uniform(-50, 1100)), maybe(rnd.uniform(-50, 1100)),
                maybe(rnd.uniform(-0.1, 1.2)), maybe(rnd.expovariate(0.05) - 5), None, None,
            )
        )
    delays = [r[8] for r in rows if r[8] is not None]
    cap = max(1.0, float(np.percentile(delays, 99)))

    def clip(x):
        return min(max(x, 0.0), 1.0)

    def score(r):
        liq, qty, mat, late, delay = r[3], r[5], r[6], r[7], r[8]
        raw = (
            0.40 * clip(liq if liq is not None else 0.0)
            + 0.25 * clip((mat if mat is not None else 0.0) / 1000.0)
            + 0.15 * clip((qty if qty is not None else 0.0) / 1000.0)
            + 0.12 * (1.0 - clip((delay if delay is not None else cap) / cap))
            + 0.08 * (1.0 - clip(late if late is not None else 0.0))
        )
        return round(1000.0 * raw)

    got = {r.payer_id: r.score for r in registry.credit_score(spark.createDataFrame(rows, PAYERS)).collect()}
    assert got == {r[0]: score(r) for r in rows}
