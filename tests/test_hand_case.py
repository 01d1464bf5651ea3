"""A registry of five payers and eight slips worked out by hand.

Fewer than ten payers, so the operators are called directly.
"""

import pytest
from pyspark.sql import functions as F

from receivo.operators import fraud, macro, payers, portfolio, registry
from receivo.sources.schemas import CANDIDATES, PAYERS, SLIPS

PAID = "Pago"
PROTEST = "Envio para Protesto"
CANCEL_5 = "5 - Baixa integral por solicitacao do cedente"


@pytest.fixture(scope="module")
def case(spark):
    p = spark.createDataFrame(
        [
            ("X1", "SP", "4781400", 1.0, 500.0, 1000.0, 1000.0, 0.0, 0.0, 0.5, 0.5),
            ("X2", "SP", "4781400", 0.8, 500.0, 600.0, 800.0, 0.25, 50.0, 0.5, 0.5),
            ("X3", "RJ", "0111301", 0.5, 500.0, 400.0, 480.0, 0.0, 100.0, 0.5, 0.5),
            ("X4", "MG", "8513900", None, None, None, None, None, None, None, None),
            ("X5", None, None, 0.55, 500.0, 400.0, 560.0, 0.0, 100.0, 0.5, 0.5),
        ],
        PAYERS,
    )
    s = spark.createDataFrame(
        [
            ("B1", "X1", "I1", "2024-01-01", "2024-01-31", "2024-01-30", 100.0, 100.0, PAID, "DM", None),
            ("B2", "X1", "I1", "2024-01-05", "2024-02-04", None, 300.0, None, CANCEL_5, "DM", None),
            ("B3", "X2", "I1", "2024-01-10", "2024-02-09", "2024-02-19", 200.0, 200.0, PAID, "DM", None),
            ("B3", "X2", "I2", "2024-02-01", "2024-03-02", "2024-03-02", 50.0, 60.0, PAID, "DM", None),
            ("B4", "X3", "I1", "2024-02-10", "2024-03-11", None, 500.0, 0.0, PROTEST, "DM", None),
            ("B5", "X3", "I1", "2024-02-10", "2024-03-11", None, 500.0, None, None, "DM", None),
            ("B6", "X5", "I1", "2024-02-10", None, None, 70.0, 70.0, PAID, "DM", None),
            ("B7", "X5", "I1", "2024-02-10", None, None, 70.0, 70.0, PAID, "DM", None),
        ],
        SLIPS,
    )
    c = spark.createDataFrame(
        [
            ("C1", "X1", "I1", "2025-01-02", "2025-02-01", 600.0),
            ("C2", "X3", "I1", "2025-01-02", "2025-02-01", 200.0),
            ("C3", "X4", "I1", "2025-01-02", "2025-02-01", 100.0),
            ("C4", "X9", "I1", "2025-01-02", "2025-02-01", 100.0),
        ],
        CANDIDATES,
    )
    return p, s, c


def test_scores_and_ratings(case):
    p, _, _ = case
    got = {r.payer_id: (r.score, r.rating) for r in registry.credit_score(p).collect()}
    assert got == {"X1": (1000, "A"), "X2": (730, "B"), "X3": (460, "D"), "X4": (80, "E"), "X5": (500, "C")}
    assert registry.delay_cap(p).first().cap == 100.0


def test_duplicate_marks(case):
    _, s, _ = case
    marks = {(r.slip_id, r.face_value): (r.dup_id, r.dup_content) for r in fraud.duplicate_marks(s).collect()}
    assert marks[("B3", 200.0)] == (1, 0) and marks[("B3", 50.0)] == (1, 0)
    assert marks[("B4", 500.0)] == (0, 1) and marks[("B5", 500.0)] == (0, 1)
    assert marks[("B6", 70.0)] == (0, 0) and marks[("B1", 100.0)] == (0, 0)


def test_fraud_stats(case):
    _, s, _ = case
    r = fraud.fraud_stats(s).first()
    assert (r.n_rows, r.n_dup_any, r.dup_pct, r.n_suspects, r.n_payers, r.n_issuers_involved) == (8, 4, 50.0, 2, 4, 2)


def test_features_and_labels(case):
    p, s, _ = case
    f = {r.payer_id: r for r in fraud.payer_features(s).collect()}
    assert (f["X1"].recovery, f["X2"].recovery, f["X3"].recovery, f["X5"].recovery) == (0.25, 1.0, 0.0, 1.0)
    assert f["X1"].avg_delay == -1 and f["X2"].avg_delay == 5 and f["X3"].avg_delay is None
    m = {r.payer_id: r for r in payers.scored_payers(p, s).collect()}
    assert [k for k, r in m.items() if r.target == 0] == ["X3"]
    assert m["X4"].no_history == 1 and m["X4"].target == 1 and m["X4"].fraud_flag is None


def test_portfolio(case):
    p, s, c = case
    scored = payers.scored_payers(p, s)
    v = portfolio.portfolio_verdict(scored).first()
    assert v.mean_score == 554 and v.pct_ab == 40 and v.pct_fraud == 50 and v.verdict == "not_recommended"
    cov = portfolio.portfolio_coverage(scored, c).first()
    assert (cov.total_payers, cov.with_history, cov.without_history) == (4, 2, 2)
    assert (cov.n_ab, cov.n_c, cov.n_de, cov.total_value, cov.value_without_history) == (1, 0, 1, 1000.0, 200.0)
    known = sorted(r.payer_id for r in portfolio.known_payers(scored, c).collect())
    assert known == ["X1", "X3", "X4"]
    assert [r.payer_id for r in portfolio.new_payer_slips(p, c).collect()] == ["X9"]
    assert portfolio.new_payer_verdict(scored, p, c).first().review == "mandatory"


def test_dominant_sector(case):
    p, s, _ = case
    r = macro.dominant_sector(p, s).first()
    assert (r.sector, r.share_pct, r.value) == ("agriculture", 55.9, 1000.0)


def test_null_payer_and_null_ids_are_not_duplicates(spark):
    s = spark.createDataFrame(
        [
            (None, "P1", "I1", "2024-01-01", "2024-01-31", None, 10.0, None, None, None, None),
            (None, "P1", "I1", "2024-01-01", "2024-01-31", None, 10.0, None, None, None, None),
            ("S1", "P1", "I1", "2024-01-01", "2024-01-31", None, 10.0, None, None, None, None),
        ],
        SLIPS,
    )
    rows = fraud.duplicate_marks(s).select("slip_id", "dup_id", "dup_content").collect()
    # the content key is shared by only one row with an id, so nothing is a duplicate
    assert all(r.dup_id == 0 and r.dup_content == 0 for r in rows)


def test_rating_boundaries(spark):
    from receivo.functions.columns import rating

    df = spark.createDataFrame([(v,) for v in (299, 300, 499, 500, 699, 700, 849, 850, 1000)], "s int")
    got = [r.r for r in df.select(rating("s").alias("r")).collect()]
    assert got == ["E", "D", "D", "C", "C", "B", "B", "A", "A"]


def test_verdict_boundaries(spark):
    from receivo.config import DEFAULT_CONFIG
    from receivo.functions.columns import verdict

    rows = [
        (700.0, 50.0, 0.99, "recommended"),
        (700.0, 50.0, 1.0, "caution"),
        (699.9, 50.0, 0.5, "caution"),
        (500.0, 30.0, 2.99, "caution"),
        (500.0, 30.0, 3.0, "not_recommended"),
        (499.9, 90.0, 0.0, "not_recommended"),
        (800.0, 90.0, None, "not_recommended"),
    ]
    df = spark.createDataFrame(rows, "m double, ab double, fr double, want string")
    got = df.select(verdict("m", "ab", "fr", DEFAULT_CONFIG.verdict_rules).alias("v"), "want").collect()
    assert all(r.v == r.want for r in got)


def test_active_payers_guard(spark, case):
    p, s, _ = case
    with pytest.raises(payers.TooFewPayers):
        payers.active_payers(p, s)
    with pytest.raises(payers.TooFewPayers):
        payers.active_payers(p, s, from_date="2030-01-01")


def test_industry_class_and_sector(spark):
    from receivo.functions.columns import industry_class, sector

    df = spark.createDataFrame(
        [("0111301",), ("111301",), ("4781400.0",), ("8513900",), ("12345",), (None,), ("abcdefg",)], "c string"
    )
    got = [(r.k, r.s) for r in df.select(industry_class("c").alias("k")).select("k", sector("k").alias("s")).collect()]
    assert got == [
        ("01.11-3", "agriculture"),
        ("01.11-3", "agriculture"),
        ("47.81-4", "commerce"),
        ("85.13-9", "education"),
        (None, "services"),
        (None, "services"),
        (None, "services"),
    ]


def test_histogram_edges(spark):
    from receivo.operators.profiling import histogram

    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,), (None,)], "v double")
    got = [(r.bin, r.n) for r in histogram(df, "v", 4).collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (4, 1)]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r.bin, r.n) for r in histogram(same, "v", 3).collect()] == [(1, 2), (2, 0), (3, 0)]


def test_box_stats(spark):
    from receivo.operators.profiling import box_stats

    vals = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)] + [("b", None)], "g string, value double")
    groups = spark.createDataFrame([("a",), ("b",)], "g string")
    got = {r.g: r for r in box_stats(vals, groups, ["g"]).collect()}
    a = got["a"]
    assert (a.n, a.q1, a.median, a.q3, a.iqr) == (5, 2.0, 3.0, 4.0, 2.0)
    assert (a.lower_whisker, a.upper_whisker, a.n_outliers) == (1.0, 4.0, 1)
    assert got["b"].n == 0 and got["b"].q1 is None


def test_correlation_constant_column(spark):
    from receivo.operators.profiling import correlation_matrix

    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(df, ("a", "b", "c")).collect()}
    assert got[("a", "b")][1] is None
    assert got[("a", "c")] == (2, pytest.approx(1.0))
    assert got[("a", "a")][1] == pytest.approx(1.0)


def test_payers_filter_exact_state(case):
    p, _, _ = case
    got = sorted(r.payer_id for r in registry.payer_filter(p, pattern=" x[12] ", states=["SP"]).collect())
    assert got == ["X1", "X2"]
    assert registry.payer_filter(p, states=["sp"]).count() == 0


def test_scores_ignore_slips(case):
    p, s, _ = case
    a = registry.credit_score(p)
    b = payers.scored_payers(p, s).select("payer_id", "score", "rating")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stand_in_divergence(spark):
    from receivo.operators.metrics import divergence_flag

    df = spark.createDataFrame(
        [("a", 800, 29.9), ("b", 799, 0.0), ("c", 800, 30.0), ("d", 299, 70.0), ("e", 300, 99.0), ("f", 299, 69.9)],
        "payer_id string, score int, probability double",
    )
    got = {r.payer_id: (r.high_score_low_prob, r.low_score_high_prob, r.divergence) for r in divergence_flag(df).collect()}
    assert got == {
        "a": (1, 0, 1),
        "b": (0, 0, 0),
        "c": (0, 0, 0),
        "d": (0, 1, 1),
        "e": (0, 0, 0),
        "f": (0, 0, 0),
    }


def test_all_null_delays_give_cap_one(spark):
    p = spark.createDataFrame([("A", None, None, 1.0, 0.0, 0.0, 0.0, 0.0, None, None, None)], PAYERS)
    assert registry.delay_cap(p).first().cap == 1.0
    assert registry.credit_score(p).first().score == 400 + 80


def test_late_flag_uses_valid_dates(spark):
    from receivo.operators.slips import slip_enrich

    s = spark.createDataFrame(
        [("S1", "P", "I", "2023-02-30", "2023-03-01", "2023-03-05", 1.0, 1.0, "baixa por PROTESTO", None, None)], SLIPS
    )
    r = slip_enrich(s).first()
    assert r.issue_date is None and r.delay_days == 4 and r.late == 1 and r.protested == 1 and r.issuer_requested == 0


def test_candidates_with_null_payer_count_once(spark, case):
    p, s, _ = case
    c = spark.createDataFrame(
        [("C1", None, "I1", None, None, 10.0), ("C2", None, "I1", None, None, 5.0), ("C3", "X1", "I1", None, None, 1.0)],
        CANDIDATES,
    )
    cov = portfolio.portfolio_coverage(payers.scored_payers(p, s), c).first()
    assert (cov.total_payers, cov.with_history, cov.value_without_history) == (2, 1, 15.0)
    assert portfolio.new_payer_slips(p, c).where(F.col("payer_id").isNull()).count() == 2
