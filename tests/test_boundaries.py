"""Boundary cases of the rules, built as small tables in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from receivo.operators import fraud, macro, payers, registry
from receivo.sources.schemas import PAYERS, SLIPS


def _slip(slip_id, payer, issuer, due="2024-01-31", face=10.0, settled=10.0, kind="Pago"):
    return (slip_id, payer, issuer, "2024-01-01", due, "2024-01-30", face, settled, kind, "DM", None)


def test_fraud_thresholds_are_inclusive(spark):
    rows = []
    # P5: 40 slips, one id used twice, so 2 of 40 rows (exactly 5%) are duplicated
    rows += [_slip(f"A{k}", "P5", "I1", face=float(k)) for k in range(38)]
    rows += [_slip("DUP", "P5", "I1", face=100.0), _slip("DUP", "P5", "I1", face=200.0)]
    # P10: exactly 10 issuers, no duplicates
    rows += [_slip(f"B{k}", "P10", f"I{k}", face=float(k)) for k in range(10)]
    # P9: 9 issuers
    rows += [_slip(f"C{k}", "P9", f"I{k}", face=float(k)) for k in range(9)]
    # PB: both reasons
    rows += [_slip(f"D{k}", "PB", f"I{k}", face=float(k)) for k in range(10)] + [_slip("D0", "PB", "I0", face=99.0)]
    got = {r.payer_id: (r.dup_share, r.fraud_flag, r.reason) for r in fraud.payer_duplicate_profile(spark.createDataFrame(rows, SLIPS)).collect()}
    assert got["P5"] == (0.05, 1, "duplicates")
    assert got["P10"] == (0.0, 1, "many_issuers")
    assert got["P9"] == (0.0, 0, "")
    assert got["PB"][1:] == (1, "both")


def test_recovery_with_zero_face_total(spark):
    rows = [
        _slip("S1", "Z0", "I1", face=0.0, settled=0.0),
        _slip("S2", "ZP", "I1", face=0.0, settled=5.0),
        _slip("S3", "ZN", "I1", face=0.0, settled=None),
        _slip("S4", "NN", "I1", face=10.0, settled=None),
    ]
    got = {r.payer_id: (r.face_total, r.settled_total, r.recovery) for r in fraud.payer_features(spark.createDataFrame(rows, SLIPS)).collect()}
    assert got == {"Z0": (0.0, 0.0, None), "ZP": (0.0, 5.0, 1.0), "ZN": (0.0, 0.0, None), "NN": (10.0, 0.0, 0.0)}


def _series(spark, sid, values, start=dt.date(2023, 1, 31)):
    rows = []
    for i, v in enumerate(values):
        d = (start.replace(day=1) + dt.timedelta(days=32 * i)).replace(day=28)
        rows.append((sid, d.isoformat(), d, float(v), None))
    return spark.createDataFrame(rows, "series_id string, period string, obs_date date, value double, fetched_at timestamp")


def test_zscore_constant_series_and_half_band(spark):
    const = _series(spark, "c", [2.0] * 20).withColumn("source", F.lit("data")).drop("period", "fetched_at")
    r = macro.default_rate_zscore(const).first()
    assert (r.sd, r.z, r.tag) == (0.0, 0.0, "regular")
    # 19 earlier points with mean 2; the last one lies exactly half a deviation away
    hist = [1.0, 3.0] * 9 + [2.0]
    import statistics

    sd = statistics.stdev(hist)
    up = _series(spark, "u", hist + [2.0 + 0.5 * sd]).withColumn("source", F.lit("data")).drop("period", "fetched_at")
    down = _series(spark, "d", hist + [2.0 - 0.5 * sd]).withColumn("source", F.lit("data")).drop("period", "fetched_at")
    tags = {r.series_id: (r.z, r.tag) for r in macro.default_rate_zscore(up.unionByName(down)).collect()}
    assert tags["u"] == (0.5, "attention") and tags["d"] == (-0.5, "recommended")


def test_fallback_at_four_and_five_points(spark):
    s = _series(spark, "four", [1, 2, 3, 4]).unionByName(_series(spark, "five", [1, 2, 3, 4, 5]))
    fb = macro.series_with_fallback(s, dt.date(2025, 1, 15))
    got = {r.series_id: (r.n, r.src) for r in fb.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.first("source").alias("src")).collect()}
    assert got == {"four": (20, "fallback"), "five": (5, "data")}


def test_active_payers_at_ten(spark):
    p = spark.createDataFrame([(f"P{k}",) + (None,) * 10 for k in range(10)], PAYERS)
    s = spark.createDataFrame([_slip(f"S{k}", f"P{k}", "I1") for k in range(10)], SLIPS)
    assert payers.active_payers(p, s, from_date="2024-01-01").count() == 10
    with pytest.raises(payers.TooFewPayers):
        payers.active_payers(p.where("payer_id <> 'P0'"), s, from_date="2024-01-01")


def test_score_rounds_half_to_even(spark):
    # 1000 * (0.40 * liquidity + 0.08) lands on or next to 280.5 and 281.5; ties go to the
    # even integer, as Python's round does on the same double
    p = spark.createDataFrame(
        [("E", None, None, 0.50125, None, 0.0, 0.0, 0.0, None, None, None), ("O", None, None, 0.50375, None, 0.0, 0.0, 0.0, None, None, None)],
        PAYERS,
    )
    got = {r.payer_id: r.score for r in registry.credit_score(p).collect()}
    raw_e, raw_o = 1000 * (0.40 * 0.50125 + 0.08), 1000 * (0.40 * 0.50375 + 0.08)
    assert got == {"E": round(raw_e), "O": round(raw_o)}


def test_quarantine_totals_equal_check_counts(spark, data_dir):
    from receivo.operators import validation
    from receivo.sources.tables import Inputs

    i = Inputs(spark, f"{data_dir}/sf0.01")
    for counts, quarantine in (
        (validation.registry_validation(i.payers), validation.registry_quarantine(i.payers)),
        (validation.slip_validation(i.slips, i.payers), validation.slip_quarantine(i.slips, i.payers)),
    ):
        want = {r.check_name: r.n_rows for r in counts.collect() if r.n_rows}
        got = {r.check_name: r.n for r in quarantine.groupBy("check_name").agg(F.sum("n_rows").alias("n")).collect()}
        assert got == want
