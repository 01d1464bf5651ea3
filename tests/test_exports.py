"""Export files as another program reads them, and values of the model reports worked out apart."""

import csv
import glob
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from receivo.config import MODEL_FEATURES
from receivo.operators import models
from receivo.plans import jobs
from receivo.session import shared_dir


def exported(spark, name, sep):
    """Header and records of the newest export of that name."""
    folder = max(glob.glob(f"{shared_dir(spark)}/{name}-*"), key=os.path.getmtime)
    parts = [list(csv.reader(open(p, encoding="utf-8", newline=""), delimiter=sep)) for p in sorted(glob.glob(f"{folder}/part-*"))]
    assert len({tuple(p[0]) for p in parts if p}) == 1
    return parts[0][0], [r for p in parts for r in p[1:]]


def shown(value, comma):
    if value is None:
        return ""
    if isinstance(value, float):
        text = np.format_float_positional(value, trim="-")
        return text.replace(".", ",") if comma else text
    return str(value)


@pytest.mark.parametrize("name, sep, comma", [
    ("export_suspects", ";", True), ("export_known_payers", ";", True), ("export_no_history", ";", True), ("export_ranking", ",", False)
])
def test_files_hold_the_returned_rows_in_order(spark, data_dir, name, sep, comma):
    back = getattr(jobs, name)(spark, f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.01")
    header, records = exported(spark, name, sep)
    rows = back.collect()
    assert len(rows) > 0 and records == [[shown(v, comma) for v in r] for r in rows]
    titles = [c.replace("_", " ").title() for c in back.columns]
    assert header == (titles if name == "export_no_history" else back.columns)
    key = [(-(r.dup_pct if name == "export_suspects" else r.score), r.payer_id) for r in rows]
    assert key == sorted(key)


class Learner:
    """Stands for a fitted model whose output is the first feature."""

    features = MODEL_FEATURES

    def transform(self, df):
        raw = F.coalesce(F.col(MODEL_FEATURES[0]), F.lit(0.0))
        return df.withColumns({"raw": raw, "p_good": 1 / (1 + F.exp(-raw))})


def a_run(data=None, calibration=None):
    return models.ModelRun(data=data, results={"logistic": SimpleNamespace(fitted=Learner())}, best="logistic", calibration=calibration)


def test_divergent_payers(spark, monkeypatch):
    rest = {c: F.lit(1.0) for c in MODEL_FEATURES[1:]}
    table = spark.createDataFrame(
        [("a", 900, "A", -3.0), ("b", 900, "A", 3.0), ("c", 100, "E", 2.0), ("d", 299, "E", 0.0), ("e", 800, "B", None), ("f", 500, "C", -9.0)],
        f"payer_id string, score int, rating string, {MODEL_FEATURES[0]} double",
    ).withColumns({**rest, "state": F.lit("SP"), "industry_code": F.lit("0111301")})
    monkeypatch.setattr(jobs, "_run", lambda *_: a_run())
    monkeypatch.setattr(jobs, "_scored_master", lambda *_: table)
    got = [(r.payer_id, r.probability, r.high_score_low_prob, r.low_score_high_prob) for r in jobs.export_divergent(spark, "").collect()]
    # 1 / (1 + e^3) is 4.7%, 1 / (1 + e^-2) is 88.1%; without a feature the probability is 0
    assert got == [("a", 4.7, 1, 0), ("e", 0.0, 1, 0), ("c", 88.1, 0, 1)]
    header, records = exported(spark, "export_divergent", ";")
    assert header[:3] == ["payer_id", "state", "industry_code"] and records[0][5] == "4,7"


def test_sigmoid_fits_smoothed_targets(spark):
    raw, good = np.array([-2.0, -1.0, -0.5, 0.2, 0.4, 1.0, 2.5]), np.array([0, 0, 1, 0, 1, 1, 1])
    data = spark.createDataFrame([(str(k), float(x), int(y), "test") for k, (x, y) in enumerate(zip(raw, good))], f"payer_id string, {MODEL_FEATURES[0]} double, target int, split string")
    run = a_run(data)
    run.calibration = models.platt_fit(run)
    # Newton's method on the same likelihood: 4 good ones aim at 5/6, 3 bad ones at 1/5
    aim, x, w = np.where(good == 1, 5 / 6, 1 / 5), np.stack([raw, np.ones(7)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (aim - p))
    assert run.calibration == pytest.approx(tuple(w), rel=1e-5)
    got = {r.payer_id: r.calibrated for r in models.calibration_table(run).collect()}
    assert [got[str(k)] for k in range(7)] == pytest.approx(1 / (1 + np.exp(-x @ w)), rel=1e-5)


def test_imputed_and_scaled_values(spark):
    a, b = MODEL_FEATURES[:2]
    rows = [("1", "train", 1, 1.0, 7.0), ("2", "train", 0, 3.0, 7.0), ("3", "train", 1, None, 7.0), ("4", "train", 1, 8.0, None), ("5", "test", 1, None, 9.0)]
    table = spark.createDataFrame(rows, f"payer_id string, split string, target int, {a} double, {b} double")
    got = {r.payer_id: (r[a], r[b]) for r in models.impute_and_scale(table, (a, b)).collect()}
    # training values 1, 3, 3 (the median) and 8: mean 3.75, variance 6.6875; the other feature never varies
    scaled = lambda v: pytest.approx((v - 3.75) / 6.6875**0.5)
    assert got == {"1": (scaled(1), 0), "2": (scaled(3), 0), "3": (scaled(3), 0), "4": (scaled(8), 0), "5": (scaled(3), 2)}
