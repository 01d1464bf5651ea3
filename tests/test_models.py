"""Laws of the model workflow on the sf0.01 tables (small model sizes keep it quick)."""

import math
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from receivo.config import MODEL_FEATURES, ModelConfig, RiskConfig
from receivo.operators import models, payers, registry, slips
from receivo.plans import jobs
from receivo.sources.tables import Inputs


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.01")
    return payers.master_with_label(i.payers, i.slips).checkpoint(eager=True)


def test_stratified_split_laws(labelled):
    split = models.stratified_split(labelled)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n - 1e-9)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r.target == c)
        t_c = sum(1 for r in test if r.target == c)
        assert abs(t_c - 0.2 * n_c) < 1
        folds = [sum(1 for r in rows if r.target == c and r.fold == k) for k in range(5)]
        assert max(folds) - min(folds) <= 1
    assert all((r.fold is None) == (r.split == "test") for r in rows)
    again = models.stratified_split(labelled.repartition(3))
    assert again.exceptAll(split).isEmpty()


def test_class_weights_balance(labelled):
    split = models.stratified_split(labelled)
    train = split.where(F.col("split") == "train")
    w = {(r.model, r.target): r.weight for r in models.class_weights(train).collect()}
    n_pos = train.where("target = 1").count()
    n_neg = train.where("target = 0").count()
    assert w[("logistic", 1)] * n_pos + w[("logistic", 0)] * n_neg == pytest.approx(n_pos + n_neg)
    assert w[("boosted", 0)] == 1.0 and w[("boosted", 1)] == max(1.0, n_neg / n_pos)


def test_models_beat_chance_and_calibrate(spark, labelled):
    cfg = ModelConfig(forest_trees=20, boosted_rounds=20, forest_max_depth=8)
    run = models.train_models(labelled, cfg)
    board = {r.model: r for r in models.model_rows(run).collect()}
    assert sum(r.best for r in board.values()) == 1
    best = [r for r in board.values() if r.best][0]
    assert best.test_auc == max(r.test_auc for r in board.values())
    for r in board.values():
        assert 0.6 < r.test_auc <= 1 and 0 <= r.test_ap <= 1 and 0 <= r.cv_auc_mean <= 1
    folds = models.cv_rows(run).collect()
    assert len(folds) == 15
    from receivo.operators.registry import with_score

    scored = with_score(labelled)
    prob = models.ml_probability(run, scored).join(run.data.select("payer_id", "split", "target"), "payer_id")
    assert prob.where((F.col("probability") < 0) | (F.col("probability") > 100)).isEmpty()
    assert prob.where((F.col("ml_scored") == 0) & (F.col("probability") != 0)).isEmpty()
    missing = scored.where(" or ".join(f"{c} is null" for c in MODEL_FEATURES)).count()
    assert prob.where("ml_scored = 0").count() == missing > 0
    m = {r.target: r.p for r in prob.where("split = 'test' AND ml_scored = 1").groupBy("target").agg(F.avg("probability").alias("p")).collect()}
    assert m[1] > m[0]
    imp = models.feature_importance(run).collect()
    assert len(imp) == 6 and all(r.importance >= 0 for r in imp)


def test_full_assessment_small(spark, data_dir):
    from receivo.config import RiskConfig
    from receivo.plans import jobs
    from receivo.sources.tables import Inputs

    cfg = RiskConfig(models=ModelConfig(forest_trees=10, boosted_rounds=10, forest_max_depth=6))
    base = f"{data_dir}/sf0.001"
    out = jobs.full_assessment(spark, base, cfg)
    i = Inputs(spark, base)
    assert out.count() == i.payers.select("payer_id").distinct().count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 100)).isEmpty()
    bad = out.where(
        (F.col("divergence") == 1)
        != (((F.col("score") >= 800) & (F.col("probability") < 30)) | ((F.col("score") < 300) & (F.col("probability") >= 70)))
    )
    assert bad.isEmpty()


SMALL = RiskConfig(models=ModelConfig(forest_trees=10, boosted_rounds=10, forest_max_depth=6))


@pytest.mark.parametrize("family", models.FAMILIES)
def test_stored_model_scores_as_the_fitted_one(spark, data_dir, family):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    scored = payers.scored_master(i.payers, i.slips).checkpoint(eager=True)
    scorer = models.train_models(scored, SMALL.models, (family,), with_cv=False).scorer
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/stored"
    scorer.save(spark, path)
    loaded = models.Scorer.load(spark, path)
    assert loaded.fitted.stats == scorer.fitted.stats and loaded.calibration == scorer.calibration
    assert loaded.percent(scored).exceptAll(scorer.percent(scored)).isEmpty()


def test_next_delivery_is_scored_by_the_stored_model(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    rows = {r.payer_id: r for r in jobs.stored_model_scoring(spark, f"{data_dir}/sf0.001", SMALL).collect()}
    old = {r.payer_id: tuple(r)[1:] for r in i.payers.select("payer_id", *MODEL_FEATURES).collect()}
    new = {r.payer_id: tuple(r)[1:] for r in i.payers_next.select("payer_id", *MODEL_FEATURES).collect()}
    score = {r.payer_id: r.score for r in registry.credit_score(i.payers_next).collect()}
    assert {k: r.score for k, r in rows.items()} == score
    for k, r in rows.items():
        assert 0 <= r.probability <= 100 and r.ml_scored == (None not in new[k])
        assert (r.old_probability is None) == (k not in old)
        if old.get(k) == new[k]:
            assert r.probability == r.old_probability


def test_labels_before_and_since_a_date(spark):
    rows = [
        ("P1", "2023-12-31", 0.0), ("P1", "2023-05-01", 5.0), ("P1", "2024-01-01", 5.0),
        ("P2", "2024-02-01", None), ("P3", "2023-02-30", 0.0), (None, "2023-01-01", 0.0), ("P4", None, 0.0),
    ]
    slips_in = spark.createDataFrame([(*r, "Pago") for r in rows], "payer_id string, issue_date string, settled_value double, settlement_type string")
    past, later = slips.labels_before_and_since(slips_in, "2024-01-01")
    assert [tuple(r) for r in past.collect()] == [("P1", 0)]
    assert sorted(tuple(r) for r in later.collect()) == [("P1", 1), ("P2", 0)]


def test_later_slips_judge_models_of_past_slips(spark, data_dir):
    got = jobs.out_of_time_validation(spark, f"{data_dir}/sf0.01", cfg=SMALL).collect()
    assert [r.model for r in got] == list(models.FAMILIES) and len({tuple(r)[1:5] + (r.score_auc,) for r in got}) == 1
    assert all(0 < r.n_past_good < r.n_past and 0.5 < r.later_auc <= 1 and 0 <= r.score_auc <= 1 for r in got)
    # nothing to judge by after the last slip, and nothing to learn from before the first
    assert all(r.n_later == 0 and r.later_auc is None and r.score_auc is None for r in jobs.out_of_time_validation(spark, f"{data_dir}/sf0.01", "2999-01-01", SMALL).collect())
    assert all(r.n_past == 0 and r.later_auc == 0.5 for r in jobs.out_of_time_validation(spark, f"{data_dir}/sf0.01", "1900-01-01", SMALL).collect())


def test_payers_are_judged_by_fits_that_left_them_out(spark):
    """Labels here are random and each payer has its own features, so only a fit that has seen the payer could know them."""
    rows = [(f"P{k}", *(float((k * p) % 997) for p in (7, 11, 13, 17, 19, 23)), zlib.crc32(b"%d" % k) % 2, 500) for k in range(900)]
    same = spark.createDataFrame(rows, "payer_id string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", target int, score int")
    got = {r.model: r for r in models.out_of_time_validation(same, same, SMALL.models).collect()}
    assert got["logistic"].score_auc == 0.5 and all(abs(r.later_auc - 0.5) < 0.1 for r in got.values())


def test_forest_keeps_the_place_of_rows_in_its_trees():
    """Led down from the root for every level, deep trees take a time that grows with the square of their depth."""
    assert models._estimator("forest", ModelConfig(), 100).getCacheNodeIds()


def test_each_model_scores_the_test_payers_once(labelled, monkeypatch):
    """A deep forest is large, and each scoring query sends it to the tasks again."""
    scored, transform = [], models.FittedModel.transform
    monkeypatch.setattr(models.FittedModel, "transform", lambda self, df: scored.append(self.family) or transform(self, df))
    run = models.train_models(labelled, SMALL.models, ("logistic",), with_cv=False)
    assert models.calibration_table(run).count() == run.data.where("split = 'test'").count()
    assert scored == ["logistic"]
