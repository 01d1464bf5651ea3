"""Assessments on a user's selection, with the user's thresholds."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG
from receivo.operators.payers import TooFewPayers
from receivo.plans import jobs

EVERYTHING = {"states": None, "from_date": None, "to_date": None}


def equal(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_portfolio_without_filters_is_the_whole_assessment(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    whole = jobs.portfolio_assessment(spark, folder)
    assert equal(jobs.filtered_portfolio_assessment(spark, folder, **EVERYTHING), whole)
    some, whole = jobs.filtered_portfolio_assessment(spark, folder).first(), whole.first()
    assert (some.total_payers, some.total_value) == (whole.total_payers, whole.total_value)
    assert some.known_payers < whole.known_payers and some.new_slips > whole.new_slips
    with pytest.raises(TooFewPayers):
        jobs.filtered_portfolio_assessment(spark, folder, states=["XX"])


def test_assessment_without_filters_scores_every_payer(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs.models, "train_models", lambda *_: None)
    monkeypatch.setattr(jobs.models, "ml_probability", lambda _, scored: scored.select("payer_id", F.lit(0.0).alias("probability"), F.lit(0).alias("divergence")))
    folder = f"{data_dir}/sf0.01"
    got = jobs.filtered_assessment(spark, folder, **EVERYTHING).drop("probability", "divergence")
    assert equal(got, jobs.scored_payers(spark, folder).select(*got.columns))


def test_fraud_jobs_take_thresholds(spark, data_dir):
    folder, strict = f"{data_dir}/sf0.01", replace(DEFAULT_CONFIG, dup_share_threshold=0.5, issuer_threshold=1000)
    profile = jobs.payer_duplicate_profile(spark, folder, strict)
    suspects = profile.where("dup_share >= 0.5").count()
    assert profile.where("fraud_flag = 1").count() == suspects < jobs.suspect_list(spark, folder).count()
    stats = jobs.fraud_stats(spark, folder, strict).first()
    assert (stats.n_suspects, stats.share_threshold, stats.issuer_threshold) == (suspects, 0.5, 1000)
    assert jobs.suspect_list(spark, folder, strict).count() == suspects
