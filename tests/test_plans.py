"""Physical plans stay on the JVM, without Python evaluation, and read large tables no more often than needed."""

import inspect

import pytest

from receivo.operators import fraud
from receivo.plans import jobs

SKIP = {
    "full_assessment", "logistic_model", "forest_model", "boosted_model", "cross_validation",
    "model_leaderboard", "platt_calibration", "feature_importance", "ml_probability", "export_divergent",
    "csv_assessment", "stored_model_scoring", "out_of_time_validation",
}
NAMES = sorted(
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__ and n not in SKIP
)


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["fraud_stats", "payer_duplicate_profile"])
def test_duplicate_marks_are_computed_once(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # the slips themselves, the repeated ids and the repeated contents
    assert plan.count("Relation [") == 3


@pytest.mark.parametrize("name, marked", [("portfolio_kpis", 1), ("scored_payers", 1), ("slip_validation", 0)])
def test_slips_are_marked_no_more_than_needed(spark, data_dir, monkeypatch, name, marked):
    calls = []
    mark = fraud.duplicate_marks
    monkeypatch.setattr(fraud, "duplicate_marks", lambda slips: calls.append(1) or mark(slips))
    getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert len(calls) == marked


def test_counts_of_failing_slips_come_from_the_quarantine(spark, data_dir):
    plan = jobs.slip_validation(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
