"""Offered slips, payment vintages, score drift and distributions on hand-worked rows and the sample tables."""
from receivo.plans import jobs

SLIP = "slip_id string, payer_id string, issuer_id string, issue_date string, due_date string, face_value double"


def test_jobs_on_the_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    late = jobs.risk_distributions(spark, folder)
    assert {r["distribution"]: r["count"] for r in late.groupBy("distribution").count().collect()} == {
        "late_delay": 40, "new_slip_value": 20, "known_score": 30, "known_liquidity": 25,
    }
    assert jobs.payer_score_drift(spark, folder).where("payer_id is null").count() == 0
    assert jobs.candidate_screening(spark, folder).count() == spark.read.parquet(f"{folder}/candidates.parquet").select("slip_id").distinct().count()
