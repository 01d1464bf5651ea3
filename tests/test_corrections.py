"""Reading, writing and summing without losing anything; runs that go on where the last one ended."""

import pytest
from pyspark.sql import functions as F

from receivo.functions.columns import iso_date, money_sum
from receivo.operators.macro import nested_series_decode, series_decode
from receivo.operators.payers import payer_ranking
from receivo.operators.portfolio import payer_concentration
from receivo.plans import jobs
from receivo.session import new_work_dir
from receivo.sources.uploads import parse_uploads


def test_money_sum_keeps_small_and_huge_amounts(spark):
    total = lambda values: spark.createDataFrame([(v,) for v in values], "x double").agg(money_sum("x")).first()[0]
    assert total([1e-7] * 10) == pytest.approx(1e-6)
    assert total([1e40, 1.0]) == 1e40
    assert total([0.1] * 10 + [None]) == 1.0
    assert total([None]) is None


def test_upload_line_with_very_many_quotes_is_quarantined(spark):
    # Made-up upload lines.
    long = ",".join(['"a"'] * 20_000)
    lines = [("u", 1, "id_boleto,id_pagador"), ("u", 2, long), ("u", 3, '"x, ""y""",p'), ("u", 4, '"' + '""' * 20_000 + '",q')]
    good, bad = parse_uploads(spark.createDataFrame(lines, "upload_id string, line_no int, line string"))
    assert [(r.slip_id, r.payer_id) for r in good.where("line_no = 3").collect()] == [('x, "y"', "p")]
    assert good.count() == 2 and [r.line_no for r in bad.collect()] == [2]


def test_only_whole_arrays_of_objects_are_decoded(spark):
    point = '{"data": "01/02/2024", "valor": "\\t1,5 "}'
    bodies = [f"[{point}]", f"\n [{point}] \n", f"[{point}, null]", f"[{point}] xx", point]
    bodies += [f"[{point}][{point}]", f"[{point}] xx ]", f"[{point}],[{point}]", f'[{point}], "b": [1]', f"[{point}]}} {{[1]", f"[{point}]] [[{point}]"]
    bodies += [f"[{point}", "[]", "", "null", f"[{point.replace(chr(34), chr(39))}]", f"[[{point}]]", f'["{{", {point}]']
    rows = [(str(k), "rates", k, b) for k, b in enumerate(bodies)]
    nested = '{"resultados": [{"series": [{"serie": {"202401": "2.5"}}]}]}'
    rows += [(str(k), "stats", k, b) for k, b in enumerate([f"[{nested}]", nested, f"[{nested}] x", f"[{nested}][{nested}]", f"[{nested}] x ]"])]
    p = spark.createDataFrame(rows, "series_id string, service string, fetched_at int, body string").withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    assert sorted((r.series_id, r.value) for r in series_decode(p).collect()) == [("0", 1.5), ("1", 1.5)]
    assert [(r.series_id, r.value) for r in nested_series_decode(p).collect()] == [("0", 2.5)]


def test_dates_patterns_and_shares(spark):
    assert spark.createDataFrame([("2024-01-01\n",)], "d string").select(iso_date("d")).first()[0] is None
    scored = spark.createDataFrame([("12", "SP", "1", 900, "A", 1)], "payer_id string, state string, industry_code string, score int, rating string, target int")
    assert payer_ranking(scored, pattern=r"\D").count() == 0
    slips = spark.createDataFrame([("1", "p", "i", 60.0), ("2", None, "i", 40.0)], "slip_id string, payer_id string, issuer_id string, face_value double")
    assert payer_concentration(slips).first().share == 0.6


@pytest.mark.parametrize("job", [jobs.slip_feed_ingest, jobs.streaming_payer_totals, jobs.late_arrivals_report, jobs.macro_series_merge])
def test_jobs_go_on_in_the_same_folder(spark, data_dir, job):
    folder = new_work_dir(spark, "kept")
    first = sorted(map(str, job(spark, f"{data_dir}/sf0.001", folder=folder).collect()))
    assert sorted(map(str, job(spark, f"{data_dir}/sf0.001", folder=folder).collect())) == first
