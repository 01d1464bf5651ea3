"""Macro decoding, fallback, thresholds and sector scores."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from receivo.config import FALLBACK_HISTORY, INDICATOR_DEFAULTS
from receivo.operators import macro


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(sid, svc, dt.datetime(2024, 6, 1) + dt.timedelta(days=i), body) for i, (sid, svc, body) in enumerate(rows)],
        "series_id string, service string, fetched_at timestamp, body string",
    )


def test_flat_decode_drops_only_bad_points(spark):
    body = json.dumps(
        [
            {"data": "31/01/2024", "valor": "3,5"},
            {"data": "30/02/2024", "valor": "1.0"},
            {"data": "29/02/2024", "valor": "n/d"},
            {"data": "31/03/2024", "valor": " 4.25 "},
        ]
    )
    p = _payloads(spark, [("s", "rates", body), ("s", "rates", "[{\"data\": \"31/0"), ("s", "rates", '{"erro": 1}')])
    got = [(r.pos, r.obs_date, r.value) for r in macro.series_decode(p).orderBy("pos").collect()]
    assert got == [(0, dt.date(2024, 1, 31), 3.5), (3, dt.date(2024, 3, 31), 4.25)]


def test_nested_decode(spark):
    body = json.dumps([{"id": "v1", "resultados": [{"series": [{"serie": {"202401": "1.5", "202402": "...", "202403": "-0.2"}}]}]}])
    p = _payloads(spark, [("g", "stats", body), ("g", "stats", "not json")])
    got = sorted((r.period, r.value) for r in macro.nested_series_decode(p).collect())
    assert got == [("202401", 1.5), ("202403", -0.2)]


def test_merge_latest_response_wins_in_any_order(spark):
    old = json.dumps([{"data": "31/01/2024", "valor": "1"}, {"data": "29/02/2024", "valor": "2"}])
    new = json.dumps([{"data": "29/02/2024", "valor": "9"}])
    a = macro.merged_series(_payloads(spark, [("s", "rates", old), ("s", "rates", new)]))
    got = sorted((r.period, r.value) for r in a.collect())
    assert got == [("2024-01-31", 1.0), ("2024-02-29", 9.0)]


def test_snapshot_defaults(spark):
    latest = spark.createDataFrame([("policy_rate", "2024-11-30", 9.0)], "series_id string, last_period string, last_value double")
    snap = {r.indicator: (r.value, r.source) for r in macro.indicator_snapshot(latest).collect()}
    assert snap["policy_rate"] == (9.0, "data")
    assert snap["gdp_annual"] == (dict(INDICATOR_DEFAULTS)["gdp_annual"], "default")
    assert len(snap) == 14


def test_fallback_history_and_zscore(spark):
    series = spark.createDataFrame(
        [("short", "2024-01-31", dt.date(2024, 1, 31), 1.0, None)] * 1
        + [("long", f"p{i}", dt.date(2023, 1, 1) + dt.timedelta(days=31 * i), float(i), None) for i in range(5)],
        "series_id string, period string, obs_date date, value double, fetched_at timestamp",
    )
    fb = macro.series_with_fallback(series, dt.date(2025, 3, 15))
    short = fb.where(F.col("series_id") == "short").orderBy("obs_date").collect()
    assert [r.value for r in short] == list(FALLBACK_HISTORY)
    assert short[-1].obs_date == dt.date(2025, 3, 31) and short[0].obs_date == dt.date(2023, 8, 31)
    assert fb.where(F.col("series_id") == "long").count() == 5
    z = {r.series_id: r for r in macro.default_rate_zscore(fb).collect()}["short"]
    assert z.last_value == 2.75 and round(z.mean, 2) == 2.41 and round(z.sd, 2) == 0.16
    assert z.z == pytest.approx(2.055, abs=1e-3) and z.tag == "attention" and z.source == "fallback"


def test_sector_scores_with_defaults(spark):
    snap = spark.createDataFrame(
        [(k, v, "default") for k, v in INDICATOR_DEFAULTS], "indicator string, value double, source string"
    )
    th = spark.createDataFrame([(0, 45.0, 65.0)], "n_points int, p25 double, p75 double")
    got = {r.sector: (r.macro_score, r.level) for r in macro.sector_macro_score(snap, th).collect()}
    assert got["construction"] == (54.1, "neutral")
    assert got["industry"] == (58.1, "neutral")
    assert got["commerce"] == (52.6, "neutral")
    assert got["services"] == (51.6, "neutral")
    assert got["agriculture"] == (62.6, "neutral")


def test_thresholds_need_eight_points(spark):
    def series(n):
        rows = []
        for sid in ("default_pj_total", "policy_rate", "inflation_12m"):
            for i in range(n):
                rows.append((sid, f"{i}", dt.date(2024, 1, 1) + dt.timedelta(days=i), 3.0 + i / 10, None))
        return spark.createDataFrame(rows, "series_id string, period string, obs_date date, value double, fetched_at timestamp")

    seven = macro.macro_thresholds(series(7)).first()
    assert (seven.n_points, seven.p25, seven.p75) == (7, 45.0, 65.0)
    eight = macro.macro_thresholds(series(8)).first()
    assert eight.n_points == 8 and eight.p25 != 45.0


def test_moving_average(spark):
    s = spark.createDataFrame(
        [("a", str(i), dt.date(2024, 1, 1 + i), float(v), None) for i, v in enumerate([1, 2, 3, 4])],
        "series_id string, period string, obs_date date, value double, fetched_at timestamp",
    )
    assert [r.ma3 for r in macro.series_moving_average(s).collect()] == [None, None, 2.0, 3.0]
