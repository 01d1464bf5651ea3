"""Each job with a reference SQL statement returns the same rows as DuckDB, on the
sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest

from receivo.plans import jobs
from receivo.plans.reference_sql import REFERENCE_SQL

TABLES = ("payers", "slips", "candidates", "industry_names", "macro_payloads", "upload_lines")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    path, duck = folder
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    assert df.columns == [d[0] for d in duck.description]
    assert _rows(got) == _rows(want)
