"""Queries without a SQL statement, checked against plain-Python brute force."""

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from receivo.operators import fraud, graph, registry
from receivo.sources import uploads
from receivo.sources.tables import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_clusters_match_union_find(spark, sf):
    rows = pq.read_table(f"{sf}/slips.parquet", columns=["payer_id", "issuer_id"]).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["payer_id"] is not None:
            find(("p", r["payer_id"]))
            if r["issuer_id"] is not None:
                a, b = find(("p", r["payer_id"])), find(("i", r["issuer_id"]))
                if a != b:
                    parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for nodes in comps.values():
        payer_ids = [n[1] for n in nodes if n[0] == "p"]
        issuers = [n for n in nodes if n[0] == "i"]
        if not payer_ids:
            continue
        smallest = min(payer_ids, key=lambda s: s.encode("utf-8"))
        for p in payer_ids:
            want[p] = (smallest, len(payer_ids), len(issuers))
    got = {r.payer_id: (r.cluster, r.n_payers, r.n_issuers) for r in graph.issuer_payer_clusters(Inputs(spark, sf).slips).collect()}
    assert got == want


def test_approx_distinct_issuers_within_bounds(spark, sf):
    rows = pq.read_table(f"{sf}/slips.parquet", columns=["payer_id", "issuer_id"]).to_pylist()
    exact, counts = {}, {}
    for r in rows:
        counts[r["payer_id"]] = counts.get(r["payer_id"], 0) + 1
        exact.setdefault(r["payer_id"], set())
        if r["issuer_id"] is not None:
            exact[r["payer_id"]].add(r["issuer_id"])
    total = {r["issuer_id"] for r in rows if r["issuer_id"] is not None}
    got = {r.payer_id: (r.n_rows, r.n_issuers) for r in fraud.approx_distinct_issuers(Inputs(spark, sf).slips).collect()}
    assert got[None][0] == len(rows)
    assert abs(got[None][1] - len(total)) <= 0.05 * len(total)
    for p, s in exact.items():
        if p is None:
            continue
        n_rows, est = got[p]
        assert n_rows == counts[p]
        assert est == len(s) if len(s) < 100 else abs(est - len(s)) <= 0.05 * len(s)


def test_approx_cap_rank_within_tolerance(spark, sf):
    vals = {}
    for r in pq.read_table(f"{sf}/payers.parquet", columns=["payer_id", "avg_delay_days"]).to_pylist():
        vals[r["payer_id"]] = r["avg_delay_days"]
    v = sorted(x for x in vals.values() if x is not None)
    r = registry.approx_delay_cap(Inputs(spark, sf).payers).first()
    assert r.n_values == len(v)
    target = 0.99 * (len(v) - 1)
    ok = [j for j, x in enumerate(v) if x == r.p99]
    assert ok and min(abs(j - target) for j in ok) <= 0.001 * len(v) + 1
    assert r.cap == max(1.0, r.p99)


def _parse_uploads(lines):
    # brute force with the csv module: header per upload, BOM and CR stripped
    names = dict(
        id_boleto="slip_id", id_pagador="payer_id", id_beneficiario="issuer_id", dt_emissao="issue_date",
        dt_vencimento="due_date", dt_pagamento="paid_date", vlr_nominal="face_value", vlr_baixa="settled_value",
        tipo_baixa="settlement_type", tipo_especie="doc_type",
    )
    headers, accepted, rejected = {}, {}, set()
    for r in sorted(lines, key=lambda r: (r["upload_id"], r["line_no"])):
        text = r["line"].rstrip("\r").lstrip("\ufeff")
        if r["line_no"] == 1:
            headers[r["upload_id"]] = next(csv.reader(io.StringIO(text)))
            continue
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        head = headers.get(r["upload_id"])
        if head is None or len(fields) != len(head):
            rejected.add((r["upload_id"], r["line_no"]))
            continue
        row = {names[h]: (f if f != "" else None) for h, f in zip(head, fields) if h in names}
        accepted[(r["upload_id"], r["line_no"])] = row
    return accepted, rejected


def test_upload_parsing_matches_csv_module(spark, sf):
    lines = pq.read_table(f"{sf}/upload_lines.parquet").to_pylist()
    want_acc, want_rej = _parse_uploads(lines)
    acc, rej = uploads.parse_uploads(Inputs(spark, sf).upload_lines)
    got_rej = {(r.upload_id, r.line_no) for r in rej.collect()}
    assert got_rej == want_rej
    got = {(r.upload_id, r.line_no): r for r in acc.collect()}
    assert set(got) == set(want_acc)
    for key, row in want_acc.items():
        g = got[key]
        for c in ("slip_id", "payer_id", "issuer_id", "settlement_type", "doc_type"):
            assert getattr(g, c) == row.get(c), (key, c)
        for c in ("face_value", "settled_value"):
            text = row.get(c)
            plain = text is not None and text.strip().lstrip("-").replace(".", "", 1).isdigit() and not text.strip().endswith(".")
            assert getattr(g, c) == (float(text) if plain else None), (key, c, text)


def test_clusters_on_a_long_chain(spark):
    from receivo.sources.schemas import SLIPS

    # a chain P00 - I00 - P01 - I01 - ... - P60, plus one isolated pair
    rows = []
    for k in range(60):
        rows.append((f"S{k}a", f"P{k:02d}", f"I{k:02d}") + (None,) * 8)
        rows.append((f"S{k}b", f"P{k + 1:02d}", f"I{k:02d}") + (None,) * 8)
    rows.append(("Sx", "Q1", "J1") + (None,) * 8)
    got = {r.payer_id: (r.cluster, r.n_payers, r.n_issuers) for r in graph.issuer_payer_clusters(spark.createDataFrame(rows, SLIPS)).collect()}
    assert all(v == ("P00", 61, 60) for k, v in got.items() if k.startswith("P"))
    assert got["Q1"] == ("Q1", 1, 1)
