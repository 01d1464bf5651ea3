"""Keyed tables, CSV exports, upload parsing and the slip-feed streams."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from receivo.sources import uploads
from receivo.sources.schemas import SLIPS, UPLOAD_LINES


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upload_parsing(spark):
    # made-up upload lines for the test
    header = "\ufeffid_pagador,id_boleto,dt_emissao,dt_vencimento,dt_pagamento,vlr_nominal,vlr_baixa,tipo_baixa,tipo_especie,id_beneficiario,obs\r"
    rows = [
        ("u1", 1, header),
        ("u1", 2, 'P1,S1,2024-01-01,2024-01-31,,100.5,,"Envio para Protesto, cartorio 2",DM,I1,"say ""hi"""\r'),
        ("u1", 3, ""),
        ("u1", 4, "P2,S2,2024-02-30,2024-03-01,2024-03-01,\"9,5\",abc,Pago,DM,I2,"),
        ("u1", 5, "P3,S3,2024-01-01"),
        ("u2", 1, "id_boleto,id_pagador,id_beneficiario,dt_emissao,dt_vencimento,dt_pagamento,vlr_nominal,vlr_baixa,tipo_baixa,tipo_especie"),
        ("u2", 2, "S9,P9,I9,2024-05-01,2024-06-01,2024-06-02,10,10,Pago,NP"),
    ]
    lines = spark.createDataFrame(rows, UPLOAD_LINES)
    acc, rej = uploads.parse_uploads(lines)
    got = {(r.upload_id, r.line_no): r for r in acc.collect()}
    assert set(got) == {("u1", 2), ("u1", 4), ("u2", 2)}
    a = got[("u1", 2)]
    assert (a.slip_id, a.payer_id, a.issuer_id, a.face_value, a.settled_value) == ("S1", "P1", "I1", 100.5, None)
    assert a.settlement_type == "Envio para Protesto, cartorio 2" and a.due_date == dt.date(2024, 1, 31)
    b = got[("u1", 4)]
    assert b.issue_date is None and b.face_value is None and b.settled_value is None
    assert got[("u2", 2)].face_value == 10.0
    assert [(r.line_no, r.reason) for r in rej.collect()] == [(5, "field_count")]


def _slips_rows():
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(12):
        rows.append(
            (f"S{i}", f"P{i % 3}", "I1", "2023-12-01", "2024-01-01", None, 10.0 + i, None if i % 2 else 10.0 + i, "Pago", "DM", base + dt.timedelta(days=i * 10))
        )
    rows.append(rows[0])  # an exact redelivery
    return rows


def _land(rows, folder, name):
    arrow_types = {"string": pa.string(), "double": pa.float64(), "timestamp": pa.timestamp("us")}
    schema = pa.schema([(f.name, arrow_types[f.dataType.typeName()]) for f in SLIPS.fields])
    table = pa.Table.from_pylist([dict(zip(SLIPS.fieldNames(), r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _slip(slip_id, payer, value, day, due="2024-05-01"):
    return (slip_id, payer, "I1", "2024-01-01", due, None, value, None, "Pago", "DM", dt.datetime(2024, 2, day))
