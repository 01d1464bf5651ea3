"""CSV files with different headers, line breaks in fields and malformed records. All records are made up."""

import os
import tempfile

import pytest

from receivo.plans import jobs


def written(**files):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv ", dir="/tmp"), "in")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name.replace('_', '.')}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_assessment_from_csv_files(spark):
    folder = written(**{
        "payers/a_csv": "id_cnpj,uf,sacado_indice_liquidez_1m\n01,SP,0.9\n02,RJ,0.1\n03,MG,\n",
        "slips/a_csv": "id_boleto,id_pagador,id_beneficiario,dt_emissao,dt_vencimento,vlr_nominal,vlr_baixa,tipo_baixa\n"
        's1,01,i1,2024-01-01,2024-02-01,100,100,"Pago,\nno prazo"\ns2,02,i1,2024-01-01,2024-02-01,50,,\n',
        "slips/b_csv": "vlr_nominal,id_pagador,id_boleto\n70,02,s3\n1\n",
        "candidates/a_csv": "slip_id,payer_id,face_value\nc1,01,10.5\nc2,01,1\nc3,99,7\n",
    })
    got = {r.payer_id: r for r in jobs.csv_assessment(spark, folder).collect()}
    assert {k: (r.n_slips, r.target, r.no_history, r.exposure) for k, r in got.items()} == {
        "01": (1, 1, 0, 11.5), "02": (2, 0, 0, None), "03": (None, 1, 1, None)
    }
