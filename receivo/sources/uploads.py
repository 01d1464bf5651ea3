"""Parsing of uploaded slip CSV files that landed as one row per raw line.

Each upload's header names its columns (in any order, extra columns
ignored). Lines are split at the commas outside quotes inside the JVM; the header of each upload is joined back to its lines (one row per
upload), so files of any number and size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import UPLOAD_HEADER_MAP
from receivo.functions.columns import iso_date, plain_decimal

# what commas outside double quotes become before a line is split
_FIELD_END = "\u0001,\u0001"
_DATES = ("issue_date", "due_date", "paid_date")
_NUMBERS = ("face_value", "settled_value")


def _clean_line(line):
    # trailing carriage returns and a leading byte-order mark are transport noise
    return F.regexp_replace(F.regexp_replace(line, r"\r+$", ""), r"^\x{FEFF}", "")


def _fields(text):
    """Split on unquoted commas, then unquote each field (doubled quotes become one)."""
    # every other stretch between quotes is outside them; this takes one pass, however many there are
    outside = lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part)
    raw = F.split(F.array_join(F.transform(F.split(text, '"', -1), outside), '"'), _FIELD_END, -1)

    def unquote(f):
        quoted = f.rlike(r'^".*"$')
        inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): typed slip rows per accepted line, and rejected lines with
    upload_id, line_no, the raw line and a reason."""
    cleaned = lines.withColumn("text", _clean_line(F.col("line")))
    headers = cleaned.where(F.col("line_no") == 1).select("upload_id", _fields(F.col("text")).alias("header"))
    body = cleaned.where((F.col("line_no") > 1) & (F.col("text") != ""))
    parsed = body.join(headers, "upload_id", "left").withColumn("fields", _fields(F.col("text")))
    ok = F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    rejected = parsed.where(~ok).select(
        "upload_id",
        "line_no",
        "line",
        F.when(F.col("header").isNull(), "no_header").otherwise("field_count").alias("reason"),
    )
    accepted = parsed.where(ok)
    cols = {}
    for source, target in UPLOAD_HEADER_MAP:
        idx = F.array_position("header", F.lit(source)).cast("int")
        value = F.when(idx > 0, F.try_element_at("fields", idx))
        cols[target] = F.when(value != "", value)
    typed = accepted.select("upload_id", "line_no", *[cols[t].alias(t) for _, t in UPLOAD_HEADER_MAP])
    typed = typed.withColumns({c: iso_date(c) for c in _DATES}).withColumns(
        {c: plain_decimal(c) for c in _NUMBERS}
    )
    return typed, rejected


def upload_summary(lines: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per upload."""
    a = accepted.groupBy("upload_id").agg(F.count(F.lit(1)).alias("accepted"))
    r = rejected.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rejected"))
    ids = lines.select("upload_id").distinct()
    return ids.join(a, "upload_id", "left").join(r, "upload_id", "left").select(
        "upload_id",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
