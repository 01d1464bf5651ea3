"""Fixed schemas of the input tables; nothing is inferred."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


PAYERS = _schema(
    ("payer_id", StringType()),
    ("state", StringType()),
    ("industry_code", StringType()),
    ("payer_liquidity_1m", DoubleType()),
    ("materiality_trend", DoubleType()),
    ("quantity_score", DoubleType()),
    ("materiality_score", DoubleType()),
    ("late_6_15d_share", DoubleType()),
    ("avg_delay_days", DoubleType()),
    ("issuer_liquidity_1m", DoubleType()),
    ("liquidity_3m", DoubleType()),
)

# Slip history as delivered: dates are text, typed by the operators.
SLIPS = _schema(
    ("slip_id", StringType()),
    ("payer_id", StringType()),
    ("issuer_id", StringType()),
    ("issue_date", StringType()),
    ("due_date", StringType()),
    ("paid_date", StringType()),
    ("face_value", DoubleType()),
    ("settled_value", DoubleType()),
    ("settlement_type", StringType()),
    ("doc_type", StringType()),
    ("received_at", TimestampType()),
)

TYPED_SLIPS = _schema(
    ("slip_id", StringType()),
    ("payer_id", StringType()),
    ("issuer_id", StringType()),
    ("issue_date", DateType()),
    ("due_date", DateType()),
    ("paid_date", DateType()),
    ("face_value", DoubleType()),
    ("settled_value", DoubleType()),
    ("settlement_type", StringType()),
    ("doc_type", StringType()),
    ("received_at", TimestampType()),
)

CANDIDATES = _schema(
    ("slip_id", StringType()),
    ("payer_id", StringType()),
    ("issuer_id", StringType()),
    ("issue_date", StringType()),
    ("due_date", StringType()),
    ("face_value", DoubleType()),
)

UPLOAD_LINES = _schema(
    ("upload_id", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

INDUSTRY_NAMES = _schema(
    ("industry_class", StringType()),
    ("industry_name", StringType()),
)

MACRO_PAYLOADS = _schema(
    ("series_id", StringType()),
    ("service", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SERIES = _schema(
    ("series_id", StringType()),
    ("period", StringType()),
    ("obs_date", DateType()),
    ("value", DoubleType()),
    ("fetched_at", TimestampType()),
)
