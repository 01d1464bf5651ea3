"""Column expressions shared by the operators; all are Spark built-ins."""

from receivo.functions.columns import (
    clip01,
    industry_class,
    is_cancellation,
    iso_date,
    plain_decimal,
    rating,
    round_half_even,
    sector,
)

__all__ = [
    "clip01",
    "industry_class",
    "is_cancellation",
    "iso_date",
    "plain_decimal",
    "rating",
    "round_half_even",
    "sector",
]
