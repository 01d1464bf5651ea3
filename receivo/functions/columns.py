"""Scalar column expressions.

Every helper returns a `Column` built from Spark built-ins, so the operators
that use them stay inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from receivo.config import CANCELLATION_TYPES, DEFAULT_SECTOR, RATING_CUTS, SECTOR_RANGES

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """The text as a date when it is a real calendar date written yyyy-MM-dd, else null.

    The pattern pins the layout, so the plain date cast (no formatter) does the
    calendar check: an impossible day such as 2023-02-30 becomes null.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def dmy_date(c) -> Column:
    """The text as a date when it is a real calendar date written dd/MM/yyyy, else null."""
    c = _col(c)
    return F.when(c.rlike(_DMY_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def plain_decimal(c, decimal_comma: bool = False) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null.

    With `decimal_comma`, a comma is read as the decimal point first.
    """
    t = F.trim(_col(c), F.lit(" \t\r\n"))
    if decimal_comma:
        t = F.replace(t, F.lit(","), F.lit("."))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def salted_when_null(c) -> Column:
    """The key itself, or a unique value when it is null.

    A null key never matches in an equi-join, but every null hashes to the same
    shuffle partition; a per-row salt (prefixed with a character no id holds)
    spreads such rows without changing which rows match.
    """
    c = _col(c)
    salt = F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string"))
    return F.when(c.isNotNull(), c).otherwise(salt)


def money_parts(c) -> tuple[Column, Column]:
    """An amount as a decimal of 6 places, and what that leaves out of it as a double."""
    exact = _col(c).try_cast("decimal(28,6)")
    return exact, _col(c) - F.coalesce(exact.cast("double"), F.lit(0.0))


def money_total(exact, rest) -> Column:
    """Sum of amounts whose parts, or the sums of their parts, are in two columns."""
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def money_sum(c) -> Column:
    """Sum of an amount column that does not depend on row order or partitioning.

    Each double is taken to 6 decimals (amounts carry 2) and summed as a
    decimal, so the total is exact; it is returned as a double again. What a
    decimal of 6 places leaves out of an amount, all of it if the amount is too
    large, is summed beside it as doubles.
    """
    return money_total(*money_parts(c))


def clip01(c) -> Column:
    """Bound to 0..1, keeping null as null (least/greatest alone would turn it into a bound)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def clip(c, lo: float, hi: float) -> Column:
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even at `digits` decimals, on the scaled double (as NumPy does)."""
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def rating(score) -> Column:
    """Rating A-E from a 0-1000 score; left-closed bins."""
    s = _col(score)
    expr = None
    for letter, cut in RATING_CUTS:
        expr = F.when(s >= cut, letter) if expr is None else expr.when(s >= cut, letter)
    return F.when(s.isNotNull(), expr.otherwise("E"))


def is_cancellation(settlement_type) -> Column:
    """True when the settlement text is exactly one of the cancellation texts."""
    return F.coalesce(_col(settlement_type).isin(*CANCELLATION_TYPES), F.lit(False))


def defaulted(settled_value, settlement_type) -> Column:
    """1 when nothing was settled and the slip was not a commercial cancellation."""
    nothing = F.coalesce(_col(settled_value), F.lit(0.0)) == 0
    return F.when(nothing & ~is_cancellation(settlement_type), 1).otherwise(0)


def normalised_industry_code(code) -> Column:
    """Raw code without a trailing '.0', with a lost leading zero restored on 6-digit codes."""
    c = F.regexp_replace(_col(code), r"\.0\z", "")
    return F.when(c.rlike(r"^[0-9]{6}\z"), F.concat(F.lit("0"), c)).otherwise(c)


def industry_class(code) -> Column:
    """Formatted class NN.NN-N from a 7-digit industry code; null otherwise."""
    c = normalised_industry_code(code)
    return F.when(
        c.rlike(r"^[0-9]{7}\z"),
        F.concat(F.substring(c, 1, 2), F.lit("."), F.substring(c, 3, 2), F.lit("-"), F.substring(c, 5, 1)),
    )


def sector(industry_class_col) -> Column:
    """Economic sector of a formatted industry class; services when unknown or null."""
    div = F.substring(_col(industry_class_col), 1, 2).try_cast("int")
    expr = None
    for name, lo, hi in SECTOR_RANGES:
        cond = div.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.coalesce(expr, F.lit(DEFAULT_SECTOR))


def verdict(mean_score, pct_ab, pct_fraud, rules) -> Column:
    """First rule whose three bounds hold; any null input gives the last verdict."""
    m, ab, fr = _col(mean_score), _col(pct_ab), _col(pct_fraud)
    expr = None
    for name, min_score, min_ab, max_fraud in rules:
        cond = (m >= min_score) & (ab >= min_ab) & (fr < max_fraud)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.coalesce(expr, F.lit("not_recommended"))
