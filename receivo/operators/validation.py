"""Load-time validation of the registry and the slip history.

Each row check is a boolean column; one pass counts failures per check, and
the failing rows are exploded into (row, check) pairs for a quarantine table.
Repeated rows are counted per group by an aggregation, not numbered by a
window, so a group of copies of any size never lands in one task. Rows are
flagged, never dropped, because duplicate detection must see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import MODEL_FEATURES
from receivo.functions.columns import iso_date, salted_when_null
from receivo.operators.registry import registry

REGISTRY_CHECKS = (
    "repeated_row",
    "state_malformed",
    "code_malformed",
    "liquidity_out_of_range",
    "score_out_of_range",
    "missing_features",
)

SLIP_CHECKS = (
    "null_slip_id",
    "null_payer",
    "unregistered_payer",
    "bad_issue_date",
    "bad_due_date",
    "bad_paid_date",
    "due_before_issue",
    "bad_face_value",
    "exact_redelivery",
)


def _outside(cols, lo, hi):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    return cond


ROW_REGISTRY_CHECKS = REGISTRY_CHECKS[1:]
ROW_SLIP_CHECKS = SLIP_CHECKS[:-1]


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key held by more than one row, with `n_rows` = copies beyond the first.

    The copies are counted by a (map-side partial) aggregation, so even a key
    repeated on a third of all rows is never gathered in one task.
    """
    others = [c for c in df.columns if c not in keys]
    groups = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("_n"))
    return groups.where(F.col("_n") > 1).select(*df.columns, (F.col("_n") - 1).alias("n_rows"))


def registry_checks(payers: DataFrame) -> DataFrame:
    """Registry rows with one boolean column per row check (repeats are counted apart)."""
    missing = F.lit(False)
    for c in MODEL_FEATURES:
        missing = missing | F.col(c).isNull()
    return payers.withColumns(
        {
            "state_malformed": F.coalesce(~F.col("state").rlike(r"^[A-Z]{2}\z"), F.lit(False)),
            "code_malformed": F.coalesce(~F.col("industry_code").rlike(r"^[0-9]{7}\z"), F.lit(False)),
            "liquidity_out_of_range": _outside(
                ["payer_liquidity_1m", "late_6_15d_share", "issuer_liquidity_1m", "liquidity_3m"], 0.0, 1.0
            ),
            "score_out_of_range": _outside(["materiality_trend", "quantity_score", "materiality_score"], 0.0, 1000.0),
            "missing_features": missing,
        }
    )


def _counts(flagged: DataFrame, checks, repeats: DataFrame, repeat_check: str) -> DataFrame:
    row = flagged.agg(*[F.count_if(F.col(c)).alias(c) for c in checks])
    per_row = row.unpivot([], list(checks), "check_name", "n_rows")
    copies = repeats.agg(F.lit(repeat_check).alias("check_name"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
    return per_row.unionByName(copies).select("check_name", F.col("n_rows").cast("bigint").alias("n_rows"))


def _quarantine(flagged: DataFrame, checks, keep, repeats: DataFrame, repeat_check: str) -> DataFrame:
    """Failing rows, one per (row, check) with n_rows 1, and each repeated group once
    with its number of extra copies."""
    names = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks]), lambda x: x.isNotNull())
    per_row = (
        flagged.select(*keep, names.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(*keep, F.explode("_failed").alias("check_name"), F.lit(1).cast("bigint").alias("n_rows"))
    )
    copies = repeats.select(*keep, F.lit(repeat_check).alias("check_name"), F.col("n_rows").cast("bigint"))
    return per_row.unionByName(copies)


def quarantined_counts(quarantine: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """Failing rows per check from a written quarantine; checks without one have 0."""
    counts = quarantine.groupBy("check_name").agg(F.sum("n_rows").alias("n_rows"))
    every = quarantine.sparkSession.createDataFrame([(c,) for c in checks], "check_name string")
    return every.join(counts, "check_name", "left").select("check_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def registry_validation(payers: DataFrame) -> DataFrame:
    """Rows failing each registry check, repeats included; every check listed."""
    return _counts(registry_checks(payers), ROW_REGISTRY_CHECKS, _repeats(payers, ["payer_id"]), "repeated_row")


def registry_quarantine(payers: DataFrame) -> DataFrame:
    """Failing registry rows with their check, and repeated payer rows with their copy count."""
    return _quarantine(
        registry_checks(payers), ROW_REGISTRY_CHECKS, payers.columns, _repeats(payers, ["payer_id"]), "repeated_row"
    )


def clean_registry(payers: DataFrame) -> DataFrame:
    """One row per payer_id; the score handles missing and out-of-range values itself."""
    return registry(payers)


def slip_checks(slips: DataFrame, payers: DataFrame) -> DataFrame:
    """Slip rows with one boolean column per check."""
    known = registry(payers).select(F.col("payer_id").alias("_key"), F.lit(True).alias("_known"))
    issue, due, paid = iso_date("issue_date"), iso_date("due_date"), iso_date("paid_date")
    # null payers match nothing; their salted key keeps them off a single partition
    j = slips.withColumn("_key", salted_when_null("payer_id")).join(known, "_key", "left").drop("_key")
    return j.withColumns(
        {
            "null_slip_id": F.col("slip_id").isNull(),
            "null_payer": F.col("payer_id").isNull(),
            "unregistered_payer": F.col("payer_id").isNotNull() & F.col("_known").isNull(),
            "bad_issue_date": issue.isNull(),
            "bad_due_date": due.isNull(),
            "bad_paid_date": F.col("paid_date").isNotNull() & paid.isNull(),
            "due_before_issue": F.coalesce(due < issue, F.lit(False)),
            "bad_face_value": F.coalesce(F.col("face_value") <= 0, F.lit(True)),
        }
    ).drop("_known")


def slip_validation(slips: DataFrame, payers: DataFrame) -> DataFrame:
    """Slip rows failing each check, repeats included; every check listed."""
    return _counts(slip_checks(slips, payers), ROW_SLIP_CHECKS, _repeats(slips, slips.columns), "exact_redelivery")


def slip_quarantine(slips: DataFrame, payers: DataFrame) -> DataFrame:
    """Failing slip rows with their checks, and exactly redelivered rows with their copy count."""
    return _quarantine(
        slip_checks(slips, payers), ROW_SLIP_CHECKS, slips.columns, _repeats(slips, slips.columns), "exact_redelivery"
    )
