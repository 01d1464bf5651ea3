"""Row-level operators on the slip history: typing, flags, filters and simple profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.columns import defaulted, iso_date


def typed_slips(slips: DataFrame) -> DataFrame:
    """Slip rows with the three date texts typed (invalid dates become null)."""
    return slips.withColumns(
        {c: iso_date(c) for c in ("issue_date", "due_date", "paid_date")}
    )


def slip_enrich(slips: DataFrame) -> DataFrame:
    """Typed dates, the signed payment delay and the late, unpaid, protested and
    issuer-requested flags of each slip row (a null test gives 0)."""
    t = typed_slips(slips)
    delay = F.date_diff("paid_date", "due_date")
    kind = F.lower(F.col("settlement_type"))
    return t.select(
        "slip_id",
        "payer_id",
        "issue_date",
        "due_date",
        "paid_date",
        delay.alias("delay_days"),
        F.when(delay > 0, 1).otherwise(0).alias("late"),
        F.when(F.col("paid_date").isNull(), 1).otherwise(0).alias("unpaid"),
        F.when(kind.contains("protesto"), 1).otherwise(0).alias("protested"),
        F.when(kind.contains("cedente"), 1).otherwise(0).alias("issuer_requested"),
    )


def with_slip_flags(slips: DataFrame) -> DataFrame:
    """All slip columns plus delay and the five row flags used by the payer aggregation."""
    paid, due = iso_date("paid_date"), iso_date("due_date")
    delay = F.date_diff(paid, due)
    kind = F.lower(F.col("settlement_type"))
    return slips.withColumns(
        {
            "delay_days": delay,
            "late": F.when(delay > 0, 1).otherwise(0),
            "unpaid": F.when(paid.isNull(), 1).otherwise(0),
            "protested": F.when(kind.contains("protesto"), 1).otherwise(0),
            "issuer_requested": F.when(kind.contains("cedente"), 1).otherwise(0),
            "defaulted": defaulted("settled_value", "settlement_type"),
        }
    )


def slip_default_flag(slips: DataFrame) -> DataFrame:
    """Each slip row with `defaulted`: nothing settled and not a commercial cancellation."""
    return slips.select(
        "slip_id",
        "payer_id",
        "settlement_type",
        defaulted("settled_value", "settlement_type").alias("defaulted"),
    )


def issue_date_filter(
    slips: DataFrame, from_date: dt.date | str | None = None, to_date: dt.date | str | None = None
) -> DataFrame:
    """Slip rows issued within the optional inclusive bounds; an active bound drops
    rows without a valid issue date. Columns are returned unchanged."""
    if from_date is None and to_date is None:
        return slips
    issued = iso_date("issue_date")
    cond = issued.isNotNull()
    if from_date is not None:
        cond = cond & (issued >= F.lit(from_date).cast("date"))
    if to_date is not None:
        cond = cond & (issued <= F.lit(to_date).cast("date"))
    return slips.where(cond)


def labels_before_and_since(slips: DataFrame, cut: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Payers with a slip issued before `cut`, and those with one issued on or after it, each
    with `target` 1 when none of the payer's slips of that period defaulted."""
    since = iso_date("issue_date") >= F.lit(cut).cast("date")
    failed = defaulted("settled_value", "settlement_type")
    rows = slips.select("payer_id", since.alias("since"), failed.alias("failed")).where("payer_id is not null and since is not null")
    labels = rows.groupBy("payer_id", "since").agg((1 - F.max("failed")).alias("target")).checkpoint(eager=True)
    return labels.where("not since").drop("since"), labels.where("since").drop("since")


def monthly_volume(slips: DataFrame) -> DataFrame:
    """Slips per issue month 'yyyy-MM', oldest first; invalid dates form a null month, last."""
    return (
        slips.groupBy(F.date_format(iso_date("issue_date"), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_slips"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def settlement_mix(slips: DataFrame) -> DataFrame:
    """Count and share per settlement type exactly as recorded (nulls left out)."""
    counts = (
        slips.where(F.col("settlement_type").isNotNull())
        .groupBy("settlement_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # free text may have very many types, so only their total goes to every task
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select("settlement_type", "n", (F.col("n") / F.col("_total")).alias("share")).orderBy(
        F.desc("n"), "settlement_type"
    )
