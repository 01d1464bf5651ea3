"""Duplicate-slip detection and the per-payer activity profile.

Duplicates are flagged, never removed. A slip id repeated anywhere, or a
content key (payer, issuer, face value, due date) repeated under different
ids, marks every row of its group. Both marks are computed as an aggregate of
the repeated keys joined back to the slips: the aggregate is partial
(map-side) and tiny when duplicates are rare, so adaptive execution can
broadcast it and the slip table is not shuffled for the join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, RiskConfig
from receivo.functions.columns import iso_date, money_parts, money_sum, money_total, round_half_even, salted_when_null
from receivo.operators.slips import with_slip_flags

CONTENT_KEY = ("payer_id", "issuer_id", "face_value", "due_day")


def duplicate_marks(slips: DataFrame) -> DataFrame:
    """All slip columns plus `due_day` (typed due date) and the dup_id, dup_content
    and dup_any flags. One row per input row, repeats included."""
    s = slips.withColumn("due_day", iso_date("due_date"))
    has_id = F.col("slip_id").isNotNull()
    repeated_ids = (
        s.where(has_id)
        .groupBy("slip_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("slip_id", F.lit(1).alias("_dup_id"))
    )
    key_ok = has_id
    for k in CONTENT_KEY:
        key_ok = key_ok & F.col(k).isNotNull()
    repeated_content = (
        s.where(key_ok)
        .groupBy(*CONTENT_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*CONTENT_KEY, F.lit(1).alias("_dup_content"))
    )
    # A row whose key has a null part cannot match ("null gives 0"); its join key is
    # salted so that many such rows do not pile up in one shuffle partition.
    complete = F.lit(True)
    for k in CONTENT_KEY:
        complete = complete & F.col(k).isNotNull()
    keyed = s.withColumns(
        {"_id_key": salted_when_null("slip_id"), "_payer_key": salted_when_null(F.when(complete, F.col("payer_id")))}
    )
    ids = repeated_ids.withColumnRenamed("slip_id", "_id_key")
    content = repeated_content.withColumnRenamed("payer_id", "_payer_key")
    content_key = ["_payer_key", "issuer_id", "face_value", "due_day"]
    marked = keyed.join(ids, "_id_key", "left").join(content, content_key, "left")
    dup_id = F.coalesce(F.col("_dup_id"), F.lit(0))
    dup_content = F.coalesce(F.col("_dup_content"), F.lit(0))
    return marked.withColumns(
        {"dup_id": dup_id, "dup_content": dup_content, "dup_any": F.greatest(dup_id, dup_content)}
    ).drop("_dup_id", "_dup_content", "_id_key", "_payer_key")


def duplicate_marks_view(slips: DataFrame) -> DataFrame:
    """The marked slip table as exported: ids, value, due date text and the three flags."""
    return duplicate_marks(slips).select(
        "slip_id", "payer_id", "issuer_id", "face_value", "due_date", "dup_id", "dup_content", "dup_any"
    )


def duplicate_groups(slips: DataFrame) -> DataFrame:
    """One row per repeated slip id (kind 'id') and per repeated content key
    (kind 'content') with its occurrences; a slip can sit in both kinds."""
    s = slips.withColumn("due_day", iso_date("due_date"))
    by_id = (
        s.where(F.col("slip_id").isNotNull())
        .groupBy("slip_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            # the smallest (payer, value) pair, nulls last in both parts
            F.min(
                F.struct(
                    F.col("payer_id").isNull().alias("pn"),
                    F.col("payer_id").alias("p"),
                    F.col("face_value").isNull().alias("vn"),
                    F.col("face_value").alias("v"),
                )
            ).alias("_first"),
        )
        .where(F.col("occurrences") > 1)
        .select(
            F.lit("id").alias("kind"),
            "slip_id",
            F.col("_first.p").alias("payer_id"),
            F.lit(None).cast("string").alias("issuer_id"),
            F.lit(None).cast("date").alias("due_date"),
            F.col("_first.v").alias("face_value"),
            "occurrences",
        )
    )
    key_ok = F.col("slip_id").isNotNull()
    for k in CONTENT_KEY:
        key_ok = key_ok & F.col(k).isNotNull()
    by_content = (
        s.where(key_ok)
        .groupBy(*CONTENT_KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit("content").alias("kind"),
            F.lit(None).cast("string").alias("slip_id"),
            "payer_id",
            "issuer_id",
            F.col("due_day").alias("due_date"),
            "face_value",
            "occurrences",
        )
    )
    return by_id.unionByName(by_content)


def top_duplicate_groups(slips: DataFrame, n: int = 20) -> DataFrame:
    """The `n` duplicate groups with the most occurrences, ranked."""
    order = [
        F.desc("occurrences"),
        F.asc_nulls_last("kind"),
        F.asc_nulls_last("slip_id"),
        F.asc_nulls_last("payer_id"),
        F.asc_nulls_last("due_date"),
        F.asc_nulls_last("face_value"),
    ]
    top = duplicate_groups(slips).orderBy(*order).limit(n)
    # the window runs on at most n rows
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "kind",
        "slip_id",
        "payer_id",
        "due_date",
        "face_value",
        "occurrences",
    )


def _suspect_rules(cfg: RiskConfig) -> tuple[Column, Column]:
    """Whether a payer's duplicate share, and its number of issuers, reach their thresholds."""
    share = F.coalesce(F.try_divide(F.col("n_dup_any"), F.col("n_slips")), F.lit(0.0))
    return share >= F.lit(cfg.dup_share_threshold), F.col("n_issuers") >= F.lit(cfg.issuer_threshold)


def payer_activity(slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One aggregation per non-null payer over its slip rows: payment features,
    duplicate counts, issuer count, fraud flag and default count.

    Fusing what would otherwise be three group-bys on payer_id means the slip
    table is shuffled (after map-side partial aggregation) once.
    """
    marked = with_slip_flags(duplicate_marks(slips)).where(F.col("payer_id").isNotNull())
    agg = marked.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("slip_id").alias("n_slips"),
        F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("face_total"),
        F.coalesce(money_sum("settled_value"), F.lit(0.0)).alias("settled_total"),
        F.avg("delay_days").alias("avg_delay"),
        F.max("delay_days").alias("max_delay"),
        F.avg("late").alias("late_rate"),
        F.avg("unpaid").alias("unpaid_rate"),
        F.avg("protested").alias("protest_rate"),
        F.avg("issuer_requested").alias("issuer_request_rate"),
        F.count_distinct("doc_type").alias("n_doc_types"),
        F.sum("dup_id").cast("bigint").alias("n_dup_id"),
        F.sum("dup_content").cast("bigint").alias("n_dup_content"),
        F.sum("dup_any").cast("bigint").alias("n_dup_any"),
        F.count_distinct("issuer_id").alias("n_issuers"),
        F.sum("defaulted").cast("bigint").alias("n_defaults"),
    )
    face, settled = F.col("face_total"), F.col("settled_total")
    recovery = (
        F.when(face == 0, F.when(settled > 0, 1.0))
        .otherwise(F.least(F.greatest(F.try_divide(settled, face), F.lit(0.0)), F.lit(1.0)))
    )
    dup_share = F.coalesce(F.try_divide(F.col("n_dup_any"), F.col("n_slips")), F.lit(0.0))
    share_rule, issuer_rule = _suspect_rules(cfg)
    return (
        agg.withColumn("recovery", recovery)
        .withColumn("dup_share", dup_share)
        .withColumn("fraud_flag", F.when(share_rule | issuer_rule, 1).otherwise(0))
        .withColumn(
            "reason",
            F.when(share_rule & issuer_rule, "both")
            .when(share_rule, "duplicates")
            .when(issuer_rule, "many_issuers")
            .otherwise(""),
        )
    )


FEATURE_COLUMNS = (
    "n_slips",
    "face_total",
    "settled_total",
    "avg_delay",
    "max_delay",
    "late_rate",
    "unpaid_rate",
    "protest_rate",
    "issuer_request_rate",
    "n_doc_types",
    "recovery",
)

PROFILE_COLUMNS = (
    "n_slips",
    "n_dup_id",
    "n_dup_content",
    "n_dup_any",
    "n_issuers",
    "dup_share",
    "fraud_flag",
    "reason",
)


def payer_features(slips: DataFrame) -> DataFrame:
    """Per-payer counts, value totals, delay statistics, flag rates, document variety and recovery."""
    return payer_activity(slips).select("payer_id", *FEATURE_COLUMNS)


def payer_duplicate_profile(slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payer: slips, duplicate counts, distinct issuers, duplicate share and the suspect flag."""
    return payer_activity(slips, cfg).select("payer_id", *PROFILE_COLUMNS)


def fraud_stats(slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row summary of duplicate detection over a slip table.

    The marks are computed once and counted per payer and issuer; that table is
    then rolled up to payers and to issuers in one pass.
    """
    counts = ["n_rows", "n_slips", "n_dup_id", "n_dup_content", "n_dup_any"]
    pairs = duplicate_marks(slips).groupBy("payer_id", "issuer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("slip_id").alias("n_slips"),
        *(F.sum(c).alias(f"n_{c}") for c in ("dup_id", "dup_content", "dup_any")),
    )
    payer, issuer = F.col("payer_id"), F.col("issuer_id")
    sides = pairs.groupingSets([[payer], [issuer]], payer, issuer).agg(
        (F.grouping("payer_id") == 0).alias("is_payer"), F.count("issuer_id").alias("n_issuers"), *(F.sum(c).alias(c) for c in counts)
    )
    share_rule, issuer_rule = _suspect_rules(cfg)
    is_payer = F.col("is_payer")
    known = is_payer & payer.isNotNull()
    rows = sides.agg(
        *(F.coalesce(F.sum(F.when(is_payer, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.count_if(known & (share_rule | issuer_rule)).alias("n_suspects"),
        F.count_if(known).alias("n_payers"),
        F.count_if(~is_payer & issuer.isNotNull() & (F.col("n_dup_any") > 0)).alias("n_issuers_involved"),
    )
    dup_pct = F.coalesce(
        round_half_even(F.try_divide(100.0 * F.col("n_dup_any"), F.col("n_rows")), 2), F.lit(0.0)
    )
    return rows.select(
        "n_rows",
        "n_dup_id",
        "n_dup_content",
        "n_dup_any",
        dup_pct.alias("dup_pct"),
        "n_suspects",
        "n_payers",
        "n_issuers_involved",
        F.lit(float(cfg.dup_share_threshold)).alias("share_threshold"),
        F.lit(int(cfg.issuer_threshold)).alias("issuer_threshold"),
    )


def top_duplicate_payers(slips: DataFrame, n: int = 15, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The `n` payers with the highest duplicate share among those with any duplicate."""
    order = [F.desc("dup_share"), F.asc("payer_id")]
    top = payer_duplicate_profile(slips, cfg).where(F.col("dup_share") > 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "payer_id",
        "dup_share",
        "n_dup_any",
        "n_slips",
        "fraud_flag",
    )


def suspect_list(slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every suspect payer by duplicate share, ranked; no limit.

    The rank comes from a range-partitioned global sort: rows are numbered
    inside each sorted partition and offset by the sizes of the earlier ones.
    """
    from receivo.operators.ranking import ranked

    suspects = payer_duplicate_profile(slips, cfg).where(F.col("fraud_flag") == 1)
    return ranked(suspects, [F.desc("dup_share"), F.asc("payer_id")]).select(
        "rank", "payer_id", "n_slips", "n_dup_any", "dup_share", "n_issuers", "reason"
    )


def issuer_risk_summary(slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per issuer: slips, distinct payers, defaulted and duplicated slips, face total
    and the number of its payers that are suspects.

    The slips are aggregated once per payer and issuer. That table is
    checkpointed, since it gives the suspects as well as the issuers' figures.
    """
    exact, rest = money_parts("face_value")
    pairs = with_slip_flags(duplicate_marks(slips)).groupBy("issuer_id", "payer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("slip_id").alias("n_slips"),
        F.sum("defaulted").alias("n_defaulted"),
        F.sum("dup_any").alias("n_dup_any"),
        F.sum(exact).alias("exact"),
        F.sum(rest).alias("rest"),
    )
    pairs = pairs.checkpoint(eager=True)
    per_payer = pairs.where(F.col("payer_id").isNotNull()).groupBy("payer_id").agg(
        F.sum("n_slips").alias("n_slips"), F.sum("n_dup_any").alias("n_dup_any"), F.count("issuer_id").alias("n_issuers")
    )
    share_rule, issuer_rule = _suspect_rules(cfg)
    suspects = per_payer.where(share_rule | issuer_rule).select("payer_id", F.lit(1).alias("_suspect"))
    per_issuer = pairs.where(F.col("issuer_id").isNotNull()).join(suspects, "payer_id", "left").groupBy("issuer_id")
    return per_issuer.agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("payer_id").alias("n_payers"),
        F.sum("n_defaulted").cast("bigint").alias("n_defaulted"),
        F.sum("n_dup_any").cast("bigint").alias("n_duplicated"),
        F.coalesce(money_total("exact", "rest"), F.lit(0.0)).alias("face_total"),
        F.count("_suspect").alias("n_suspect_payers"),
    )


def approx_distinct_issuers(slips: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct issuers per payer and over the whole table, from mergeable
    HLL sketches: one sketch per payer, and their union for the total row
    (payer_id null). Sketches are a few KB each whatever the payer's size."""
    per_payer = slips.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("issuer_id", lg_config_k).alias("sketch"),
    )
    total = per_payer.agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    ).select(F.lit(None).cast("string").alias("payer_id"), "n_rows", "sketch")
    both = per_payer.where(F.col("payer_id").isNotNull()).unionByName(total)
    return both.select(
        "payer_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("n_issuers"),
    )
