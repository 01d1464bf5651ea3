"""Registry joined with the slip history: master table, labels, scored payers, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, RiskConfig
from receivo.operators.fraud import FEATURE_COLUMNS, payer_activity
from receivo.operators.ranking import top_ranked
from receivo.operators.registry import payer_filter, registry, with_score
from receivo.operators.slips import issue_date_filter
from receivo.sources.schemas import PAYERS

REGISTRY_COLUMNS = tuple(f.name for f in PAYERS.fields)


def _with_activity(payers: DataFrame, slips: DataFrame, cfg: RiskConfig) -> DataFrame:
    return with_activity(payers, payer_activity(slips, cfg))


def with_activity(payers: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct registry rows left-joined to the per-payer slip aggregate, with the label.

    Both sides are payer-sized and keyed by payer_id, so this is one
    co-partitioned join; unregistered payers drop out here.
    """
    defaults = F.coalesce(F.col("n_defaults"), F.lit(0)).cast("bigint")
    joined = registry(payers).join(activity.withColumn("_has_slips", F.lit(1)), "payer_id", "left")
    return joined.withColumns(
        {"no_history": F.when(F.col("_has_slips").isNull(), 1).otherwise(0), "n_defaults": defaults, "target": F.when(defaults == 0, 1).otherwise(0)}
    ).drop("_has_slips")


def payer_label(payers: DataFrame, slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Good (1) when none of the payer's slips defaulted, which includes payers without slips."""
    return _with_activity(payers, slips, cfg).select("payer_id", "n_defaults", "target")


def payer_master(payers: DataFrame, slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registry columns, slip features and the duplicate profile, one row per registered
    payer; feature and fraud columns stay null for payers without history."""
    joined = _with_activity(payers, slips, cfg)
    return joined.select(
        *REGISTRY_COLUMNS, *FEATURE_COLUMNS, "dup_share", "n_issuers", "fraud_flag", "no_history"
    )


def master_with_label(payers: DataFrame, slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The master table plus n_defaults and target, from the same single aggregation."""
    return _with_activity(payers, slips, cfg).select(
        *REGISTRY_COLUMNS,
        *FEATURE_COLUMNS,
        "dup_share",
        "n_issuers",
        "fraud_flag",
        "reason",
        "n_dup_any",
        "no_history",
        "n_defaults",
        "target",
    )


def scored_master(payers: DataFrame, slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Master table with label, score and rating: the wide per-payer table of a run."""
    return with_score(master_with_label(payers, slips, cfg), cfg)


SCORED_COLUMNS = (
    "payer_id",
    "state",
    "industry_code",
    "no_history",
    "n_slips",
    "n_issuers",
    "dup_share",
    "fraud_flag",
    "target",
    "score",
    "rating",
)


def scored_payers(payers: DataFrame, slips: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per registered payer: history status, slip counts, duplicate share,
    fraud flag, label, score and rating."""
    return scored_master(payers, slips, cfg).select(*SCORED_COLUMNS)


class TooFewPayers(ValueError):
    """Raised when filters leave fewer payers than an analysis needs."""


def active_payers(
    payers: DataFrame,
    slips: DataFrame,
    pattern: str | None = None,
    states: list[str] | None = None,
    industries: list[str] | None = None,
    from_date=None,
    to_date=None,
    min_payers: int = DEFAULT_CONFIG.min_payers,
) -> DataFrame:
    """Filtered payers that still have a slip in the date range, with their slip count
    there. Raises `TooFewPayers` when fewer than `min_payers` remain."""
    chosen = payer_filter(payers, pattern, states, industries).select("payer_id")
    kept = issue_date_filter(slips, from_date, to_date)
    counts = kept.where(F.col("payer_id").isNotNull()).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("n_filtered_slips")
    )
    how = "inner" if (from_date is not None or to_date is not None) else "left"
    out = chosen.join(counts, "payer_id", how).select(
        "payer_id", F.coalesce(F.col("n_filtered_slips"), F.lit(0)).cast("bigint").alias("n_filtered_slips")
    )
    # the guard reads at most min_payers rows
    found = out.limit(min_payers).count()
    if found < min_payers:
        raise TooFewPayers(f"only {found} payers remain after filtering; at least {min_payers} are needed")
    return out


def payer_ranking(
    scored: DataFrame,
    pattern: str | None = None,
    states: list[str] | None = None,
    industries: list[str] | None = None,
    ratings: list[str] | None = None,
    score_range: tuple[int, int] | None = None,
    n: int = DEFAULT_CONFIG.ranking_size,
) -> DataFrame:
    """Top `n` scored payers under optional filters, without rescoring."""
    out = scored
    if pattern is not None:
        out = out.where(F.col("payer_id").rlike("(?i)" + pattern.strip()))
    if states is not None:
        out = out.where(F.col("state").isin(list(states)))
    if industries is not None:
        out = out.where(F.col("industry_code").isin(list(industries)))
    if ratings is not None:
        out = out.where(F.col("rating").isin(list(ratings)))
    if score_range is not None:
        out = out.where(F.col("score").between(score_range[0], score_range[1]))
    return top_ranked(out, [F.desc("score"), F.asc("payer_id")], n).select(
        "rank", "payer_id", "state", "industry_code", "score", "rating", "target"
    )
