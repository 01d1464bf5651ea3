"""Operators on the payer registry: de-duplication, filters, score, industry class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, RiskConfig
from receivo.functions.columns import clip01, industry_class, rating, sector
from receivo.functions.quantiles import exact_percentile
from receivo.operators.ranking import top_ranked


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies, so any of them will do.

    A plain aggregation (partial, map-side) rather than a subset de-duplication,
    which Spark 4.1 cannot plan under a later `exceptAll`.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def registry(payers: DataFrame) -> DataFrame:
    """One row per payer_id; repeated registry rows are copies of each other."""
    return one_row_per(payers, ["payer_id"])


def payer_filter(
    payers: DataFrame,
    pattern: str | None = None,
    states: list[str] | None = None,
    industries: list[str] | None = None,
) -> DataFrame:
    """Registry payers passing every given test: a trimmed, lower-cased regular
    expression found in the lower-cased id; state and industry code in lists,
    compared exactly as stored."""
    out = registry(payers)
    if pattern is not None:
        out = out.where(F.lower("payer_id").rlike(pattern.strip().lower()))
    if states is not None:
        out = out.where(F.col("state").isin(list(states)))
    if industries is not None:
        out = out.where(F.col("industry_code").isin(list(industries)))
    return out


def delay_cap(reg: DataFrame, quantile: float = 0.99) -> DataFrame:
    """One row: `cap` = max(1, interpolated quantile of avg_delay_days), 1 when all are null."""
    return exact_percentile(reg, "avg_delay_days", quantile).select(
        F.greatest(F.col("q"), F.lit(1.0)).alias("cap")
    )


def score_column(cap, cfg: RiskConfig = DEFAULT_CONFIG):
    """The weighted 0-1000 score of one registry row, given the delay cap column."""
    w = cfg.weights
    cap = F.col(cap) if isinstance(cap, str) else cap
    raw = (
        F.lit(w.liquidity) * clip01(F.coalesce("payer_liquidity_1m", F.lit(0.0)))
        + F.lit(w.materiality) * clip01(F.coalesce("materiality_score", F.lit(0.0)) / 1000.0)
        + F.lit(w.quantity) * clip01(F.coalesce("quantity_score", F.lit(0.0)) / 1000.0)
        + F.lit(w.delay) * (1.0 - clip01(F.coalesce("avg_delay_days", cap) / cap))
        + F.lit(w.late_share) * (1.0 - clip01(F.coalesce("late_6_15d_share", F.lit(0.0))))
    )
    return F.rint(F.lit(1000.0) * raw).cast("int")


def with_score(reg: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registry rows with `score` and `rating`. The delay cap is one scalar
    aggregate joined back as a single broadcast row."""
    cap = delay_cap(reg, cfg.delay_quantile)
    scored = reg.crossJoin(F.broadcast(cap)).withColumn("score", score_column("cap", cfg)).drop("cap")
    return scored.withColumn("rating", rating("score"))


def credit_score(payers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score and rating of every distinct registry payer."""
    return with_score(registry(payers), cfg).select("payer_id", "score", "rating")


def industry_classify(payers: DataFrame) -> DataFrame:
    """Formatted industry class and economic sector of every distinct registry payer."""
    return registry(payers).select(
        "payer_id",
        "industry_code",
        industry_class("industry_code").alias("industry_class"),
    ).withColumn("sector", sector("industry_class"))


def industry_name_lookup(payers: DataFrame, names: DataFrame) -> DataFrame:
    """Name of each industry class used by payers, 'not identified' when the lookup
    lacks it, and a short form of at most 45 characters plus an ellipsis."""
    classes = industry_classify(payers).where(F.col("industry_class").isNotNull()).select("industry_class").distinct()
    # one row per class in the lookup; adaptive execution broadcasts it while it is small
    named = classes.join(names.select("industry_class", "industry_name"), "industry_class", "left")
    name = F.coalesce(F.col("industry_name"), F.lit("not identified"))
    short = F.when(F.char_length(name) <= 45, name).otherwise(F.concat(F.substring(name, 1, 45), F.lit("…")))
    return named.select("industry_class", name.alias("industry_name"), short.alias("short_name"))


def filter_options(payers: DataFrame) -> DataFrame:
    """Sorted distinct states and industry codes, numbered per field from 1."""
    from pyspark.sql import Window

    reg = registry(payers)
    values = (
        reg.select(F.lit("state").alias("field"), F.col("state").alias("value"))
        .unionByName(reg.select(F.lit("industry_code").alias("field"), F.col("industry_code").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # binary string order: compare the UTF-8 bytes
    w = Window.partitionBy("field").orderBy(F.encode("value", "UTF-8"))
    return values.select("field", F.row_number().over(w).cast("int").alias("position"), "value")


def top_states(payers: DataFrame, n: int = 15) -> DataFrame:
    """The `n` states with the most registered payers, ties by state."""
    counts = (
        registry(payers).where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("n_payers"))
    )
    return top_ranked(counts, [F.desc("n_payers"), F.asc("state")], n).select("rank", "state", "n_payers")


def score_by_state(payers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean credit score per state exactly as stored, highest first."""
    scored = with_score(registry(payers), cfg)
    return (
        scored.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_payers"), F.avg("score").alias("mean_score"))
        .orderBy(F.desc("mean_score"), "state")
    )


def delay_p75(payers: DataFrame) -> DataFrame:
    """Interpolated 75th percentile of avg_delay_days over distinct payers."""
    q = exact_percentile(registry(payers), "avg_delay_days", 0.75)
    return q.select(F.col("q").alias("p75"), F.col("n").alias("n_values"))


def approx_delay_cap(payers: DataFrame, quantile: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Score cap from an approximate quantile (a mergeable sketch of bounded size,
    rank error at most n/accuracy), for registries too large for an exact one."""
    return registry(payers).agg(
        F.count("avg_delay_days").alias("n_values"),
        F.percentile_approx("avg_delay_days", quantile, accuracy).alias("p99"),
    ).select("n_values", "p99", F.greatest(F.col("p99"), F.lit(1.0)).alias("cap"))
