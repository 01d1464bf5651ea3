"""Candidate-portfolio operators: intake, coverage, known and new payers, verdicts.

The portfolio is aggregated per payer first (map-side partial aggregation),
so every join here is between payer-sized tables, never slip-sized ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, RiskConfig
from receivo.functions.columns import iso_date, money_sum, round_half_even, salted_when_null, verdict
from receivo.operators.fraud import fraud_stats
from receivo.operators.ranking import top_ranked
from receivo.operators.registry import registry

# slip columns a portfolio lacks; they are null when a portfolio is read as a history
_MISSING_SLIP_COLUMNS = {
    "paid_date": "string",
    "settled_value": "double",
    "settlement_type": "string",
    "doc_type": "string",
    "received_at": "timestamp",
}


def as_slip_history(candidates: DataFrame) -> DataFrame:
    """Portfolio rows in the slip-history shape, unknown columns null."""
    return candidates.withColumns({c: F.lit(None).cast(t) for c, t in _MISSING_SLIP_COLUMNS.items()})


def portfolio_intake(candidates: DataFrame) -> DataFrame:
    """Rows, distinct payers and total face value of a portfolio on arrival."""
    return candidates.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("payer_id").alias("n_payers"),
        F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("total_value"),
    )


def _candidate_payers(candidates: DataFrame) -> DataFrame:
    """Per portfolio payer (null is one group): rows and summed face value."""
    return candidates.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("n_candidate_rows"),
        F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("value"),
    )


def known_payers(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Scored registry payers present in the portfolio, with their exposure in it."""
    per_payer = _candidate_payers(candidates.where(F.col("payer_id").isNotNull()))
    return scored.join(per_payer, "payer_id").select(
        "payer_id",
        "state",
        "industry_code",
        "score",
        "rating",
        "no_history",
        "fraud_flag",
        F.col("value").alias("exposure"),
    )


def new_payer_slips(payers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Portfolio rows whose payer is not in the registry (null payers included)."""
    ids = registry(payers).select(F.col("payer_id").alias("_key"))
    # a null payer matches nothing; salting it keeps many such rows off one partition
    keyed = candidates.withColumn("_key", salted_when_null("payer_id"))
    return keyed.join(ids, "_key", "left_anti").select(*candidates.columns)


def payer_history_status(payers: DataFrame, slips: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each non-null portfolio payer tagged history, registered_no_slips or unregistered."""
    per_payer = _candidate_payers(candidates.where(F.col("payer_id").isNotNull()))
    registered = registry(payers).select("payer_id", F.lit(1).alias("_reg"))
    with_slips = slips.where(F.col("payer_id").isNotNull()).select("payer_id").distinct().withColumn("_slips", F.lit(1))
    j = per_payer.join(registered, "payer_id", "left").join(with_slips, "payer_id", "left")
    status = (
        F.when(F.col("_reg").isNull(), "unregistered")
        .when(F.col("_slips").isNotNull(), "history")
        .otherwise("registered_no_slips")
    )
    return j.select(
        "payer_id",
        status.alias("history_status"),
        F.when(F.col("_slips").isNotNull(), 1).otherwise(0).alias("has_slips"),
        F.col("n_candidate_rows").cast("bigint").alias("n_candidate_rows"),
        "value",
    )


def _coverage_raw(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    per_payer = _candidate_payers(candidates)
    with_history = scored.where(F.col("no_history") == 0).select("payer_id", "rating", F.lit(1).alias("_hist"))
    j = per_payer.join(with_history, "payer_id", "left")
    hist = F.col("_hist").isNotNull()
    return j.agg(
        F.count(F.lit(1)).alias("total_payers"),
        F.count_if(hist).alias("with_history"),
        F.count_if(hist & F.col("rating").isin("A", "B")).alias("n_ab"),
        F.count_if(hist & (F.col("rating") == "C")).alias("n_c"),
        F.count_if(hist & F.col("rating").isin("D", "E")).alias("n_de"),
        F.coalesce(money_sum("value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(money_sum(F.when(~hist, F.col("value"))), F.lit(0.0)).alias("value_without_history"),
    ).withColumn("without_history", F.col("total_payers") - F.col("with_history"))


def portfolio_coverage(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Payers with and without history, their shares, rating bands and the value without history."""
    raw = _coverage_raw(scored, candidates)

    def pct(c):
        return F.coalesce(round_half_even(F.try_divide(100.0 * F.col(c), F.col("total_payers")), 1), F.lit(0.0))

    return raw.select(
        "total_payers",
        "with_history",
        "without_history",
        pct("with_history").alias("pct_with"),
        pct("without_history").alias("pct_without"),
        "n_ab",
        "n_c",
        "n_de",
        round_half_even("total_value", 2).alias("total_value"),
        round_half_even("value_without_history", 2).alias("value_without_history"),
    )


def portfolio_kpis(scored: DataFrame, activity: DataFrame) -> DataFrame:
    """Headline figures of the scored registry (nothing rounded), and the suspects among
    all payers of the slip history, of which `activity` has a row each."""
    k = scored.agg(
        F.count(F.lit(1)).alias("n_payers"),
        F.count_if(F.col("rating") == "A").alias("n_a"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (100.0 * F.avg("target")).alias("pct_good"),
        (100.0 * F.avg(F.col("rating").isin("A", "B").cast("int"))).alias("pct_ab"),
        (100.0 * F.avg(F.col("rating").isin("D", "E").cast("int"))).alias("pct_de"),
        (100.0 * F.avg("fraud_flag")).alias("pct_fraud"),
    )
    suspects = activity.agg(
        F.coalesce(F.sum("fraud_flag"), F.lit(0)).cast("bigint").alias("n_suspects")
    )
    return k.crossJoin(suspects).select(
        "n_payers",
        "n_a",
        F.try_divide(100.0 * F.col("n_a"), F.col("n_payers")).alias("pct_a"),
        "mean_score",
        "min_score",
        "max_score",
        "pct_good",
        "pct_ab",
        "pct_de",
        "pct_fraud",
        "n_suspects",
    )


def portfolio_verdict(scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buy verdict for the scored registry from mean score, A/B share and fraud share."""
    k = scored.agg(
        F.avg("score").alias("mean_score"),
        (100.0 * F.avg(F.col("rating").isin("A", "B").cast("int"))).alias("pct_ab"),
        (100.0 * F.avg("fraud_flag")).alias("pct_fraud"),
    )
    return k.withColumn("verdict", verdict("mean_score", "pct_ab", "pct_fraud", cfg.verdict_rules))


def known_payer_verdict(known: DataFrame, candidates: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The buy rule over the portfolio's known payers, unweighted, with their figures."""
    k = known.agg(
        F.count(F.lit(1)).alias("n_payers"),
        F.coalesce(money_sum("exposure"), F.lit(0.0)).alias("exposure"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("rating").isin("A", "B")).alias("n_ab"),
        (100.0 * F.avg(F.col("rating").isin("A", "B").cast("int"))).alias("pct_ab"),
        F.count_if(F.col("fraud_flag") == 1).alias("n_suspects"),
        (100.0 * F.avg("fraud_flag")).alias("pct_fraud"),
    )
    total = candidates.agg(F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("_total"))
    none = F.col("n_payers") == 0
    return k.crossJoin(total).select(
        "n_payers",
        "exposure",
        F.when(~none & (F.col("_total") != 0), 100.0 * F.col("exposure") / F.col("_total")).alias("exposure_pct"),
        "min_score",
        "max_score",
        "mean_score",
        F.when(~none, F.col("n_ab")).alias("n_ab"),
        "pct_ab",
        F.when(~none, F.col("n_suspects")).alias("n_suspects"),
        "pct_fraud",
        F.when(~none, verdict("mean_score", "pct_ab", "pct_fraud", cfg.verdict_rules)).alias("verdict"),
    )


def new_payer_fraud(payers: DataFrame, candidates: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Duplicate statistics over the portfolio slips of unregistered payers, plus clean payers."""
    stats = fraud_stats(as_slip_history(new_payer_slips(payers, candidates)), cfg)
    return stats.select(
        "n_rows",
        "n_dup_id",
        "n_dup_content",
        "n_dup_any",
        "dup_pct",
        "n_suspects",
        "n_payers",
        (F.col("n_payers") - F.col("n_suspects")).alias("n_clean"),
        "n_issuers_involved",
    )


def new_payer_verdict(
    scored: DataFrame, payers: DataFrame, candidates: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Whether the portfolio's payers without history need manual review: advised or mandatory."""
    cov = _coverage_raw(scored, candidates).select("without_history", "total_value", "value_without_history")
    fraud = new_payer_fraud(payers, candidates, cfg).select(F.col("n_suspects").alias("new_suspects"))
    share = F.when(F.col("total_value") != 0, F.col("value_without_history") / F.col("total_value"))
    j = cov.crossJoin(fraud).withColumn("value_share", share)
    review = (
        F.when(F.col("without_history") == 0, F.lit(None).cast("string"))
        .when((F.col("new_suspects") == 0) & (F.col("value_share") < cfg.new_payer_value_share), "advised")
        .otherwise("mandatory")
    )
    return j.select("without_history", "value_share", "new_suspects", review.alias("review"))


def new_payer_profile(payers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count, value, issuers, payers and date range of the unregistered payers' portfolio slips."""
    s = new_payer_slips(payers, candidates)
    issue, due = iso_date("issue_date"), iso_date("due_date")
    return s.agg(
        F.count(F.lit(1)).alias("n_slips"),
        F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("total_value"),
        F.avg("face_value").alias("mean_value"),
        F.count_distinct("issuer_id").alias("n_issuers"),
        F.count_distinct("payer_id").alias("n_payers"),
        F.min(issue).alias("first_issue"),
        F.max(issue).alias("last_issue"),
        F.min(due).alias("first_due"),
        F.max(due).alias("last_due"),
    )


def top_exposures(known: DataFrame, n: int = 10) -> DataFrame:
    """The `n` known payers with the largest portfolio exposure."""
    return top_ranked(known, [F.desc("exposure"), F.asc("payer_id")], n).select(
        "rank", "payer_id", "exposure", "score", "rating"
    )


def exposure_by_rating(known: DataFrame) -> DataFrame:
    """Known payers and their exposure per rating present, A to E."""
    return (
        known.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n_payers"), money_sum("exposure").alias("exposure"))
        .orderBy("rating")
    )


def rating_mix(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Count and share per rating, for all scored payers and for the known payers."""
    from pyspark.sql import Window

    def one(df, scope):
        counts = df.groupBy("rating").agg(F.count(F.lit(1)).alias("n_payers"))
        # at most five rows per scope
        share = F.col("n_payers") / F.sum("n_payers").over(Window.partitionBy())
        return counts.select(F.lit(scope).alias("scope"), "rating", "n_payers", share.alias("share"))

    return one(scored, "all").unionByName(one(known, "known")).orderBy("scope", "rating")


def portfolio_assessment(
    payers: DataFrame, slips: DataFrame, candidates: DataFrame, scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Coverage, known and new payers, the new payers' fraud check and the three verdicts, one row."""
    known = known_payers(scored, candidates)
    cov = _coverage_raw(scored, candidates).select(
        "total_payers",
        "with_history",
        "without_history",
        round_half_even("total_value", 2).alias("total_value"),
        round_half_even("value_without_history", 2).alias("value_without_history"),
    )
    n_known = known.agg(F.count(F.lit(1)).alias("known_payers"))
    n_new = new_payer_slips(payers, candidates).agg(F.count(F.lit(1)).alias("new_slips"))
    review = new_payer_verdict(scored, payers, candidates, cfg).select("new_suspects", "review")
    v = portfolio_verdict(scored, cfg).select("verdict")
    kv = known_payer_verdict(known, candidates, cfg).select(F.col("verdict").alias("known_verdict"))
    # every part is a single row
    return (
        cov.crossJoin(n_known)
        .crossJoin(n_new)
        .crossJoin(review)
        .crossJoin(v)
        .crossJoin(kv)
        .select(
            "total_payers",
            "with_history",
            "without_history",
            "total_value",
            "value_without_history",
            "known_payers",
            "new_slips",
            "new_suspects",
            "verdict",
            "known_verdict",
            "review",
        )
    )


def concentration(candidates: DataFrame, key: str, other: str) -> DataFrame:
    """How much of the portfolio each `key` value carries: slips, distinct `other`
    values, face value, its share of the total and the cumulative share of it and
    all larger ones.

    Keys are ranked exactly (range-partitioned sort with partition offsets) and the
    cumulative value is a bucketed running sum, so no step gathers all keys in one
    task.
    """
    from receivo.operators.metrics import running_totals_desc
    from receivo.operators.ranking import ranked

    per_key = (
        candidates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_slips"),
            F.count_distinct(other).alias(f"n_{other.replace('_id', '')}s"),
            F.coalesce(money_sum("face_value"), F.lit(0.0)).alias("value"),
        )
    )
    r = ranked(per_key, [F.desc("value"), F.asc(key)])
    cum = running_totals_desc(r.withColumn("_order", -F.col("rank")), "_order", ["value"])
    total = candidates.agg(money_sum("face_value").alias("_total"))
    return (
        cum.crossJoin(F.broadcast(total))
        .select(
            "rank",
            key,
            "n_slips",
            f"n_{other.replace('_id', '')}s",
            "value",
            F.when(F.col("_total") != 0, F.col("value") / F.col("_total")).alias("share"),
            F.when(F.col("_total") != 0, F.col("cum_value") / F.col("_total")).alias("cum_share"),
        )
        .orderBy("rank")
    )


def issuer_concentration(candidates: DataFrame) -> DataFrame:
    """Each issuer's slips, payers, face value, share and cumulative share of the portfolio."""
    return concentration(candidates, "issuer_id", "payer_id")


def payer_concentration(candidates: DataFrame) -> DataFrame:
    """Each payer's slips, issuers, face value, share and cumulative share of the portfolio."""
    return concentration(candidates, "payer_id", "issuer_id")
