"""What to buy and what it may cost: selections, expected losses and thresholds.

The large tables are aggregated per payer first; what follows works on payer-sized
tables or on tables bounded by ratings, sectors or the thresholds asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, DEFAULT_SECTOR, SECTOR_DEFAULT_SERIES, SECTORS, TOTAL_DEFAULT_SERIES, RiskConfig
from receivo.functions.columns import defaulted, money_sum
from receivo.operators.metrics import running_totals_desc
from receivo.operators.ranking import ranked

UNRATED = "unrated"
RATINGS = ("A", "B", "C", "D", "E", UNRATED)


def purchase_selection(known: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The known payers to buy: the longest run of best scores, suspects left out, that still
    has the mean score and the share of A and B ratings of the best verdict.

    Taking payers by score gives every size its highest mean and share, so no other
    selection that qualifies is larger.
    """
    _, least_score, least_ab, _ = cfg.verdict_rules[0]
    columns = ["payer_id", "score", "rating", "fraud_flag", "exposure"]
    suspect = F.coalesce(F.col("fraud_flag") == 1, F.lit(False))
    r = ranked(known.where(~suspect).select(*columns), [F.desc("score"), F.asc("payer_id")])
    r = r.withColumns(
        {"place": -F.col("rank"), "ab": F.col("rating").isin("A", "B").cast("long"), "value": F.col("exposure").cast("decimal(30,6)"), "points": F.col("score").cast("long")}
    )
    run = running_totals_desc(r, "place", ["ab", "value", "points"])
    enough = (F.col("cum_points") >= least_score * F.col("rank")) & (100.0 * F.col("cum_ab") >= least_ab * F.col("rank"))
    last = run.agg(F.coalesce(F.max(F.when(enough, F.col("rank"))), F.lit(0)).alias("last"))
    chosen = run.crossJoin(F.broadcast(last)).select(
        *columns,
        F.col("rank").cast("bigint").alias("rank"),
        (F.col("rank") <= F.col("last")).cast("int").alias("selected"),
        F.col("cum_value").cast("double").alias("exposure_to_here"),
    )
    none = [F.lit(None).cast("bigint").alias("rank"), F.lit(0).alias("selected"), F.lit(None).cast("double").alias("exposure_to_here")]
    return chosen.unionByName(known.where(suspect).select(*columns, *none))


def _with_key(per_payer: DataFrame, registered: DataFrame, extra: list[str]) -> DataFrame:
    return per_payer.join(registered.select("payer_id", *extra), "payer_id", "left")


def expected_loss(rated: DataFrame, slips: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per rating the share of value that defaulted in the slip history, applied to the value on offer."""
    nothing = F.lit(0.0)
    lost = F.when(defaulted("settled_value", "settlement_type") == 1, F.col("face_value"))
    past = slips.groupBy("payer_id").agg(money_sum("face_value").alias("value"), money_sum(lost).alias("lost"))
    offer = candidates.groupBy("payer_id").agg(F.count(F.lit(1)).alias("n"), money_sum("face_value").alias("value"))
    rating = F.coalesce("rating", F.lit(UNRATED)).alias("rating")
    past = _with_key(past, rated, ["rating"]).groupBy(rating).agg(money_sum("value").alias("history_value"), money_sum("lost").alias("lost"))
    offer = _with_key(offer, rated, ["rating"]).groupBy(rating).agg(F.sum("n").alias("n_offered"), money_sum("value").alias("exposure"))
    every = rated.sparkSession.createDataFrame([(r,) for r in RATINGS], "rating string")
    rows = every.join(past, "rating", "left").join(offer, "rating", "left").select(
        "rating",
        F.coalesce("history_value", nothing).alias("history_value"),
        F.try_divide(F.coalesce("lost", nothing), F.col("history_value")).alias("loss_rate"),
        F.coalesce("n_offered", F.lit(0)).cast("bigint").alias("n_offered"),
        F.coalesce("exposure", nothing).alias("exposure"),
    )
    return rows.withColumn("expected_loss", F.col("exposure") * F.col("loss_rate"))


def sector_risk(classified: DataFrame, rated: DataFrame, candidates: DataFrame, sectors: DataFrame, trends: DataFrame) -> DataFrame:
    """Each economic sector's part of the portfolio beside its macro score and the trend of its defaults.

    `classified` has the sector of each registered payer, `rated` its score,
    `sectors` the macro scores and `trends` the graded default series. Payers that
    are not registered count as the default sector.
    """
    offer = candidates.groupBy("payer_id").agg(money_sum("face_value").alias("value"))
    known = classified.select("payer_id", "sector").join(rated.select("payer_id", "score"), "payer_id")
    rows = _with_key(offer, known.withColumn("registered", F.lit(True)), ["sector", "score", "registered"])
    rows = rows.groupBy(F.coalesce("sector", F.lit(DEFAULT_SECTOR)).alias("sector")).agg(
        F.count("payer_id").alias("n_payers"),
        money_sum("value").alias("exposure"),
        money_sum(F.when(F.col("registered").isNull(), F.col("value"))).alias("unregistered_value"),
        F.avg("score").alias("mean_score"),
    )
    series = [(s, SECTOR_DEFAULT_SERIES.get(s, TOTAL_DEFAULT_SERIES)) for s in SECTORS]
    series = candidates.sparkSession.createDataFrame(series, "sector string, series_id string").join(trends.select("series_id", "tag"), "series_id", "left")
    total = candidates.agg(money_sum("face_value").alias("total"))
    value = F.coalesce("exposure", F.lit(0.0))
    rows = sectors.select("sector", "macro_score", "level").join(rows, "sector", "left").join(series, "sector").crossJoin(F.broadcast(total))
    return rows.select(
        "sector",
        F.coalesce("n_payers", F.lit(0)).cast("bigint").alias("n_payers"),
        value.alias("exposure"),
        F.try_divide(100.0 * value, F.col("total")).alias("exposure_pct"),
        F.coalesce("unregistered_value", F.lit(0.0)).alias("unregistered_value"),
        "mean_score",
        "macro_score",
        "level",
        F.coalesce("tag", F.lit("regular")).alias("default_tag"),
    )


def fraud_threshold_grid(activity: DataFrame, share_pcts=range(1, 31), issuer_thresholds=range(2, 31)) -> DataFrame:
    """Suspects at each pair of thresholds, how many of them defaulted, and their slips' value.

    `activity` has a row per payer. Payers are counted by how many of each list's
    thresholds they meet; all pairs are worked out from these counts, so their
    number does not multiply the payers.
    """
    shares, issuers = sorted(share_pcts), sorted(issuer_thresholds)
    met = lambda column, limits: sum(((F.col(column) >= limit).cast("int") for limit in limits), F.lit(0))
    counts = activity.groupBy(met("dup_share", [p / 100 for p in shares]).alias("by_share"), met("n_issuers", issuers).alias("by_issuers")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("n_defaults") > 0).alias("bad"), money_sum("face_total").alias("value")
    )
    pairs = [(p, t, i, j) for i, p in enumerate(shares) for j, t in enumerate(issuers)]
    pairs = activity.sparkSession.createDataFrame(pairs, "share_pct int, issuer_threshold int, i int, j int")
    share, issuer = F.col("by_share") > F.col("i"), F.col("by_issuers") > F.col("j")
    number = lambda rule, n: F.coalesce(F.sum(F.when(rule, F.col(n))), F.lit(0)).cast("bigint")
    # Both sides are bounded by the thresholds asked for.
    return pairs.join(F.broadcast(counts), F.lit(True), "left").groupBy("share_pct", "issuer_threshold").agg(
        number(share, "n").alias("n_by_share"),
        number(issuer, "n").alias("n_by_issuers"),
        number(share | issuer, "n").alias("n_suspects"),
        number(share | issuer, "bad").alias("n_defaulted"),
        F.coalesce(money_sum(F.when(share | issuer, F.col("value"))), F.lit(0.0)).alias("suspect_value"),
    )
