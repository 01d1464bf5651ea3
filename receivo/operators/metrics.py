"""Classifier metrics over a probability column and the good/bad label, and the
second-opinion summaries built on them.

All of them start from one aggregate per distinct probability value (positives
and negatives at that value), so their cost is a map-side aggregation plus
work on at most one row per distinct score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.functions.columns import round_half_even
from receivo.functions.quantiles import exact_percentile


def running_totals_desc(df: DataFrame, order_col: str, cols: list[str]) -> DataFrame:
    """`df` with `cum_<c>` = sum of `c` over rows whose `order_col` is >= this row's.

    Rows are range-partitioned by `order_col` (descending) and summed inside each
    partition; the totals of the partitions before are added from a table with one
    row per partition. `order_col` must be unique per row.
    """
    parted = df.repartitionByRange(F.col(order_col).desc()).withColumn("_part", F.spark_partition_id())
    parted = parted.checkpoint(eager=True)
    part_sums = parted.groupBy("_part").agg(*[F.sum(c).alias(f"_p_{c}") for c in cols])
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sums.select(
        "_part", *[F.coalesce(F.sum(f"_p_{c}").over(whole), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    inner = Window.partitionBy("_part").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = parted.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inner)).alias(f"cum_{c}") for c in cols]
    )


def roc_curve(scored: DataFrame, prob_col: str = "p", label_col: str = "target") -> DataFrame:
    """TPR and FPR at every distinct probability threshold (positives = label 1)."""
    s = scored.where(F.col(prob_col).isNotNull())
    per_t = s.groupBy(F.col(prob_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    totals = s.agg(
        F.count_if(F.col(label_col) == 1).alias("P"), F.count_if(F.col(label_col) == 0).alias("N")
    )
    cum = running_totals_desc(per_t, "threshold", ["pos", "neg"]).crossJoin(F.broadcast(totals))
    return cum.select(
        "threshold",
        F.col("cum_pos").cast("bigint").alias("tp"),
        F.col("cum_neg").cast("bigint").alias("fp"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("cum_neg") / F.col("N")).alias("fpr"),
        "pos",
        "neg",
        "P",
        "N",
    )


def roc_auc(curve: DataFrame) -> DataFrame:
    """Area under the ROC curve by trapezoids (ties count half), from `roc_curve` rows."""
    P, N = F.col("P"), F.col("N")
    tpr_prev = (F.col("tp") - F.col("pos")) / P
    tpr = F.col("tp") / P
    area = F.sum((F.col("neg") / N) * (tpr + tpr_prev) / 2.0)
    agg = curve.agg(F.max("P").alias("n_pos"), F.max("N").alias("n_neg"), area.alias("_a"))
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when(ok, F.col("_a")).alias("auc"),
    )


def average_precision(curve: DataFrame) -> DataFrame:
    """Step-sum average precision: sum of recall gain times precision, no interpolation."""
    gain = F.col("pos") / F.col("P")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = curve.agg(F.max("P").alias("_P"), F.sum(gain * precision).alias("_ap"))
    return agg.select(F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def confusion_matrix(scored: DataFrame, prob_col: str = "p", label_col: str = "target", cut: float = 50.0) -> DataFrame:
    """Actual x predicted counts at `cut`, all four cells present."""
    s = scored.where(F.col(prob_col).isNotNull())
    counts = s.groupBy(
        F.col(label_col).cast("int").alias("actual"),
        F.when(F.col(prob_col) >= cut, 1).otherwise(0).alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = s.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return (
        cells.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("actual", "predicted")
    )


def stand_in_probability(master: DataFrame) -> DataFrame:
    """A model-free probability (percent) for testing the metrics: materiality_trend / 10."""
    return master.withColumn("p", F.col("materiality_trend") / 10.0)


def divergence_columns(score_col: str = "score", prob_col: str = "probability") -> dict:
    s, p = F.col(score_col), F.col(prob_col)
    high = F.when((s >= 800) & (p < 30), 1).otherwise(0)
    low = F.when((s < 300) & (p >= 70), 1).otherwise(0)
    return {
        "high_score_low_prob": high,
        "low_score_high_prob": low,
        "divergence": F.greatest(high, low),
    }


def divergence_flag(scored: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Payers whose probability of being good contradicts their credit score."""
    return scored.withColumns(divergence_columns("score", prob_col)).select(
        "payer_id", "score", F.col(prob_col).alias("probability"), "high_score_low_prob", "low_score_high_prob", "divergence"
    )


def stand_in_divergence(scored_master: DataFrame) -> DataFrame:
    """`divergence_flag` with the stand-in probability rounded to 1 decimal (0 when missing)."""
    p = F.coalesce(round_half_even(F.col("materiality_trend") / 10.0, 1), F.lit(0.0))
    return divergence_flag(scored_master.withColumn("probability", p))


def ml_opinion_kpis(divergence: DataFrame) -> DataFrame:
    """Mean and median probability, confident and doubtful counts, divergences by direction."""
    p = F.col("probability")
    k = divergence.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(p).alias("mean_prob"),
        F.count_if(p >= 40).alias("n_ge40"),
        F.count_if(p < 20).alias("n_lt20"),
        F.coalesce(F.sum("high_score_low_prob"), F.lit(0)).cast("bigint").alias("n_high_low"),
        F.coalesce(F.sum("low_score_high_prob"), F.lit(0)).cast("bigint").alias("n_low_high"),
        F.coalesce(F.sum("divergence"), F.lit(0)).cast("bigint").alias("n_divergent"),
    )

    def pct(c):
        return F.try_divide(100.0 * F.col(c), F.col("_n"))

    median = exact_percentile(divergence, "probability", 0.5).select(F.col("q").alias("median_prob"))
    return k.crossJoin(median).select(
        "mean_prob",
        "median_prob",
        "n_ge40",
        pct("n_ge40").alias("pct_ge40"),
        "n_lt20",
        pct("n_lt20").alias("pct_lt20"),
        "n_high_low",
        "n_low_high",
        "n_divergent",
        (F.col("_n") - F.col("n_divergent")).alias("n_agree"),
    )
