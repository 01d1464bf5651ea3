"""Tables behind the profile views: null shares, histograms, box statistics,
mixes, correlations and the industry profile.

Wide inputs are unpivoted into (column_name, value) once and aggregated per
column in a single job instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.config import MODEL_FEATURES
from receivo.functions.columns import industry_class, round_half_even
from receivo.functions.quantiles import exact_percentiles
from receivo.operators.ranking import top_ranked
from receivo.operators.registry import industry_name_lookup, registry


def _long(df: DataFrame, columns, keep=()) -> DataFrame:
    """Unpivot `columns` (cast to double) into column_name / value rows."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "column_name", "value"
    )


def null_profile(master: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Percentage of nulls per column over payers with history, above 0 after rounding."""
    rows = master.where(F.col("no_history") == 0)
    cols = [c for c in master.columns if c not in set(exclude or ())]
    counts = rows.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = counts.unpivot(["_n"], cols, "column_name", "n_null")
    pct = round_half_even(F.try_divide(100.0 * F.col("n_null"), F.col("_n")), 1)
    return long.select("column_name", pct.alias("pct_null")).where(F.col("pct_null") > 0)


def histogram(df: DataFrame, value_col: str, n_bins: int, group_col: str | None = None) -> DataFrame:
    """Equal-width binned counts of `value_col`, optionally per group, all bins present.

    Edges come from the global min and max (one aggregate row); the maximum
    falls in the last bin, and every value is in bin 1 when min equals max.
    """
    v = F.col(value_col).cast("double")
    g = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    vals = df.select(g.alias("group_value"), v.alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))
    )
    # one row of bounds, broadcast to every value
    b = vals.crossJoin(F.broadcast(bounds))
    bin_no = F.when(
        F.col("w") > 0, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(n_bins))
    ).otherwise(1)
    counts = b.groupBy("group_value", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = vals.select("group_value").distinct()
    bins = bounds.select(
        F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"), "lo", "w"
    )
    grid = groups.crossJoin(F.broadcast(bins))
    # a histogram without groups has one null group: compare groups null-safely
    cond = grid["group_value"].eqNullSafe(counts["group_value"]) & (grid["bin"] == counts["bin"])
    out = grid.join(counts, cond, "left")
    return out.select(
        grid["group_value"],
        grid["bin"],
        (F.col("lo") + (grid["bin"] - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + grid["bin"] * F.col("w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy(F.asc_nulls_first("group_value"), "bin")


CENTRE_COLUMNS = (
    "materiality_trend",
    "quantity_score",
    "materiality_score",
    "payer_liquidity_1m",
    "issuer_liquidity_1m",
    "liquidity_3m",
)


def distribution_centres(payers: DataFrame, columns=CENTRE_COLUMNS) -> DataFrame:
    """Count, interpolated median and mean of each column over distinct payers."""
    long = _long(registry(payers), columns)
    means = long.groupBy("column_name").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    medians = exact_percentiles(long, "value", [0.5], ["column_name"]).select(
        "column_name", F.get("quantiles", 0).alias("median")
    )
    return means.join(medians, "column_name", "left").select("column_name", "n", "median", "mean")


def box_stats(long: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Box statistics of `value` per key: interpolated quartiles, 1.5*IQR whiskers, outliers.

    `groups` lists every key that must appear, even without values (n 0).
    """
    vals = long.where(F.col("value").isNotNull())
    q = exact_percentiles(vals, "value", [0.25, 0.5, 0.75], keys).withColumnRenamed("quantiles", "_q").select(
        *keys,
        "n",
        F.get("_q", 0).alias("q1"),
        F.get("_q", 1).alias("median"),
        F.get("_q", 2).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # one quartile row per key; adaptive execution broadcasts it when the keys are few
    fences = vals.join(q, keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("n_outliers"),
    )
    out = groups.join(q, keys, "left").join(fences, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def delay_box_by_state(payers: DataFrame, n_states: int = 12) -> DataFrame:
    """Box statistics of avg_delay_days in the `n_states` states with the most payers."""
    reg = registry(payers)
    counts = reg.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("_c"))
    top = top_ranked(counts, [F.desc("_c"), F.asc("state")], n_states).select("state")
    long = reg.join(F.broadcast(top), "state").select("state", F.col("avg_delay_days").alias("value"))
    return box_stats(long, top, ["state"]).orderBy("state")


def box_by_label(master_labelled: DataFrame, columns=("materiality_trend", "payer_liquidity_1m")) -> DataFrame:
    """Box statistics of each column for good and bad payers."""
    long = _long(master_labelled, columns, keep=("target",))
    groups = (
        master_labelled.select("target").distinct().crossJoin(
            master_labelled.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
        )
    )
    return box_stats(long, groups, ["column_name", "target"]).orderBy("column_name", "target")


def label_mix(labels: DataFrame) -> DataFrame:
    """Count and share of good and bad payers."""
    counts = labels.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    # two rows at most
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    label = F.when(F.col("target") == 1, "good").otherwise("bad")
    return counts.select(label.alias("label"), "n", share.alias("share")).orderBy("label")


CORRELATION_COLUMNS = MODEL_FEATURES + ("target",)


def correlation_matrix(master_labelled: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are non-null;
    null for fewer than two rows or a constant column. One aggregate pass."""
    cols = list(columns)
    x = master_labelled.select(*[F.col(c).cast("double").alias(c) for c in cols])
    # r is symmetric: aggregate each unordered pair once and mirror it
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for a, b in pairs:
        aggs += [
            F.regr_count(a, b).alias(f"n|{a}|{b}"),
            F.regr_sxy(a, b).alias(f"sxy|{a}|{b}"),
            F.regr_sxx(a, b).alias(f"sbb|{a}|{b}"),
            F.regr_syy(a, b).alias(f"saa|{a}|{b}"),
        ]
    row = x.agg(*aggs)

    def entry(a, b, first, second):
        return F.struct(
            F.lit(first).alias("col_a"),
            F.lit(second).alias("col_b"),
            F.col(f"`n|{a}|{b}`").alias("n"),
            F.col(f"`sxy|{a}|{b}`").alias("sxy"),
            F.col(f"`saa|{a}|{b}`").alias("saa"),
            F.col(f"`sbb|{a}|{b}`").alias("sbb"),
        )

    entries = [entry(a, b, a, b) for a, b in pairs] + [entry(a, b, b, a) for a, b in pairs if a != b]
    long = row.select(F.inline(F.array(*entries)))
    denom = F.sqrt(F.col("saa") * F.col("sbb"))
    r = F.when((F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0), F.col("sxy") / denom)
    return long.select("col_a", "col_b", F.col("n").cast("bigint").alias("n"), r.alias("r"))


def label_correlation(corr: DataFrame) -> DataFrame:
    """Each feature's correlation with the label, strongest first."""
    return (
        corr.where((F.col("col_b") == "target") & (F.col("col_a") != "target"))
        .select(F.col("col_a").alias("feature"), "r")
        .orderBy(F.abs("r").desc_nulls_last(), "feature")
    )


def score_drivers(scored_master: DataFrame) -> DataFrame:
    """Score beside its main drivers and fraud signals, one row per payer."""
    return scored_master.select(
        "payer_id",
        "score",
        "rating",
        "payer_liquidity_1m",
        "materiality_score",
        "avg_delay_days",
        "dup_share",
        "fraud_flag",
    )


def industry_profile(scored_master: DataFrame, names: DataFrame, payers: DataFrame) -> DataFrame:
    """Per industry class: payers, mean score, suspect share, modal rating and name."""
    with_class = scored_master.withColumn("industry_class", industry_class("industry_code"))
    per_class = (
        with_class.where(F.col("industry_class").isNotNull())
        .groupBy("industry_class")
        .agg(
            F.count(F.lit(1)).alias("n_payers"),
            F.rint(F.avg("score")).cast("int").alias("mean_score"),
            round_half_even(100.0 * F.avg("fraud_flag"), 1).alias("suspect_pct"),
            # ties go to the smallest value, i.e. the better rating
            F.mode("rating", deterministic=True).alias("top_rating"),
        )
    )
    lookup = industry_name_lookup(payers, names)
    return (
        per_class.join(lookup, "industry_class", "left")
        .select(
            "industry_class", "n_payers", "mean_score", "suspect_pct", "top_rating", "industry_name", "short_name"
        )
        .orderBy(F.desc("n_payers"), "industry_class")
    )


def top_industries(profile: DataFrame, n: int = 7) -> DataFrame:
    """The `n` industry classes with the most payers."""
    return top_ranked(profile, [F.desc("n_payers"), F.asc("industry_class")], n).select(
        "rank", "industry_class", "n_payers", "mean_score", "short_name"
    )


def rating_default_rates(scored: DataFrame) -> DataFrame:
    """Back-test of the rating: payers with history per rating and the share that defaulted."""
    return (
        scored.where(F.col("no_history") == 0)
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("n_payers"),
            F.count_if(F.col("target") == 0).alias("n_bad"),
            F.avg("score").alias("mean_score"),
        )
        .select("rating", "n_payers", "n_bad", (F.col("n_bad") / F.col("n_payers")).alias("bad_share"), "mean_score")
        .orderBy("rating")
    )
