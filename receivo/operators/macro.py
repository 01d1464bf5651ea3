"""Macro-economic context: decoding landed service responses into one long
series table, snapshots, fallbacks, thresholds and sector scores.

Every series is handled in the same job (`series_id` is a grouping or window
partition key), so adding series adds rows, not jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.config import (
    DEFAULT_CONFIG,
    FALLBACK_HISTORY,
    INDICATOR_DEFAULTS,
    INFLATION_SERIES,
    POLICY_RATE_SERIES,
    SECTOR_DEFAULT_SERIES,
    SECTORS,
    TOTAL_DEFAULT_SERIES,
    RiskConfig,
)
from receivo.functions.columns import dmy_date, industry_class, money_sum, plain_decimal, round_half_even, sector

FLAT_BODY = "array<struct<data:string,valor:string>>"
NESTED_BODY = "array<struct<resultados:array<struct<series:array<struct<serie:map<string,string>>>>>>>"


def _landed(payloads: DataFrame, service: str) -> DataFrame:
    """Responses of one service; a response delivered twice counts once."""
    from receivo.operators.registry import one_row_per

    return one_row_per(payloads.where(F.col("service") == service), ["series_id", "fetched_at"])


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"}


def _json_array(body: str):
    """The text if it is one whole JSON array of objects and nothing else, else null.

    The parser stops after the first value. What may follow a value differs inside
    an object and inside an array, so text that is sound inside both is one value.
    """
    c = F.col(body)
    inside = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "a array<string>, bad string", _STRICT)
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT)) == 1
    objects = F.forall(inside["a"], lambda x: F.coalesce(x.startswith("{"), F.lit(False)))
    return F.when(inside["bad"].isNull() & alone & objects, c)


def series_decode(payloads: DataFrame) -> DataFrame:
    """Dated points of flat rate responses; a bad point is dropped alone."""
    r = _landed(payloads, "rates")
    parsed = r.select("series_id", "fetched_at", F.from_json(_json_array("body"), FLAT_BODY).alias("arr"))
    points = parsed.select("series_id", "fetched_at", F.posexplode("arr").alias("pos", "el"))
    return points.select(
        "series_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        dmy_date(F.col("el.data")).alias("obs_date"),
        plain_decimal(F.col("el.valor"), decimal_comma=True).alias("value"),
    ).where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())


def nested_series_decode(payloads: DataFrame) -> DataFrame:
    """Period-value points of nested statistics responses (first result, first series)."""
    s = _landed(payloads, "stats")
    parsed = F.from_json(_json_array("body"), NESTED_BODY)
    first = F.try_element_at(parsed, F.lit(1))
    res = F.try_element_at(first.getField("resultados"), F.lit(1))
    ser = F.try_element_at(res.getField("series"), F.lit(1))
    m = s.select("series_id", "fetched_at", ser.getField("serie").alias("serie"))
    points = m.select("series_id", "fetched_at", F.explode("serie").alias("period", "text"))
    return points.select(
        "series_id", "fetched_at", "period", plain_decimal(F.col("text")).alias("value")
    ).where(F.col("value").isNotNull())


def series_points(payloads: DataFrame) -> DataFrame:
    """All decoded points in the series-table shape, with their position in the response."""
    flat = series_decode(payloads).select(
        "series_id",
        F.date_format("obs_date", "yyyy-MM-dd").alias("period"),
        "obs_date",
        "value",
        "fetched_at",
        "pos",
    )
    nested = nested_series_decode(payloads).select(
        "series_id",
        "period",
        F.lit(None).cast("date").alias("obs_date"),
        "value",
        "fetched_at",
        F.lit(0).alias("pos"),
    )
    return flat.unionByName(nested)


def _resolve_points(df: DataFrame) -> DataFrame:
    """One row per (series_id, period): the point of the latest response, and within
    it the last element. Order-free, so merging in any order or twice gives one table."""
    best = df.groupBy("series_id", "period").agg(
        F.max_by(F.struct("value", "obs_date", "fetched_at", "pos"), F.struct("fetched_at", "pos")).alias("w")
    )
    return best.select("series_id", "period", "w.obs_date", "w.value", "w.fetched_at", "w.pos")


def merge_series_table(spark, path: str, payloads: DataFrame) -> int:
    """Upsert the points of `payloads` into the keyed series table at `path`.

    The latest response wins per (series, period) whatever order batches come
    in, so landing the same payloads again, or in other batches, leaves the
    same table. Returns the table's snapshot number.
    """
    from receivo.sources.sinks import merge_keyed

    return merge_keyed(spark, path, series_points(payloads), ["series_id", "period"], resolve=_resolve_points)


def merged_series(payloads: DataFrame) -> DataFrame:
    """The long series table built from all landed responses."""
    return _resolve_points(series_points(payloads)).drop("pos")


def series_latest(series: DataFrame) -> DataFrame:
    """Most recent value of each series (periods of one series share a format)."""
    return series.groupBy("series_id").agg(
        F.max("period").alias("last_period"), F.max_by("value", "period").alias("last_value")
    )


def indicator_snapshot(latest: DataFrame) -> DataFrame:
    """Current value of the macro indicators, falling back to fixed defaults."""
    spark = latest.sparkSession
    defaults = spark.createDataFrame(list(INDICATOR_DEFAULTS), "indicator string, default_value double")
    j = defaults.join(latest, defaults["indicator"] == latest["series_id"], "left")
    return j.select(
        "indicator",
        F.coalesce(F.col("last_value"), F.col("default_value")).alias("value"),
        F.when(F.col("series_id").isNotNull(), "data").otherwise("default").alias("source"),
    )


def default_as_of(payloads: DataFrame) -> DataFrame:
    """One row: the date of the latest fetch, the natural 'today' of a landed batch."""
    return payloads.agg(F.to_date(F.max("fetched_at")).alias("as_of"))


def series_with_fallback(
    series: DataFrame, as_of: dt.date | DataFrame, defaults=FALLBACK_HISTORY, min_points: int = 5
) -> DataFrame:
    """Dated series as they are, or a 20-point default history on month-ends when a
    series has fewer than `min_points` dated points."""
    spark = series.sparkSession
    dated = series.where(F.col("obs_date").isNotNull())
    counts = dated.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n"))
    kept = dated.join(counts.where(F.col("_n") >= min_points), "series_id", "left_semi").select(
        "series_id", "obs_date", "value", F.lit("data").alias("source")
    )
    short = counts.where(F.col("_n") < min_points).select("series_id")
    as_of_df = as_of if isinstance(as_of, DataFrame) else spark.createDataFrame([(as_of,)], "as_of date")
    k = len(defaults)
    hist = spark.createDataFrame([(i, float(v)) for i, v in enumerate(defaults)], "i int, value double")
    filled = (
        short.crossJoin(F.broadcast(hist))
        .crossJoin(F.broadcast(as_of_df))
        .select(
            "series_id",
            F.last_day(F.add_months(F.col("as_of"), F.col("i") - (k - 1))).alias("obs_date"),
            "value",
            F.lit("fallback").alias("source"),
        )
    )
    return kept.unionByName(filled)


def _last_points(series: DataFrame, n: int) -> DataFrame:
    """The last `n` dated points of each series with `idx` 0..n-1 oldest first."""
    dated = series.where(F.col("obs_date").isNotNull())
    recent = Window.partitionBy("series_id").orderBy(F.desc("obs_date"))
    cnt = Window.partitionBy("series_id")
    r = dated.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= n)
    r = r.withColumn("_len", F.count(F.lit(1)).over(cnt))
    return r.withColumn("idx", F.col("_len") - F.col("_r")).drop("_r")


def _macro_score(default_rate, policy, inflation):
    def c(x):
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(100.0))

    return (
        F.lit(0.5) * c(100.0 - 10.0 * default_rate)
        + F.lit(0.3) * c(100.0 - 100.0 * (policy - 2.0) / 13.0)
        + F.lit(0.2) * c(100.0 - 100.0 * inflation / 12.0)
    )


def macro_thresholds(series: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """P25 and P75 of the historical macro score, pairing the last points of the default,
    policy-rate and inflation series by position; fixed quartiles with too few points."""
    ids = (TOTAL_DEFAULT_SERIES, POLICY_RATE_SERIES, INFLATION_SERIES)
    pts = _last_points(series.where(F.col("series_id").isin(*ids)), cfg.macro_points)
    wide = pts.groupBy("idx").pivot("series_id", list(ids)).agg(F.first("value"))
    lens = pts.groupBy("series_id").agg(F.count(F.lit(1)).alias("_len"))
    n_df = lens.agg(
        F.when(F.count(F.lit(1)) == len(ids), F.min("_len")).otherwise(F.lit(0)).cast("int").alias("n_points")
    )
    scored = wide.crossJoin(n_df).where(F.col("idx") < F.col("n_points")).select(
        _macro_score(F.col(ids[0]), F.col(ids[1]), F.col(ids[2])).alias("score")
    )
    q = scored.agg(F.percentile("score", [0.25, 0.75]).alias("_q"))
    lo, hi = cfg.macro_default_quartiles
    enough = F.col("n_points") >= cfg.macro_min_points
    return n_df.crossJoin(q).select(
        "n_points",
        F.when(enough, F.col("_q")[0]).otherwise(F.lit(lo)).alias("p25"),
        F.when(enough, F.col("_q")[1]).otherwise(F.lit(hi)).alias("p75"),
    )


def sector_macro_score(snapshot: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Macro score and level of every economic sector from the indicator snapshot."""
    spark = snapshot.sparkSession
    sectors = spark.createDataFrame(
        [(s, SECTOR_DEFAULT_SERIES.get(s, TOTAL_DEFAULT_SERIES)) for s in SECTORS], "sector string, indicator string"
    )
    with_default = sectors.join(snapshot.select("indicator", F.col("value").alias("default_rate")), "indicator", "left")
    shared = snapshot.agg(
        F.max(F.when(F.col("indicator") == POLICY_RATE_SERIES, F.col("value"))).alias("policy_rate"),
        F.max(F.when(F.col("indicator") == INFLATION_SERIES, F.col("value"))).alias("inflation"),
    )
    j = with_default.crossJoin(shared).crossJoin(thresholds.select("p25", "p75"))
    score = _macro_score(F.col("default_rate"), F.col("policy_rate"), F.col("inflation"))
    level = (
        F.when(F.col("_s") >= F.col("p75"), "favourable")
        .when(F.col("_s") >= F.col("p25"), "neutral")
        .when(F.col("_s") >= 0.7 * F.col("p25"), "attention")
        .otherwise("unfavourable")
    )
    return (
        j.withColumn("_s", score)
        .select(
            "sector",
            round_half_even("default_rate", 2).alias("default_rate"),
            round_half_even("policy_rate", 2).alias("policy_rate"),
            round_half_even("inflation", 2).alias("inflation"),
            round_half_even("_s", 1).alias("macro_score"),
            level.alias("level"),
        )
        .orderBy("sector")
    )


def default_rate_zscore(with_fallback: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest point of each series against the mean and sample deviation of the
    previous ones (up to 19), graded recommended / regular / attention."""
    pts = _last_points(with_fallback, cfg.macro_points)
    last = F.col("idx") == F.col("_len") - 1
    agg = pts.groupBy("series_id").agg(
        F.max_by("obs_date", "idx").alias("last_date"),
        F.max_by("value", "idx").alias("last_value"),
        F.avg(F.when(~last, F.col("value"))).alias("mean"),
        F.stddev_samp(F.when(~last, F.col("value"))).alias("sd"),
        F.first("source").alias("source"),
    )
    z = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(0.0)).otherwise(
        (F.col("last_value") - F.col("mean")) / F.col("sd")
    )
    zr = round_half_even(z, 3)
    tag = F.when(F.col("z") <= -0.5, "recommended").when(F.col("z") < 0.5, "regular").otherwise("attention")
    return (
        agg.withColumn("z", zr)
        .select(
            "series_id",
            "last_date",
            "last_value",
            "mean",
            "sd",
            "z",
            (F.col("mean") - 0.5 * F.col("sd")).alias("band_low"),
            (F.col("mean") + 0.5 * F.col("sd")).alias("band_high"),
            tag.alias("tag"),
            "source",
        )
        .orderBy("series_id")
    )


def series_moving_average(series: DataFrame) -> DataFrame:
    """Trailing three-point mean of every dated series; null for its first two points."""
    w = Window.partitionBy("series_id").orderBy("obs_date").rowsBetween(-2, 0)
    dated = series.where(F.col("obs_date").isNotNull())
    return dated.select(
        "series_id",
        "obs_date",
        "value",
        F.when(F.count("value").over(w) == 3, F.avg("value").over(w)).alias("ma3"),
    ).orderBy("series_id", "obs_date")


def series_panel(series: DataFrame) -> DataFrame:
    """Dated series side by side, each row with its series' mean and latest point."""
    w = Window.partitionBy("series_id")
    dated = series.where(F.col("obs_date").isNotNull())
    return dated.select(
        "series_id",
        "obs_date",
        "value",
        F.avg("value").over(w).alias("series_mean"),
        F.max("obs_date").over(w).alias("last_date"),
        F.max_by("value", "obs_date").over(w).alias("last_value"),
    ).orderBy("series_id", "obs_date")


def industry_macro_profile(profile: DataFrame, sector_scores: DataFrame) -> DataFrame:
    """Each industry class of the payer profile with its sector, macro score and level."""
    p = profile.select("industry_class", "n_payers", "mean_score").withColumn("sector", sector("industry_class"))
    # one row per sector: eleven rows
    return p.join(F.broadcast(sector_scores.select("sector", "macro_score", "level")), "sector", "left").select(
        "industry_class", "n_payers", "mean_score", "sector", "macro_score", "level"
    )


def dominant_sector(payers: DataFrame, slips: DataFrame) -> DataFrame:
    """The economic sector carrying the most slip face value, with its share."""
    from receivo.operators.registry import registry

    per_payer = (
        slips.where(F.col("payer_id").isNotNull())
        .groupBy("payer_id")
        .agg(money_sum("face_value").alias("value"))
    )
    sectors = registry(payers).select("payer_id", sector(industry_class("industry_code")).alias("sector"))
    j = per_payer.join(sectors, "payer_id", "left").withColumn("sector", F.coalesce("sector", F.lit("services")))
    per_sector = j.groupBy("sector").agg(F.coalesce(money_sum("value"), F.lit(0.0)).alias("value"))
    total = per_sector.agg(money_sum("value").alias("_total"))
    top = per_sector.orderBy(F.desc("value"), F.asc("sector")).limit(1)
    return top.crossJoin(total).select(
        "sector",
        round_half_even("value", 2).alias("value"),
        F.when(F.col("_total") != 0, round_half_even(100.0 * F.col("value") / F.col("_total"), 1)).alias("share_pct"),
    )


__all__ = [
    "series_decode",
    "nested_series_decode",
    "merged_series",
    "series_latest",
    "indicator_snapshot",
    "series_with_fallback",
    "macro_thresholds",
    "sector_macro_score",
    "default_rate_zscore",
    "series_moving_average",
    "series_panel",
    "industry_macro_profile",
    "dominant_sector",
    "merge_series_table",
]
