"""Runnable jobs: each takes a session and the folder holding the input tables
(`<name>.parquet` per table) and returns its result as a DataFrame.

Jobs that write (keyed tables, exports, quarantines, stream outputs) write
under a fresh folder in the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, MODEL_FEATURES, RiskConfig
from receivo.operators import fraud, graph, macro, metrics, models, payers, portfolio, profiling, registry, slips
from receivo.operators import decisions, screening, validation
from receivo.functions.quantiles import exact_percentiles
from receivo.session import new_work_dir
from receivo.sources import sinks, uploads
from receivo.sources.csv_files import read_csv_files
from receivo.sources.tables import Inputs, table_path
from receivo.streaming import feed


def _in(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


def _scored_master(spark, base_dir, cfg=DEFAULT_CONFIG) -> DataFrame:
    i = _in(spark, base_dir)
    return payers.scored_master(i.payers, i.slips, cfg)


def _scored(spark, base_dir, cfg=DEFAULT_CONFIG) -> DataFrame:
    i = _in(spark, base_dir)
    return payers.scored_payers(i.payers, i.slips, cfg)


# ------------------------------------------------------------------ slips and fraud


def slip_enrich(spark, base_dir):
    return slips.slip_enrich(_in(spark, base_dir).slips)


def slip_default_flag(spark, base_dir):
    return slips.slip_default_flag(_in(spark, base_dir).slips)


def issue_date_filter(spark, base_dir, from_date=None, to_date=None):
    return slips.issue_date_filter(_in(spark, base_dir).slips, from_date, to_date)


def monthly_volume(spark, base_dir):
    return slips.monthly_volume(_in(spark, base_dir).slips)


def settlement_mix(spark, base_dir):
    return slips.settlement_mix(_in(spark, base_dir).slips)


def duplicate_marks(spark, base_dir):
    """Marks every slip row and writes the marked slip table."""
    marked = fraud.duplicate_marks_view(_in(spark, base_dir).slips)
    out = new_work_dir(spark, "marked_slips")
    marked.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def duplicate_groups(spark, base_dir):
    return fraud.duplicate_groups(_in(spark, base_dir).slips)


def top_duplicate_groups(spark, base_dir):
    return fraud.top_duplicate_groups(_in(spark, base_dir).slips)


def payer_duplicate_profile(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return fraud.payer_duplicate_profile(_in(spark, base_dir).slips, cfg)


def fraud_stats(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return fraud.fraud_stats(_in(spark, base_dir).slips, cfg)


def top_duplicate_payers(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return fraud.top_duplicate_payers(_in(spark, base_dir).slips, cfg=cfg)


def suspect_list(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return fraud.suspect_list(_in(spark, base_dir).slips, cfg)


def issuer_risk_summary(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return fraud.issuer_risk_summary(_in(spark, base_dir).slips, cfg)


def approx_distinct_issuers(spark, base_dir):
    return fraud.approx_distinct_issuers(_in(spark, base_dir).slips)


def issuer_payer_clusters(spark, base_dir):
    return graph.issuer_payer_clusters(_in(spark, base_dir).slips)


def payer_features(spark, base_dir):
    return fraud.payer_features(_in(spark, base_dir).slips)


# ------------------------------------------------------------------ registry and payers


def payer_filter(spark, base_dir, pattern=None, states=None, industries=None):
    return registry.payer_filter(_in(spark, base_dir).payers, pattern, states, industries)


def credit_score(spark, base_dir):
    return registry.credit_score(_in(spark, base_dir).payers)


def delay_p75(spark, base_dir):
    return registry.delay_p75(_in(spark, base_dir).payers)


def approx_delay_cap(spark, base_dir):
    return registry.approx_delay_cap(_in(spark, base_dir).payers)


def industry_classify(spark, base_dir):
    return registry.industry_classify(_in(spark, base_dir).payers)


def industry_name_lookup(spark, base_dir):
    i = _in(spark, base_dir)
    return registry.industry_name_lookup(i.payers, i.industry_names)


def filter_options(spark, base_dir):
    return registry.filter_options(_in(spark, base_dir).payers)


def top_states(spark, base_dir):
    return registry.top_states(_in(spark, base_dir).payers)


def score_by_state(spark, base_dir):
    return registry.score_by_state(_in(spark, base_dir).payers)


def payer_label(spark, base_dir):
    i = _in(spark, base_dir)
    return payers.payer_label(i.payers, i.slips)


def payer_master(spark, base_dir):
    i = _in(spark, base_dir)
    return payers.payer_master(i.payers, i.slips)


def scored_payers(spark, base_dir):
    """Scores every registered payer and writes the scored table keyed by payer_id."""
    out = new_work_dir(spark, "scored_payers")
    sinks.merge_keyed(spark, out, _scored(spark, base_dir), ["payer_id"])
    return sinks.read_keyed(spark, out)


def active_payers(spark, base_dir, pattern=None, states=None, industries=None, from_date=None, to_date=None):
    i = _in(spark, base_dir)
    return payers.active_payers(i.payers, i.slips, pattern, states, industries, from_date, to_date)


def payer_ranking(spark, base_dir, **filters):
    return payers.payer_ranking(_scored(spark, base_dir), **filters)


def payer_score_upsert(spark, base_dir, folder=None):
    """Merges the scored payers into the keyed score table in `folder` (a new one by default)
    twice; the second merge is a no-op."""
    cols = ["payer_id", "score", "rating", "target", "fraud_flag"]
    fresh = _scored(spark, base_dir).select(*cols).checkpoint(eager=True)
    out = folder or new_work_dir(spark, "payer_scores")
    sinks.merge_keyed(spark, out, fresh, ["payer_id"])
    sinks.merge_keyed(spark, out, fresh, ["payer_id"])
    return sinks.read_keyed(spark, out)


def registry_validation(spark, base_dir):
    """Counts failing registry rows per check; writes the quarantine and the clean registry."""
    p = _in(spark, base_dir).payers
    out = new_work_dir(spark, "registry_validation")
    validation.registry_quarantine(p).write.mode("errorifexists").parquet(f"{out}/quarantine")
    validation.clean_registry(p).write.mode("errorifexists").parquet(f"{out}/clean")
    return validation.quarantined_counts(spark.read.parquet(f"{out}/quarantine"), (*validation.ROW_REGISTRY_CHECKS, "repeated_row"))


def slip_validation(spark, base_dir):
    """Counts failing slip rows per check and writes them, with their checks, to a quarantine."""
    i = _in(spark, base_dir)
    out = new_work_dir(spark, "slip_validation")
    validation.slip_quarantine(i.slips, i.payers).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return validation.quarantined_counts(spark.read.parquet(f"{out}/quarantine"), (*validation.ROW_SLIP_CHECKS, "exact_redelivery"))


# ------------------------------------------------------------------ profiles


def null_profile(spark, base_dir):
    i = _in(spark, base_dir)
    return profiling.null_profile(payers.payer_master(i.payers, i.slips))


def histogram(spark, base_dir, column="score", n_bins=40, group_col=None):
    """Histogram of a scored-payer column (the credit score, 40 bins, by default)."""
    return profiling.histogram(_scored_master(spark, base_dir), column, n_bins, group_col)


def distribution_centres(spark, base_dir):
    return profiling.distribution_centres(_in(spark, base_dir).payers)


def delay_box_by_state(spark, base_dir):
    return profiling.delay_box_by_state(_in(spark, base_dir).payers)


def box_by_label(spark, base_dir):
    i = _in(spark, base_dir)
    return profiling.box_by_label(payers.master_with_label(i.payers, i.slips))


def label_mix(spark, base_dir):
    i = _in(spark, base_dir)
    return profiling.label_mix(payers.payer_label(i.payers, i.slips))


def correlation_matrix(spark, base_dir):
    i = _in(spark, base_dir)
    return profiling.correlation_matrix(payers.master_with_label(i.payers, i.slips))


def label_correlation(spark, base_dir):
    return profiling.label_correlation(correlation_matrix(spark, base_dir))


def score_drivers(spark, base_dir):
    return profiling.score_drivers(_scored_master(spark, base_dir))


def industry_profile(spark, base_dir):
    i = _in(spark, base_dir)
    return profiling.industry_profile(_scored_master(spark, base_dir), i.industry_names, i.payers)


def top_industries(spark, base_dir):
    return profiling.top_industries(industry_profile(spark, base_dir))


def rating_default_rates(spark, base_dir):
    return profiling.rating_default_rates(_scored(spark, base_dir))


# ------------------------------------------------------------------ metrics on the stand-in probability


def _stand_in(spark, base_dir):
    i = _in(spark, base_dir)
    m = payers.master_with_label(i.payers, i.slips)
    return metrics.stand_in_probability(m).where(F.col("p").isNotNull())


def roc_curve(spark, base_dir):
    return metrics.roc_curve(_stand_in(spark, base_dir)).select("threshold", "tp", "fp", "tpr", "fpr")


def roc_auc(spark, base_dir):
    return metrics.roc_auc(metrics.roc_curve(_stand_in(spark, base_dir)))


def average_precision(spark, base_dir):
    return metrics.average_precision(metrics.roc_curve(_stand_in(spark, base_dir)))


def confusion_matrix(spark, base_dir):
    return metrics.confusion_matrix(_stand_in(spark, base_dir))


def divergence_flag(spark, base_dir):
    return metrics.stand_in_divergence(_scored_master(spark, base_dir))


def ml_opinion_kpis(spark, base_dir):
    return metrics.ml_opinion_kpis(divergence_flag(spark, base_dir))


def verdict_warnings(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    """Macro and divergence warnings beside the registry's buy verdict."""
    v = portfolio.portfolio_verdict(_scored(spark, base_dir), cfg).select("verdict")
    z = default_rate_zscore(spark, base_dir).where(F.col("series_id") == "default_pj_total").select("tag")
    tag = z.agg(F.coalesce(F.first("tag"), F.lit("regular")).alias("macro_tag"))
    div = divergence_flag(spark, base_dir).agg((100.0 * F.avg("divergence")).alias("pct_divergent"))
    return v.crossJoin(tag).crossJoin(div).select(
        "verdict",
        "macro_tag",
        F.when((F.col("macro_tag") == "attention") & (F.col("verdict") == "recommended"), 1)
        .otherwise(0)
        .alias("macro_warning"),
        "pct_divergent",
        F.when(F.col("pct_divergent") > cfg.divergence_warning_pct, 1).otherwise(0).alias("divergence_warning"),
    )


# ------------------------------------------------------------------ models


def _labelled(spark, base_dir):
    i = _in(spark, base_dir)
    return payers.master_with_label(i.payers, i.slips)


def stratified_split(spark, base_dir):
    return models.stratified_split(_labelled(spark, base_dir))


def impute_and_scale(spark, base_dir):
    lab = _labelled(spark, base_dir)
    split = models.stratified_split(lab)
    data = lab.select("payer_id", *MODEL_FEATURES).join(split, "payer_id")
    return models.impute_and_scale(data)


def class_weights(spark, base_dir):
    lab = _labelled(spark, base_dir)
    split = models.stratified_split(lab)
    return models.class_weights(split.where(F.col("split") == "train"))


def _family(spark, base_dir, family):
    run = models.train_models(_labelled(spark, base_dir), families=(family,))
    return models.model_rows(run).select("model", "cv_auc_mean", "cv_auc_std", "test_auc", "test_ap")


def logistic_model(spark, base_dir):
    return _family(spark, base_dir, "logistic")


def forest_model(spark, base_dir):
    return _family(spark, base_dir, "forest")


def boosted_model(spark, base_dir):
    return _family(spark, base_dir, "boosted")


# One training run serves every model report of the same inputs in a session:
# the leaderboard, folds, calibration, importances and probabilities all
# describe the same fitted models.
_RUNS: dict = {}


def _run(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG, labelled: DataFrame | None = None):
    """The models trained on `labelled`, by default the payers of the input folder."""
    if labelled is None:
        labelled = _labelled(spark, base_dir)
    # written out, since both the stamp and the training read it
    labelled = labelled.select("payer_id", "target", *MODEL_FEATURES).checkpoint(eager=True)
    # the rows themselves are part of the key, so changed inputs are trained on anew
    stamp = labelled.agg(F.count("*"), F.sum(F.xxhash64(*labelled.columns).cast("decimal(38,0)"))).first()
    key = (id(spark), tuple(stamp), cfg)
    run = _RUNS.get(key)
    if run is None:
        run = models.train_models(labelled, cfg.models)
        _RUNS.clear()
        _RUNS[key] = run
    return run


def cross_validation(spark, base_dir):
    return models.cv_rows(_run(spark, base_dir))


def model_leaderboard(spark, base_dir):
    return models.model_rows(_run(spark, base_dir))


def platt_calibration(spark, base_dir):
    return models.calibration_table(_run(spark, base_dir))


def feature_importance(spark, base_dir):
    return models.feature_importance(_run(spark, base_dir))


def ml_probability(spark, base_dir):
    run = _run(spark, base_dir)
    return models.ml_probability(run, _scored_master(spark, base_dir))


def stored_model_scoring(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    """Trains on the registry and its slips, stores the calibrated model, and scores the next
    registry delivery with what was stored."""
    i = _in(spark, base_dir)
    out = new_work_dir(spark, "stored_model")
    _run(spark, base_dir, cfg).scorer.save(spark, out)
    scorer = models.Scorer.load(spark, out)
    return models.score_delivery(scorer, registry.with_score(registry.registry(i.payers_next), cfg), registry.registry(i.payers))


def out_of_time_validation(spark, base_dir, cut="2024-01-01", cfg: RiskConfig = DEFAULT_CONFIG):
    """Models trained on slips issued before `cut`, judged by the slips issued since."""
    i = _in(spark, base_dir)
    scored = registry.with_score(registry.registry(i.payers), cfg).checkpoint(eager=True)
    past, later = (scored.join(period, "payer_id") for period in slips.labels_before_and_since(i.slips, cut))
    return models.out_of_time_validation(past, later, cfg.models)


# ------------------------------------------------------------------ portfolio


def portfolio_intake(spark, base_dir):
    return portfolio.portfolio_intake(_in(spark, base_dir).candidates)


def known_payers(spark, base_dir):
    return portfolio.known_payers(_scored(spark, base_dir), _in(spark, base_dir).candidates)


def new_payer_slips(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.new_payer_slips(i.payers, i.candidates)


def payer_history_status(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.payer_history_status(i.payers, i.slips, i.candidates)


def portfolio_coverage(spark, base_dir):
    return portfolio.portfolio_coverage(_scored(spark, base_dir), _in(spark, base_dir).candidates)


def portfolio_kpis(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    """Scores and suspects both come from one aggregate of the slips per payer."""
    i = _in(spark, base_dir)
    activity = fraud.payer_activity(i.slips, cfg).checkpoint(eager=True)
    scored = registry.with_score(payers.with_activity(i.payers, activity), cfg)
    return portfolio.portfolio_kpis(scored, activity)


def portfolio_verdict(spark, base_dir):
    return portfolio.portfolio_verdict(_scored(spark, base_dir))


def known_payer_verdict(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.known_payer_verdict(portfolio.known_payers(_scored(spark, base_dir), i.candidates), i.candidates)


def new_payer_fraud(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.new_payer_fraud(i.payers, i.candidates)


def new_payer_verdict(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.new_payer_verdict(_scored(spark, base_dir), i.payers, i.candidates)


def new_payer_profile(spark, base_dir):
    i = _in(spark, base_dir)
    return portfolio.new_payer_profile(i.payers, i.candidates)


def top_exposures(spark, base_dir):
    return portfolio.top_exposures(known_payers(spark, base_dir))


def exposure_by_rating(spark, base_dir):
    return portfolio.exposure_by_rating(known_payers(spark, base_dir))


def rating_mix(spark, base_dir):
    scored = _scored(spark, base_dir)
    return portfolio.rating_mix(scored, portfolio.known_payers(scored, _in(spark, base_dir).candidates))


def issuer_concentration(spark, base_dir):
    return portfolio.issuer_concentration(_in(spark, base_dir).candidates)


def payer_concentration(spark, base_dir):
    return portfolio.payer_concentration(_in(spark, base_dir).candidates)


def portfolio_assessment(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    """The whole candidate-portfolio run; writes the coverage, known-payer and new-payer tables."""
    i = _in(spark, base_dir)
    scored = payers.scored_payers(i.payers, i.slips, cfg).checkpoint(eager=True)
    out = new_work_dir(spark, "portfolio")
    portfolio.portfolio_coverage(scored, i.candidates).write.mode("errorifexists").parquet(f"{out}/coverage")
    portfolio.known_payers(scored, i.candidates).write.mode("errorifexists").parquet(f"{out}/known_payers")
    portfolio.new_payer_slips(i.payers, i.candidates).write.mode("errorifexists").parquet(f"{out}/new_payer_slips")
    return portfolio.portfolio_assessment(i.payers, i.slips, i.candidates, scored, cfg)


def purchase_selection(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    return decisions.purchase_selection(known_payers(spark, base_dir), cfg)


def portfolio_expected_loss(spark, base_dir):
    i = _in(spark, base_dir)
    return decisions.expected_loss(registry.credit_score(i.payers), i.slips, i.candidates)


def portfolio_sector_risk(spark, base_dir):
    i = _in(spark, base_dir)
    sectors, trends = sector_macro_score(spark, base_dir), default_rate_zscore(spark, base_dir)
    return decisions.sector_risk(registry.industry_classify(i.payers), registry.credit_score(i.payers), i.candidates, sectors, trends)


def fraud_threshold_grid(spark, base_dir, share_pcts=range(1, 31), issuer_thresholds=range(2, 31)):
    return decisions.fraud_threshold_grid(fraud.payer_activity(_in(spark, base_dir).slips), share_pcts, issuer_thresholds)


def csv_assessment(spark, folder, cfg: RiskConfig = DEFAULT_CONFIG):
    """Scores the registry straight from delivered CSV files, with each payer's exposure in the portfolio.

    `folder` holds the files in `payers`, `slips` and `candidates`. Records that
    cannot be read, and registry records without a payer, go to a quarantine;
    it and the counts per file are written beside the result.
    """
    read = {name: read_csv_files(spark, f"{folder}/{name}", name, ("payer_id",) if name == "payers" else ()) for name in ("payers", "slips", "candidates")}
    scored = payers.scored_payers(read["payers"].rows, read["slips"].rows, cfg).checkpoint(eager=True)
    known = portfolio.known_payers(scored, read["candidates"].rows).select("payer_id", "exposure")
    out = new_work_dir(spark, "csv_assessment")
    for name, table in read.items():
        table.quarantine.write.parquet(f"{out}/quarantine/table={name}")
        table.counts.write.parquet(f"{out}/counts/table={name}")
    scored.join(known, "payer_id", "left").write.parquet(f"{out}/payers")
    return spark.read.parquet(f"{out}/payers")


# ------------------------------------------------------------------ exports


def _by_score():
    return [F.desc("score"), "payer_id"]



def export_suspects(spark, base_dir):
    """Suspect payers with their duplicate profile, as a ';' CSV with decimal commas."""
    prof = fraud.payer_duplicate_profile(_in(spark, base_dir).slips).where(F.col("fraud_flag") == 1)
    out = prof.select(
        "payer_id",
        "n_slips",
        "n_dup_id",
        "n_dup_content",
        "n_dup_any",
        "n_issuers",
        F.rint(F.col("dup_share") * 1000.0).alias("_pm"),
        "reason",
    ).select("*", (F.col("_pm") / 10.0).alias("dup_pct")).drop("_pm")
    out = out.select(
        "payer_id", "n_slips", "n_dup_id", "n_dup_content", "n_dup_any", "n_issuers", "dup_pct", "reason"
    )
    return sinks.export_csv(out, new_work_dir(spark, "export_suspects"), [F.desc("dup_pct"), "payer_id"], sep=";", decimal_comma=True)


def export_known_payers(spark, base_dir):
    """Known portfolio payers with score, rating, fraud flag, liquidity and exposure, as a ';' CSV."""
    i = _in(spark, base_dir)
    scored = payers.scored_master(i.payers, i.slips)
    known = portfolio.known_payers(scored, i.candidates).join(
        scored.select("payer_id", "payer_liquidity_1m"), "payer_id"
    )
    out = known.select(
        "payer_id",
        "state",
        "industry_code",
        "score",
        "rating",
        "fraud_flag",
        "payer_liquidity_1m",
        (F.rint(F.col("exposure") * 100.0) / 100.0).alias("exposure"),
    )
    return sinks.export_csv(out, new_work_dir(spark, "export_known_payers"), _by_score(), sep=";", decimal_comma=True)


def export_divergent(spark, base_dir):
    """Payers whose model probability contradicts their score, with both flags and the reason."""
    run = _run(spark, base_dir)
    scored = _scored_master(spark, base_dir)
    prob = models.ml_probability(run, scored)
    flags = metrics.divergence_flag(prob.select("payer_id", "score", "probability"))
    reason = F.when(F.col("high_score_low_prob") == 1, "high score, low probability").otherwise(
        "low score, high probability"
    )
    out = (
        flags.where(F.col("divergence") == 1)
        .join(scored.select("payer_id", "state", "industry_code", "rating"), "payer_id")
        .select(
            "payer_id",
            "state",
            "industry_code",
            "score",
            "rating",
            "probability",
            "high_score_low_prob",
            "low_score_high_prob",
            reason.alias("reason"),
        )
    )
    return sinks.export_csv(out, new_work_dir(spark, "export_divergent"), _by_score(), sep=";", decimal_comma=True)


def export_no_history(spark, base_dir):
    """Registered payers without slips, as a ';' CSV with decimal commas and Title Case headers."""
    scored = _scored_master(spark, base_dir)
    out = scored.where(F.col("no_history") == 1).select(
        "payer_id",
        "state",
        "industry_code",
        "score",
        "rating",
        "materiality_score",
        "quantity_score",
        "payer_liquidity_1m",
        "fraud_flag",
    )
    return sinks.export_csv(out, new_work_dir(spark, "export_no_history"), _by_score(), sep=";", decimal_comma=True, title_case=True)


def export_ranking(spark, base_dir):
    """Every scored payer in rank order, as a plain comma-separated CSV."""
    out = _scored(spark, base_dir).select(
        "payer_id", "state", "industry_code", "score", "rating", "target"
    )
    return sinks.export_csv(out, new_work_dir(spark, "export_ranking"), _by_score())


# ------------------------------------------------------------------ macro


def _payloads(spark, base_dir):
    return _in(spark, base_dir).macro_payloads


def series_decode(spark, base_dir):
    return macro.series_decode(_payloads(spark, base_dir))


def nested_series_decode(spark, base_dir):
    return macro.nested_series_decode(_payloads(spark, base_dir))


def _merge_series(spark, base_dir, folder=None) -> tuple[DataFrame, str]:
    """Upsert every decoded point into the keyed series table in `folder`; returns it and its folder."""
    out = folder or new_work_dir(spark, "macro_series")
    macro.merge_series_table(spark, out, _payloads(spark, base_dir))
    return sinks.read_keyed(spark, out), out


def macro_series_merge(spark, base_dir, folder=None):
    series, _ = _merge_series(spark, base_dir, folder)
    return series.select("series_id", "period", "obs_date", "value", "fetched_at")


def _series(spark, base_dir):
    return macro.merged_series(_payloads(spark, base_dir))


def series_latest(spark, base_dir):
    return macro.series_latest(_series(spark, base_dir))


def indicator_snapshot(spark, base_dir):
    return macro.indicator_snapshot(macro.series_latest(_series(spark, base_dir)))


def series_with_fallback(spark, base_dir):
    """Short series replaced by the default history, dated from the latest fetch."""
    p = _payloads(spark, base_dir)
    return macro.series_with_fallback(macro.merged_series(p), macro.default_as_of(p))


def macro_thresholds(spark, base_dir):
    return macro.macro_thresholds(_series(spark, base_dir))


def sector_macro_score(spark, base_dir):
    s = _series(spark, base_dir)
    return macro.sector_macro_score(macro.indicator_snapshot(macro.series_latest(s)), macro.macro_thresholds(s))


def default_rate_zscore(spark, base_dir):
    return macro.default_rate_zscore(series_with_fallback(spark, base_dir))


def series_moving_average(spark, base_dir):
    return macro.series_moving_average(_series(spark, base_dir))


def series_panel(spark, base_dir):
    return macro.series_panel(_series(spark, base_dir))


def industry_macro_profile(spark, base_dir):
    return macro.industry_macro_profile(industry_profile(spark, base_dir), sector_macro_score(spark, base_dir))


def dominant_sector(spark, base_dir):
    i = _in(spark, base_dir)
    return macro.dominant_sector(i.payers, i.slips)


def macro_refresh(spark, base_dir, folder=None):
    """Lands responses into the merged series table (rerun-safe), writes the indicator
    snapshot with its sources, and scores every sector against the thresholds."""
    series, _ = _merge_series(spark, base_dir, folder)
    snapshot = macro.indicator_snapshot(macro.series_latest(series))
    out = new_work_dir(spark, "indicator_snapshot")
    snapshot.write.mode("errorifexists").parquet(out)
    snap = spark.read.parquet(out)
    return macro.sector_macro_score(snap, macro.macro_thresholds(series))


# ------------------------------------------------------------------ ingestion and streams


def slip_upload_ingest(spark, base_dir):
    """Parses uploaded CSV lines; writes accepted rows, the quarantine and per-upload counts."""
    lines = _in(spark, base_dir).upload_lines
    accepted, rejected = uploads.parse_uploads(lines)
    out = new_work_dir(spark, "uploads")
    accepted.write.mode("errorifexists").parquet(f"{out}/slips")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    uploads.upload_summary(lines, spark.read.parquet(f"{out}/slips"), spark.read.parquet(f"{out}/quarantine")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/slips")


def slip_feed_ingest(spark, base_dir, folder=None):
    """Reads what has arrived since the last run with the same `folder` (all of it in a new one)."""
    out = folder or new_work_dir(spark, "slip_feed")
    stream = feed.slip_stream(spark, table_path(base_dir, "slips"))
    feed.slip_feed_ingest(stream, f"{out}/table", f"{out}/checkpoint")
    return feed.read_slip_table(spark, f"{out}/table")


def streaming_payer_totals(spark, base_dir, folder=None):
    """Reads what has arrived since the last run with the same `folder` (all of it in a new one)."""
    out = folder or new_work_dir(spark, "payer_totals")
    stream = feed.slip_stream(spark, table_path(base_dir, "slips"))
    feed.streaming_payer_totals(spark, stream, f"{out}/table", f"{out}/checkpoint")
    return feed.payer_totals_table(spark, f"{out}/table")


def incoming_duplicates(spark, base_dir, folder=None):
    """Reads what has arrived since the last run with the same `folder` (all of it in a new one)."""
    out = folder or new_work_dir(spark, "incoming_duplicates")
    return feed.incoming_duplicates(spark, feed.slip_stream(spark, table_path(base_dir, "slips")), out)


def late_arrivals_report(spark, base_dir, folder=None):
    """Reads what has arrived since the last run with the same `folder` (all of it in a new one)."""
    out = folder or new_work_dir(spark, "late_arrivals")
    stream = feed.slip_stream(spark, table_path(base_dir, "slips"))
    feed.late_arrivals(spark, stream, f"{out}/table", f"{out}/checkpoint")
    return feed.late_arrivals_report(spark, f"{out}/table")


# ------------------------------------------------------------------ whole run


def full_assessment(spark, base_dir, cfg: RiskConfig = DEFAULT_CONFIG):
    """The whole historical run: marks duplicates, builds the payer table with labels and
    scores, trains and calibrates the models, adds probabilities and the industry profile.
    Intermediate tables are written under one folder; the per-payer result is returned."""
    i = _in(spark, base_dir)
    out = new_work_dir(spark, "assessment")
    fraud.duplicate_marks_view(i.slips).write.mode("errorifexists").parquet(f"{out}/marked_slips")
    scored = payers.scored_master(i.payers, i.slips, cfg)
    scored.write.mode("errorifexists").parquet(f"{out}/payers")
    scored = spark.read.parquet(f"{out}/payers")
    run = _run(spark, base_dir, cfg, scored)
    models.model_rows(run).write.mode("errorifexists").parquet(f"{out}/models")
    prob = models.ml_probability(run, scored)
    profiling.industry_profile(scored, i.industry_names, i.payers).write.mode("errorifexists").parquet(f"{out}/industries")
    result = scored.select(*payers.SCORED_COLUMNS).join(prob.select("payer_id", "probability", "ml_scored", "divergence"), "payer_id")
    result.write.mode("errorifexists").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def _selection(i: Inputs, pattern, states, industries, from_date, to_date) -> tuple[DataFrame, DataFrame]:
    """The registry rows of the payers that a user's filters keep, and the slips issued in the range.

    Slips of other payers stay, since they still count when duplicates are marked.
    """
    kept = payers.active_payers(i.payers, i.slips, pattern, states, industries, from_date, to_date)
    return i.payers.join(kept.select("payer_id"), "payer_id", "left_semi"), slips.issue_date_filter(i.slips, from_date, to_date)


def filtered_assessment(
    spark,
    base_dir,
    pattern=None,
    states=("SP", "RJ"),
    industries=None,
    from_date="2023-01-01",
    to_date="2024-06-30",
    dup_share_threshold=DEFAULT_CONFIG.dup_share_threshold,
    issuer_threshold=DEFAULT_CONFIG.issuer_threshold,
    test_share=DEFAULT_CONFIG.models.test_share,
    trees=DEFAULT_CONFIG.models.forest_trees,
):
    """The whole assessment over a selection of payers and issue dates, with its own thresholds.

    Delay cap, scores, duplicates and models all follow the selection. Fails
    with `TooFewPayers` when it leaves fewer than 10 payers.
    """
    model_cfg = replace(DEFAULT_CONFIG.models, test_share=test_share, forest_trees=trees)
    cfg = replace(DEFAULT_CONFIG, dup_share_threshold=dup_share_threshold, issuer_threshold=issuer_threshold, models=model_cfg)
    chosen, history = _selection(_in(spark, base_dir), pattern, states, industries, from_date, to_date)
    scored = payers.scored_master(chosen, history, cfg).checkpoint(eager=True)
    run = models.train_models(scored, cfg.models)
    prob = models.ml_probability(run, scored).select("payer_id", "probability", "divergence")
    columns = ("payer_id", "n_slips", "n_issuers", "dup_share", "fraud_flag", "target", "score", "rating")
    return scored.select(*columns).join(prob, "payer_id")


def filtered_portfolio_assessment(
    spark,
    base_dir,
    pattern=None,
    states=("SP", "RJ"),
    industries=None,
    from_date="2023-01-01",
    to_date="2024-06-30",
    dup_share_threshold=DEFAULT_CONFIG.dup_share_threshold,
    issuer_threshold=DEFAULT_CONFIG.issuer_threshold,
):
    """The whole portfolio on offer, judged by a selection of payers and issue dates.

    Payers outside the selection count as unregistered, so their slips on offer
    are new slips; the thresholds hold for those as for the history. Fails with
    `TooFewPayers` when the selection leaves fewer than 10 payers.
    """
    cfg = replace(DEFAULT_CONFIG, dup_share_threshold=dup_share_threshold, issuer_threshold=issuer_threshold)
    i = _in(spark, base_dir)
    chosen, history = _selection(i, pattern, states, industries, from_date, to_date)
    chosen = chosen.checkpoint(eager=True)
    scored = payers.scored_payers(chosen, history, cfg).checkpoint(eager=True)
    return portfolio.portfolio_assessment(chosen, history, i.candidates, scored, cfg)


def payer_score_drift(spark, base_dir):
    """Merges the scores of two registry deliveries into a keyed table and compares it before and after."""
    i = _in(spark, base_dir)
    out = new_work_dir(spark, "payer_scores")
    sinks.merge_keyed(spark, out, registry.credit_score(i.payers).select("payer_id", "score", "rating"), ["payer_id"])
    before = sinks.read_keyed(spark, out)
    sinks.merge_keyed(spark, out, registry.credit_score(i.payers_next).select("payer_id", "score", "rating"), ["payer_id"])
    return screening.score_drift(before, sinks.read_keyed(spark, out))


def candidate_screening(spark, base_dir):
    i = _in(spark, base_dir)
    return screening.candidate_screening(i.candidates, i.slips, _scored(spark, base_dir), payer_history_status(spark, base_dir))


def payment_vintages(spark, base_dir):
    return screening.payment_vintages(_in(spark, base_dir).slips)


def model_opinion_by_rating(spark, base_dir):
    """The model's view of every rating, in the registry and among the portfolio's known payers."""
    rated = _scored(spark, base_dir).select("payer_id", "rating")
    opinion = ml_probability(spark, base_dir).select("payer_id", "probability", "divergence").join(rated, "payer_id")
    offered = _in(spark, base_dir).candidates.select("payer_id").distinct()
    return screening.opinion_by_rating(opinion, opinion.join(offered, "payer_id", "left_semi"))


def risk_distributions(spark, base_dir):
    """Histograms of late slips' delay, new payers' slip values, and known payers' score and
    liquidity, each with its centre (a mean for the values, else a median)."""
    i = _in(spark, base_dir)
    known = _scored_master(spark, base_dir).join(i.candidates.select("payer_id").distinct(), "payer_id", "left_semi")
    sources = (
        ("late_delay", slips.slip_enrich(i.slips).where("late = 1"), "delay_days", 40),
        ("new_slip_value", portfolio.new_payer_slips(i.payers, i.candidates), "face_value", 20),
        ("known_score", known, "score", 30),
        ("known_liquidity", known, "payer_liquidity_1m", 25),
    )
    out = None
    for name, rows, column, bins in sources:
        if name == "new_slip_value":
            centre = rows.agg(F.avg(column).alias("centre"))
        else:
            centre = exact_percentiles(rows, column, [0.5]).select(F.get("quantiles", 0).alias("centre"))
        part = profiling.histogram(rows, column, bins).crossJoin(F.broadcast(centre))
        part = part.select(F.lit(name).alias("distribution"), "bin", "lower", "upper", "n", "centre")
        out = part if out is None else out.unionByName(part)
    return out
