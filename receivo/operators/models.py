"""Second-opinion models: which payers look good to a classifier trained on the
six registry features, compared with the rule-based score.

The training table is one row per payer, so it is checkpointed once and every
fit reads it from there. Folds, imputation, scaling and class weights are all
plain DataFrame expressions; only the learners are `pyspark.ml` estimators.
Independent fits (folds, families) run as concurrent Spark jobs.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivo.config import DEFAULT_CONFIG, MODEL_FEATURES, ModelConfig
from receivo.functions.columns import round_half_even
from receivo.functions.quantiles import exact_percentiles
from receivo.operators.metrics import average_precision, roc_curve

FAMILIES = ("logistic", "forest", "boosted")
_START_ORDER = ("forest", "boosted", "logistic")
_BUCKET_BITS = 12


# ---------------------------------------------------------------- split


def stratified_split(labelled: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG.models) -> DataFrame:
    """Reproducible stratified hold-out and five training folds.

    Payers are ordered inside their class by a seeded hash of the id. The
    order is numbered without a single-task window: rows fall in 4096
    order-preserving hash buckets (the top bits of the hash), are numbered
    inside (class, bucket), and offset by the sizes of the earlier buckets.
    The first t_c payers of class c are the test set, where the t_c add up to
    ceil(share * n) and each is within one of share * n_c.
    """
    h = F.xxhash64(F.lit(cfg.seed), F.col("payer_id"))
    rows = labelled.select("payer_id", "target").withColumns({"_h": h, "_b": F.shiftright(h, 64 - _BUCKET_BITS)})
    sizes = rows.groupBy("target", "_b").agg(F.count(F.lit(1)).alias("_size"))
    # at most 2 * 4096 rows
    before = Window.partitionBy("target").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("target", "_b", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    quota = _test_quota(sizes, cfg.test_share)
    local = F.row_number().over(Window.partitionBy("target", "_b").orderBy("_h", "payer_id"))
    numbered = (
        rows.withColumn("_local", local)
        .join(F.broadcast(offsets), ["target", "_b"])
        .join(F.broadcast(quota), "target")
        .withColumn("_rank", F.col("_off") + F.col("_local"))
    )
    test = F.col("_rank") <= F.col("_t")
    fold = F.when(~test, F.pmod(F.col("_rank") - F.col("_t") - 1, F.lit(cfg.n_folds))).cast("int")
    return numbered.select(
        "payer_id", "target", F.when(test, "test").otherwise("train").alias("split"), fold.alias("fold")
    )


def _test_quota(sizes: DataFrame, share: float) -> DataFrame:
    """Test rows per class: floors of share * n_c, plus the remainder to the largest fractions."""
    per_class = sizes.groupBy("target").agg(F.sum("_size").alias("_n"))
    eps = 1e-9
    exact = F.col("_n") * F.lit(share)
    base = F.floor(exact + eps)
    whole = Window.partitionBy()
    total = F.ceil(F.sum(exact).over(whole) - eps)
    remainder = total - F.sum(base).over(whole)
    pick = F.row_number().over(Window.orderBy(F.desc(exact - base), "target"))
    # two classes: the windows run on two rows
    return per_class.select(
        "target", (base + F.when(pick <= remainder, 1).otherwise(0)).cast("long").alias("_t")
    )


# ---------------------------------------------------------------- preprocessing


@dataclass(frozen=True)
class ScalingStats:
    """Imputation and scaling fitted on training rows: a median, mean and population
    deviation per feature. A few numbers per feature, kept on the driver like the
    statistics of Spark ML's own imputer and scaler models."""

    median: dict
    mean: dict
    sd: dict


def fit_impute_scale(train: DataFrame, features=MODEL_FEATURES) -> ScalingStats:
    """Median per feature, then mean and population deviation of the imputed values.
    Two distributed aggregations; only their one-row results reach the driver."""
    long = train.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], list(features), "_f", "_v")
    q = exact_percentiles(long, "_v", [0.5], ["_f"]).select("_f", F.get("quantiles", 0).alias("_m"))
    median = {c: None for c in features}
    median.update({r["_f"]: r["_m"] for r in q.collect()})
    imputed = train.select(*[F.coalesce(F.col(c), F.lit(median[c])).alias(c) for c in features])
    m = imputed.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in features], *[F.stddev_pop(c).alias(f"sd_{c}") for c in features]
    ).first()
    return ScalingStats(median, {c: m[f"mean_{c}"] for c in features}, {c: m[f"sd_{c}"] for c in features})


def apply_impute_scale(df: DataFrame, stats: ScalingStats, features=MODEL_FEATURES) -> DataFrame:
    """Impute with the fitted medians, centre and scale (a zero deviation scales by 1)."""
    scaled = {}
    for c in features:
        sd = stats.sd[c] if stats.sd[c] else 1.0
        mean = stats.mean[c] if stats.mean[c] is not None else 0.0
        filled = F.coalesce(F.col(c).cast("double"), F.lit(stats.median[c]).cast("double"))
        scaled[c] = (filled - F.lit(mean)) / F.lit(sd)
    return df.withColumns(scaled)


def impute_and_scale(labelled_split: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Every payer's features imputed and scaled with statistics of the training rows."""
    stats = fit_impute_scale(labelled_split.where(F.col("split") == "train"), features)
    return apply_impute_scale(labelled_split, stats, features).select("payer_id", "split", "target", *features)


def class_weights(train: DataFrame) -> DataFrame:
    """Training weight per family and class: n / (2 n_class) for the logistic model
    and the forest; max(1, negatives / positives) on positives for boosting."""
    counts = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("target") == 1).alias("n_pos"),
        F.count_if(F.col("target") == 0).alias("n_neg"),
    )
    rows = []
    for fam in FAMILIES:
        for t in (0, 1):
            rows.append((fam, t))
    grid = train.sparkSession.createDataFrame(rows, "model string, target int")
    n_c = F.when(F.col("target") == 1, F.col("n_pos")).otherwise(F.col("n_neg"))
    balanced = F.try_divide(F.col("n").cast("double"), 2.0 * n_c)
    boost = F.when(
        F.col("target") == 1, F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")), F.lit(1.0)))
    ).otherwise(F.lit(1.0))
    return grid.crossJoin(counts).select(
        "model", "target", F.when(F.col("model") == "boosted", boost).otherwise(balanced).alias("weight")
    )


# ---------------------------------------------------------------- fitting


def _estimator(family: str, cfg: ModelConfig, n_train: int):
    common = dict(featuresCol="features", labelCol="label", weightCol="weight")
    if family == "logistic":
        # scikit-learn's C = 1 on a weighted sum equals regParam = 1 / sum(weights);
        # balanced weights sum to n.
        return LogisticRegression(
            maxIter=cfg.logistic_max_iter,
            regParam=1.0 / max(n_train, 1),
            elasticNetParam=0.0,
            standardization=False,
            tol=1e-6,
            **common,
        )
    if family == "forest":
        return RandomForestClassifier(
            numTrees=cfg.forest_trees,
            featureSubsetStrategy="sqrt",
            maxDepth=cfg.forest_max_depth,
            maxBins=64,
            seed=cfg.seed,
            # rows keep their place in each tree instead of being led down from its root for every level
            cacheNodeIds=True,
            **common,
        )
    if family == "boosted":
        return GBTClassifier(
            maxIter=cfg.boosted_rounds,
            maxDepth=cfg.boosted_depth,
            stepSize=cfg.boosted_rate,
            seed=cfg.seed,
            **common,
        )
    raise ValueError(family)


@dataclass
class FittedModel:
    family: str
    model: object
    stats: ScalingStats
    features: tuple = MODEL_FEATURES

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds `p_good` (model probability of a good payer) and `raw` (the calibration input:
        the margin for the logistic model, the probability for trees)."""
        x = apply_impute_scale(df, self.stats, self.features)
        x = VectorAssembler(inputCols=list(self.features), outputCol="features").transform(x)
        out = self.model.transform(x)
        p = vector_to_array("probability")[1]
        raw = vector_to_array("rawPrediction")[1] if self.family == "logistic" else p
        cols = [c for c in df.columns]
        return out.select(*[F.col(c) for c in cols], p.alias("p_good"), raw.alias("raw"))


def fit_family(train: DataFrame, family: str, cfg: ModelConfig = DEFAULT_CONFIG.models) -> FittedModel:
    """Impute, scale, weight and fit one family on the given training rows."""
    stats = fit_impute_scale(train)
    w = {r["target"]: r["weight"] for r in class_weights(train).where(F.col("model") == family).collect()}
    n_train = train.count()
    weight = F.when(F.col("target") == 1, F.lit(w.get(1) or 1.0)).otherwise(F.lit(w.get(0) or 1.0))
    x = apply_impute_scale(train, stats)
    x = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features").transform(x)
    x = x.select("features", F.col("target").cast("double").alias("label"), weight.alias("weight"))
    model = _estimator(family, cfg, n_train).fit(x)
    return FittedModel(family, model, stats)


@dataclass
class Scorer:
    """A fitted model with the calibration of its outputs: all that scoring new payers needs."""

    fitted: FittedModel
    calibration: tuple | None  # (slope, intercept) of the Platt sigmoid

    def percent(self, df: DataFrame) -> DataFrame:
        """Adds `probability` (calibrated, percent, 1 decimal) of a good payer and `ml_scored`;
        both are 0 when a feature is missing."""
        complete = F.lit(1)
        for c in self.fitted.features:
            complete = F.when(F.col(c).isNotNull(), complete).otherwise(0)
        if self.calibration is not None:
            a, b = self.calibration
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("raw") + F.lit(b))))
        else:
            p = F.col("p_good")
        prob = F.when(F.col("ml_scored") == 1, round_half_even(100.0 * p, 1)).otherwise(F.lit(0.0))
        # the model fills in missing features, so they are looked for first
        pred = self.fitted.transform(df.withColumn("ml_scored", complete))
        return pred.select(*df.columns, prob.alias("probability"), "ml_scored")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model under `path/model` and, as one row in `path/scorer`, its
        family, imputation, scaling and calibration."""
        s = self.fitted.stats
        slope, intercept = self.calibration or (None, None)
        row = (self.fitted.family, list(self.fitted.features), s.median, s.mean, s.sd, slope, intercept)
        self.fitted.model.write().save(f"{path}/model")
        spark.createDataFrame([row], _SCORER).write.parquet(f"{path}/scorer")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        row = spark.read.schema(_SCORER).parquet(f"{path}/scorer").first()
        model = _STORED[row.family].load(f"{path}/model")
        fitted = FittedModel(row.family, model, ScalingStats(row.median, row.mean, row.sd), tuple(row.features))
        return cls(fitted, None if row.slope is None else (row.slope, row.intercept))


_SCORER = (
    "family string, features array<string>, median map<string,double>, mean map<string,double>, "
    "sd map<string,double>, slope double, intercept double"
)
_STORED = {"logistic": LogisticRegressionModel, "forest": RandomForestClassificationModel, "boosted": GBTClassificationModel}


def exact_auc(pred: DataFrame, score_col: str = "p_good") -> float:
    """ROC AUC with ties counting half (no down-sampling of the curve)."""
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(ev.evaluate(pred.select(F.col(score_col).cast("double"), F.col("target").cast("double").alias("label"))))


@dataclass
class FamilyResult:
    family: str
    fitted: FittedModel
    fold_auc: list
    test_auc: float
    test_ap: float

    @property
    def cv_mean(self) -> float:
        return sum(self.fold_auc) / len(self.fold_auc) if self.fold_auc else float("nan")

    @property
    def cv_std(self) -> float:
        if not self.fold_auc:
            return float("nan")
        m = self.cv_mean
        return math.sqrt(sum((a - m) ** 2 for a in self.fold_auc) / len(self.fold_auc))


@dataclass
class ModelRun:
    """Everything one training run produced."""

    data: DataFrame  # payer_id, six features, target, split, fold
    results: dict = field(default_factory=dict)
    best: str | None = None
    calibration: tuple | None = None  # (slope, intercept) of the Platt sigmoid
    held_out: dict = field(default_factory=dict)  # per family, the test rows with its outputs

    def test_outputs(self) -> DataFrame:
        """The test rows with the outputs of the best model."""
        if self.best in self.held_out:
            return self.held_out[self.best]
        return self.results[self.best].fitted.transform(self.data.where(F.col("split") == "test"))

    @property
    def scorer(self) -> Scorer:
        return Scorer(self.results[self.best].fitted, self.calibration)


def training_table(labelled: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG.models) -> DataFrame:
    """Features, label, split and fold per payer, checkpointed so fits and folds
    read one stable copy instead of recomputing the slip aggregation."""
    split = stratified_split(labelled, cfg)
    return _stable_rows(labelled.select("payer_id", *MODEL_FEATURES).join(split, "payer_id"), cfg)


def _stable_rows(data: DataFrame, cfg: ModelConfig) -> DataFrame:
    data = data.checkpoint(eager=True)
    # learners run one task per partition per iteration, and forests draw rows by
    # partition: the rows alone decide the partitions and their order, so a seed
    # gives the same model on any cluster
    parts = max(1, math.ceil(data.count() / cfg.rows_per_partition))
    return data.repartition(parts, "payer_id").sortWithinPartitions("payer_id").checkpoint(eager=True)


def _fold_auc(data: DataFrame, family: str, fold: int, cfg: ModelConfig) -> float:
    train = data.where(F.col("split") == "train")
    fitted = fit_family(train.where(F.col("fold") != fold), family, cfg)
    return exact_auc(fitted.transform(train.where(F.col("fold") == fold)))


def _refit(data: DataFrame, family: str, cfg: ModelConfig) -> tuple[FamilyResult, DataFrame]:
    """The family fitted on all training rows and judged on the test rows, and these with its outputs."""
    fitted = fit_family(data.where(F.col("split") == "train"), family, cfg)
    # kept, since every query that scores sends the model to the tasks again, and a deep forest is large
    held_out = fitted.transform(data.where(F.col("split") == "test")).checkpoint(eager=True)
    ap = average_precision(roc_curve(held_out, "p_good", "target")).first()["ap"]
    return FamilyResult(family, fitted, [], exact_auc(held_out), float(ap) if ap is not None else float("nan")), held_out


def train_models(
    labelled: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG.models, families=FAMILIES, with_cv: bool = True
) -> ModelRun:
    """Fit each family with five-fold CV on the training rows, refit on all of them,
    and score the hold-out: AUC and step-sum average precision."""
    data = training_table(labelled, cfg)
    run = ModelRun(data=data)
    folds = range(cfg.n_folds) if with_cv else ()
    # forests take longest, so they start first and the many short jobs of boosting run beside them
    order = sorted(families, key=_START_ORDER.index)
    with ThreadPoolExecutor(max_workers=max(1, cfg.parallelism)) as pool:
        refits = {fam: pool.submit(_refit, data, fam, cfg) for fam in order}
        aucs = {(fam, k): pool.submit(_fold_auc, data, fam, k, cfg) for fam in order for k in folds}
        for fam in families:
            run.results[fam], run.held_out[fam] = refits[fam].result()
            run.results[fam].fold_auc = [aucs[fam, k].result() for k in folds]
    run.best = _pick_best(run)
    run.calibration = platt_fit(run)
    return run


def _pick_best(run: ModelRun) -> str:
    # highest test AUC; ties go to the earlier family in FAMILIES
    order = [f for f in FAMILIES if f in run.results]
    return max(order, key=lambda f: (run.results[f].test_auc, -order.index(f)))


def platt_fit(run: ModelRun):
    """Platt's sigmoid on the best model's hold-out outputs, with his smoothed targets.
    Returns (slope, intercept), or None when the hold-out cannot determine them: one
    label only, or one output for all (the raw model is kept)."""
    pred = run.test_outputs()
    good = F.col("target") == 1
    seen = pred.agg(F.count_if(good).alias("P"), F.count_if(~good).alias("N"), F.min("raw").alias("low"), F.max("raw").alias("high")).first()
    if not seen.P or not seen.N or seen.low == seen.high:
        return None
    soft = F.when(good, (seen.P + 1.0) / (seen.P + 2.0)).otherwise(1.0 / (seen.N + 2.0))
    x = pred.select(F.col("raw").cast("double").alias("raw"), soft.alias("label"))
    x = VectorAssembler(inputCols=["raw"], outputCol="features").transform(x)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, regParam=0.0).fit(x)
    return float(glm.coefficients[0]), float(glm.intercept)


# ---------------------------------------------------------------- reports


def model_rows(run: ModelRun) -> DataFrame:
    """One row per fitted family with CV mean and deviation, test AUC and AP, best and calibrated."""
    spark = run.data.sparkSession
    rows = []
    for fam in FAMILIES:
        if fam not in run.results:
            continue
        r = run.results[fam]
        best = fam == run.best
        rows.append(
            (fam, r.cv_mean, r.cv_std, r.test_auc, r.test_ap, int(best), int(best and run.calibration is not None))
        )
    return spark.createDataFrame(
        rows,
        "model string, cv_auc_mean double, cv_auc_std double, test_auc double, test_ap double, best int, calibrated int",
    )


def cv_rows(run: ModelRun) -> DataFrame:
    spark = run.data.sparkSession
    rows = [(fam, k, float(a)) for fam, r in run.results.items() for k, a in enumerate(r.fold_auc)]
    return spark.createDataFrame(rows, "model string, fold int, auc double")


def feature_importance(run: ModelRun) -> DataFrame:
    """Importance of each feature in the best model, largest first."""
    spark = run.data.sparkSession
    fitted = run.results[run.best].fitted
    m = fitted.model
    if hasattr(m, "featureImportances"):
        imp = [float(v) for v in m.featureImportances.toArray()]
    elif hasattr(m, "coefficients"):
        imp = [abs(float(v)) for v in m.coefficients.toArray()]
    else:
        imp = [1.0 / len(MODEL_FEATURES)] * len(MODEL_FEATURES)
    df = spark.createDataFrame(list(zip(MODEL_FEATURES, imp)), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    # six rows
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").orderBy("rank")


def ml_probability(run: ModelRun, scored: DataFrame) -> DataFrame:
    """Calibrated probability (percent, 1 decimal) that each registered payer is good;
    exactly 0 when a feature is missing, with the divergence against the score."""
    return with_divergence(run.scorer.percent(scored.select("payer_id", "score", *MODEL_FEATURES)))


def with_divergence(opinion: DataFrame) -> DataFrame:
    """Id, score, probability and whether the two contradict each other."""
    s = F.col("score")
    div = F.when(((s >= 800) & (F.col("probability") < 30)) | ((s < 300) & (F.col("probability") >= 70)), 1).otherwise(0)
    return opinion.select("payer_id", "score", "probability", "ml_scored", div.alias("divergence"))


def score_delivery(scorer: Scorer, scored: DataFrame, trained_on: DataFrame) -> DataFrame:
    """Probabilities of a new registry delivery beside those the same model gives the
    payers' rows in the delivery that it was trained on (null for new payers)."""
    old = scorer.percent(trained_on.select("payer_id", *MODEL_FEATURES)).select("payer_id", F.col("probability").alias("old_probability"))
    new = with_divergence(scorer.percent(scored.select("payer_id", "score", *MODEL_FEATURES)))
    return new.join(old, "payer_id", "left").select("payer_id", "score", "probability", "ml_scored", "old_probability", "divergence")


# ---------------------------------------------------------------- later periods


def out_of_time_validation(past: DataFrame, later: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG.models) -> DataFrame:
    """How well models trained on past labels, and the credit score, rank payers by later labels.

    Both tables have payer_id, the six features and `target`, `later` also
    `score`. A payer seen in both periods must not be judged by a model that
    knows it, so payers fall into folds by a hash of their id, and each fold of
    later payers is judged by a fit on the past payers of the other folds. A fit
    whose payers all have one label gives every payer the same probability.
    """
    fold = F.pmod(F.xxhash64(F.lit(cfg.seed), "payer_id"), F.lit(cfg.n_folds)).alias("fold")
    past = _stable_rows(past.select("payer_id", *MODEL_FEATURES, "target", fold), cfg)
    later = later.select("payer_id", *MODEL_FEATURES, "target", "score", fold).checkpoint(eager=True)
    counted = (F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("good"))
    n_past, n_later = past.agg(*counted).first(), later.agg(*counted).first()
    judged = 0 < n_later.good < n_later.n

    def judge(family: str, k: int) -> DataFrame:
        held = later.where(F.col("fold") == k)
        train = past.where(F.col("fold") != k)
        if train.select("target").distinct().count() < 2:
            return held.select("target", F.lit(0.5).alias("p_good"))
        return fit_family(train, family, cfg).transform(held).select("target", "p_good")

    auc = dict.fromkeys(FAMILIES)
    if judged:
        tasks = [(family, k) for family in _START_ORDER for k in range(cfg.n_folds)]
        with ThreadPoolExecutor(max_workers=max(1, cfg.parallelism)) as pool:
            parts = dict(zip(tasks, pool.map(lambda task: judge(*task), tasks)))
        for family in FAMILIES:
            auc[family] = exact_auc(reduce(DataFrame.unionByName, [parts[family, k] for k in range(cfg.n_folds)]))
    score_auc = exact_auc(later, "score") if judged else None
    return past.sparkSession.createDataFrame(
        [(family, n_past.n, n_past.good, n_later.n, n_later.good, auc[family], score_auc) for family in FAMILIES],
        "model string, n_past bigint, n_past_good bigint, n_later bigint, n_later_good bigint, later_auc double, score_auc double",
    )


# ---------------------------------------------------------------- calibration


def calibration_table(run: ModelRun) -> DataFrame:
    """The fitted sigmoid and the hold-out outputs mapped through it."""
    pred = run.test_outputs()
    if run.calibration is None:
        return pred.select("payer_id", "target", "raw", F.col("p_good").alias("calibrated"), F.lit(run.best).alias("model"))
    a, b = run.calibration
    cal = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("raw") + F.lit(b))))
    return pred.select(
        F.lit(run.best).alias("model"),
        "payer_id",
        "target",
        "raw",
        cal.alias("calibrated"),
        F.lit(a).alias("slope"),
        F.lit(b).alias("intercept"),
    )
