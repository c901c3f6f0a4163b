"""Model training and selection jobs on the full feature matrix."""

from __future__ import annotations

import time
from dataclasses import dataclass, replace
from functools import reduce
from random import Random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import decision, metrics
from riskframe.operators import models as ml
from riskframe.operators import sampling
from riskframe.operators.boosting import Boosting, boosted_scores, fit_boosted
from riskframe.operators.features import MedianImputer, MinMaxScaler, load_state, save_state
from riskframe.operators.matrix import FeatureBuild
from riskframe.operators.smote import smote
from riskframe.operators.trees import TreeEnsemble
from riskframe.plans.features import fit_feature_build, widened_applicants
from riskframe.session import run_dir, stored
from riskframe.sources.tables import load

KEY = "SK_ID_CURR"
#: Depth of forests that are meant to grow without a limit.
MAX_DEPTH = 30


@dataclass
class ModelInputs:
    """All that is fitted between the raw tables and a model: the feature build and the min-max bounds."""

    build: FeatureBuild
    scaler: MinMaxScaler

    def vectors(self, widened: DataFrame, label: str | None = None) -> DataFrame:
        """(key, [label], features vector) of widened applicants."""
        return ml.assemble(self.build.transform(widened), KEY, label, self.build.columns, self.scaler)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.build.save(spark, f"{folder}/features")
        save_state(spark, self.scaler.bounds, f"{folder}/bounds")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelInputs:
        return cls(FeatureBuild.load(spark, f"{folder}/features"), MinMaxScaler(load_state(spark, f"{folder}/bounds")))


def prepared(spark: SparkSession, root: str, fit_rows: DataFrame | None = None):
    """(assembled training rows, assembled test rows, fitted `ModelInputs`).

    Medians, levels and min-max bounds are all fitted on ``fit_rows`` keys
    (default: all training applicants). Both tables are written to the shared
    folder, so repeated fits do not recompute the features.
    """
    build, widened = fit_feature_build(spark, root, fit_rows)
    train = widened.where(F.col("TARGET").isNotNull())
    fit_on = train if fit_rows is None else train.join(fit_rows.select(KEY), KEY, "left_semi")
    inputs = ModelInputs(build, MinMaxScaler.fit(build.transform(fit_on), build.columns))
    return (stored(inputs.vectors(train, "TARGET"), "vectors"),
            stored(inputs.vectors(widened.where(F.col("TARGET").isNull())), "vectors"), inputs)


def _fit_and_score_test(spark, root, estimator_for) -> DataFrame:
    train, test, _ = prepared(spark, root)
    n = train.count()
    _, scored, _ = ml.fit_score(estimator_for(n), train, test, KEY)
    return scored.select(KEY, "probability")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic model (C = 1) of default, scoring the test applicants."""
    return _fit_and_score_test(spark, root, lambda n: ml.logistic(1.0, n, 1000))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of default (100 trees, depth 10, sqrt features), scoring the test applicants."""
    return _fit_and_score_test(spark, root, lambda n: ml.forest(100, 10))


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (depth 5, rate 0.1, 200 trees, row share 0.8), scoring the test applicants."""
    train, test, inputs = prepared(spark, root)
    [(model, _)] = fit_boosted(train, inputs.build.columns, [Boosting(200, 5, rate=0.1, row_share=0.8)])
    return boosted_scores(test, [model], KEY).select(KEY, "probability")


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Always the most frequent training class, for every test applicant."""
    return decision.majority_baseline(load(spark, root, "application_train"),
                                      load(spark, root, "application_test"), KEY, "TARGET")


def _folds(spark, root, k=5):
    return sampling.stratified_folds(load(spark, root, "application_train"), KEY, "TARGET", 5) \
                   .withColumn("fold", (F.col("fold") % k).cast("int"))


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """A default probability for every labelled applicant from a model that never saw its fold."""
    data, _, inputs = prepared(spark, root)
    tagged = stored(data.join(_folds(spark, root).select(KEY, "fold"), KEY), "folded")
    scored, _ = boosted_out_of_fold(tagged, _without_each_fold(tagged), inputs.build.columns, [Boosting(100, 5, rate=0.1)])
    return scored.select(KEY, "fold", "probability")


def _without_each_fold(tagged: DataFrame, k: int = 5) -> list[DataFrame]:
    return [tagged.where(F.col("fold") != f).drop("fold") for f in range(k)]


def boosted_out_of_fold(tagged: DataFrame, training: list[DataFrame], names: list[str], settings: list[Boosting],
                        stages: list[list[int]] | None = None, parallelism: int = 8) -> tuple[DataFrame, list[float]]:
    """Scores of every row by models that never saw its fold, one per entry of ``settings``.

    ``tagged`` has each row with its fold; ``training`` has the rows to fit on
    for each fold. Returns (key, fold, label, model, trees, probability), with
    the model's place in ``settings``, and the seconds of each setting's fits.
    """
    tasks = [(f, nth) for f in range(len(training)) for nth in range(parallelism)]
    fits = ml.run_parallel([lambda f=f, nth=nth: fit_boosted(training[f], names, settings[nth::parallelism]) if settings[nth::parallelism] else []
                            for f, nth in tasks], parallelism)
    models = [[None] * len(settings) for _ in training]
    seconds = [0.0] * len(settings)
    for (f, nth), fitted in zip(tasks, fits):
        for place, (model, took) in zip(range(nth, len(settings), parallelism), fitted):
            models[f][place] = model
            seconds[place] += took
    scores = [boosted_scores(tagged.where(F.col("fold") == f), models[f], KEY, "fold", ml.LABEL, stages=stages) for f in range(len(training))]
    return reduce(DataFrame.union, scores), seconds


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed default rate in ten bands of the out-of-fold scores."""
    labels = load(spark, root, "application_train").select(KEY, "TARGET")
    return metrics.calibration_bands(out_of_fold_scores(spark, root).join(labels, KEY), KEY, "TARGET", "probability")


def grid_search_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated grid search (3 folds) for the logistic model and the forest."""
    train, _, _ = prepared(spark, root)
    folds = stored(_folds(spark, root, 3).select(KEY, "fold"), "folds")
    n = train.count()
    candidates = [("logistic", f"C={c:g}", (lambda c=c: ml.logistic(c, n * 2 // 3, 1000))) for c in (0.01, 0.1, 1, 10)]
    candidates += [("forest", f"trees={t},depth={d}", (lambda t=t, d=d: ml.forest(t, d))) for t in (50, 100) for d in (MAX_DEPTH, 10)]
    rows = []
    for model, setting, make in candidates:
        scored, _ = ml.out_of_fold(make, train, folds, KEY, 3)
        rows.append((model, setting, ml.per_fold_auc(stored(scored, "scores"))))
    out = spark.createDataFrame(rows, "model string, setting string, mean_auc double")
    best = out.groupBy("model").agg(F.max("mean_auc").alias("__b"))
    return (out.join(best, "model").withColumn("is_best", F.col("mean_auc") == F.col("__b")).drop("__b"))


def retrain_model(spark: SparkSession, root: str, out: str | None = None, trees: int = 200) -> DataFrame:
    """Features, 70/30 split, boosted trees and validation metrics; everything is fitted on the training part.

    The model, its feature state and its metrics are saved in the new folder
    ``out`` (default: one in the shared folder); scoring and explaining new
    applicants needs no more (see `riskframe.plans.decisions`).
    """
    split = sampling.holdout_split(load(spark, root, "application_train"), KEY, 0.3)
    data, _, inputs = prepared(spark, root, fit_rows=split.where(F.col("part") == "train"))
    parts = data.join(split, KEY)
    train = parts.where(F.col("part") == "train").drop("part")
    valid = parts.where(F.col("part") == "valid").drop("part")
    [(model, _)] = fit_boosted(train, inputs.build.columns, [Boosting(trees, 5, rate=0.1, row_share=0.8, feature_share=0.7)])
    auc, acc = ml.pooled_metrics(boosted_scores(valid, [model], KEY, ml.LABEL))
    out = out or run_dir(spark, "retrain_model")
    inputs.save(spark, out)
    model.with_covers(as_values(train), "values").save(spark, f"{out}/trees")
    summary = spark.createDataFrame([(train.count(), valid.count(), acc, auc)],
                                    "train_rows bigint, valid_rows bigint, accuracy double, auc double")
    summary.coalesce(1).write.json(f"{out}/metrics")
    return summary


def as_values(vectors: DataFrame) -> DataFrame:
    """(key, values): feature vectors as arrays, the form that tree explanations read."""
    return vectors.select(KEY, vector_to_array(ml.FEATURES).alias("values"))


def new_applicants(spark: SparkSession, root: str, saved: str) -> DataFrame:
    """(key, features) of every test applicant, built with the state that `retrain_model` saved."""
    return ModelInputs.load(spark, saved).vectors(widened_applicants(spark, root, load(spark, root, "application_test")))


def score_applicants(spark: SparkSession, root: str, saved: str) -> DataFrame:
    """Default probability of every test applicant from the folder that `retrain_model` saved."""
    model = TreeEnsemble.load(spark, f"{saved}/trees")
    return boosted_scores(new_applicants(spark, root, saved), [model], KEY).select(KEY, "probability")


SMOTE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_CREDIT"]


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled, min-max scaled training rows plus synthetic defaulters until classes are equal."""
    train = load(spark, root, "application_train")
    filled = MedianImputer.fit(train, SMOTE_COLUMNS).transform(train, keep=[KEY, "TARGET"])
    scaled = MinMaxScaler.fit(filled, SMOTE_COLUMNS).transform(filled, keep=[KEY, "TARGET"])
    return smote(scaled, KEY, SMOTE_COLUMNS, "TARGET", k=5)


def _oversampled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """SMOTE on feature vectors; neighbours are measured on the columns of `SMOTE_COLUMNS`."""
    values = vector_to_array(F.col(ml.FEATURES))
    wide = rows.select(KEY, ml.LABEL, ml.FEATURES, *(values[columns.index(n)].alias(n) for n in SMOTE_COLUMNS))
    out = smote(wide, KEY, SMOTE_COLUMNS, ml.LABEL, k=5, carry=ml.FEATURES)
    return out.select(KEY, F.col(ml.LABEL).cast("double").alias(ml.LABEL), ml.FEATURES)


def _majority_scores(data: DataFrame, folds: DataFrame, training: list[DataFrame]) -> tuple[DataFrame, float]:
    """Out-of-fold probabilities of always naming the most frequent class of the training rows."""
    start = time.perf_counter()
    classes = [rows.groupBy(ml.LABEL).count().orderBy(F.desc("count"), ml.LABEL).first()[ml.LABEL] for rows in training]
    seconds = time.perf_counter() - start
    guess = F.element_at(F.array(*map(F.lit, classes)), F.col("fold") + 1)
    return data.join(folds.select(KEY, "fold"), KEY).select(KEY, "fold", ml.LABEL, guess.alias("probability")), seconds


def model_comparison(spark: SparkSession, root: str, parallelism: int = 5) -> DataFrame:
    """Pooled out-of-fold AUC, accuracy and fit time of five classifiers, without and with SMOTE.

    SMOTE oversamples only the training folds, once for all models. Neighbours
    are measured on the scaled external scores, age and credit amount, where an
    exact search is tractable; the whole feature vector is interpolated with
    the same draw.
    """
    data, _, inputs = prepared(spark, root)
    names = inputs.build.columns
    folds = stored(_folds(spark, root).select(KEY, "fold"), "folds")
    n = data.count()
    tagged = stored(data.join(folds, KEY), "folded")
    plain = _without_each_fold(tagged)
    balanced = ml.run_parallel([lambda rows=rows: stored(_oversampled(rows, names), "training") for rows in plain], parallelism)
    candidates = {"logistic": lambda: ml.logistic(1.0, n * 4 // 5, 1000), "forest": lambda: ml.forest(100, 10)}
    boosted = {"boosted_depth5": Boosting(100, 5, rate=0.1), "boosted_31leaf": Boosting(100, None, leaves=31, rate=0.1)}
    rows = []
    for resampling, training in (("none", plain), ("smote", balanced)):
        scored, seconds = _majority_scores(data, folds, training)
        rows.append(("majority", resampling, *ml.pooled_metrics(scored), seconds))
        for name, make in candidates.items():
            scored, seconds = ml.out_of_fold(make, data, folds, KEY, 5, training, parallelism)
            rows.append((name, resampling, *ml.pooled_metrics(stored(scored, "scores")), seconds))
        for name, setting in boosted.items():
            start = time.perf_counter()
            scored, _ = boosted_out_of_fold(tagged, training, names, [setting], parallelism=parallelism)
            seconds = time.perf_counter() - start
            rows.append((name, resampling, *ml.pooled_metrics(stored(scored, "scores")), seconds))
    return spark.createDataFrame(rows, "model string, resampling string, auc double, accuracy double, "
                                       "fit_seconds double")


def drawn_settings(n_iter: int, seed: int) -> list[Boosting]:
    """Distinct boosted-tree settings drawn from the search grid."""
    space = [Boosting(trees, depth, rate=rate, row_share=rows, feature_share=features)
             for depth in (3, 5, 10) for rate in (0.01, 0.1, 0.2) for trees in (100, 200, 300)
             for rows in (0.7, 0.8, 1.0) for features in (0.3, 0.7, 1.0)]
    return Random(seed).sample(space, min(n_iter, len(space)))


def random_search_tuning(spark: SparkSession, root: str, n_iter: int = 50, seed: int = 42) -> DataFrame:
    """Random search over boosted-tree settings by mean AUC over five folds; the best is refitted on all rows and saved.

    Settings that differ only in their number of trees share one fit per fold,
    scored after so many trees; each counts its share of the time.
    """
    data, _, inputs = prepared(spark, root)
    names = inputs.build.columns
    tagged = stored(data.join(_folds(spark, root).select(KEY, "fold"), KEY), "folded")
    stages: dict[Boosting, list[int]] = {}
    for pick in drawn_settings(n_iter, seed):
        stages.setdefault(replace(pick, trees=0), []).append(pick.trees)
    longest = [replace(setting, trees=max(trees)) for setting, trees in stages.items()]
    scored, seconds = boosted_out_of_fold(tagged, _without_each_fold(tagged), names, longest, list(stages.values()))
    scored = stored(scored, "scores")
    aucs = metrics.roc_auc(scored, ml.LABEL, "probability", by=["model", "trees", "fold"])
    hit = ((F.col("probability") >= 0.5).cast("double") == F.col(ml.LABEL)).cast("double")
    results = aucs.groupBy("model", "trees").agg(F.avg("auc").alias("auc")).join(
        scored.groupBy("model", "trees").agg(F.avg(hit).alias("accuracy")), ["model", "trees"]).collect()
    best = max(results, key=lambda r: (r["auc"] or 0, -r["model"], -r["trees"]))
    winner = replace(longest[best["model"]], trees=best["trees"])
    folder = run_dir(spark, "random_search")
    inputs.save(spark, folder)
    fit_boosted(data, names, [winner])[0][0].save(spark, f"{folder}/trees")
    rows = [(s.depth, s.rate, r["trees"], s.row_share, s.feature_share, r["auc"], r["accuracy"],
             seconds[r["model"]] * r["trees"] / s.trees, r == best) for r in results for s in [longest[r["model"]]]]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, n_trees int, row_share double, feature_share double, "
                                       "mean_auc double, mean_accuracy double, fit_seconds double, is_best boolean")
