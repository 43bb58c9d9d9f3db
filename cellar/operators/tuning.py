"""Model selection: cross-validation and parameter grids.

Folds come from a hash of each row's key (``operators.split.with_folds``), so
they do not depend on partitioning, and the same folds are used for every
candidate.  The scaler is a pipeline stage, so it is refitted on each fold's
training rows and never sees that fold's held-out rows.

Logistic classifiers, the usual case, are fitted on all folds at once
(``operators.logistic_fits``); any other classifier is fitted fold by fold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.metrics import weighted_f1_value, weighted_summary
from cellar.operators.logistic_fits import Penalty, confusion_by_part, few_partitions, fit_logistic_models


def f1_evaluator() -> MulticlassClassificationEvaluator:
    """Weighted F1, the project's quality metric."""
    return MulticlassClassificationEvaluator(metricName="f1", labelCol="label", predictionCol="prediction")


@dataclass
class FoldScore:
    fold: int
    n_fit: int
    n_eval: int
    f1: float


# Session setting for how many model fits run at once during model selection.
FIT_PARALLELISM_CONF = "cellar.fit.parallelism"
DEFAULT_FIT_PARALLELISM = 4


def fit_parallelism(df: DataFrame) -> int:
    """Concurrent fits allowed by the session (``cellar.fit.parallelism``, default 4).

    Each concurrent fit caches its own training rows, so lower it when
    executor memory is tight and raise it when per-iteration latency dominates.
    """
    value = df.sparkSession.conf.get(FIT_PARALLELISM_CONF, str(DEFAULT_FIT_PARALLELISM))
    return max(1, int(value))


def penalties(pipeline: Pipeline, param_maps: list[dict]) -> list[Penalty] | None:
    """The penalty of each candidate, or None if the candidates differ in more or are not logistic."""
    classifier = pipeline.getStages()[-1]
    if not isinstance(classifier, LogisticRegression) or classifier.isSet("weightCol"):
        return None
    known = {classifier.regParam, classifier.elasticNetParam}
    if any(set(m) - known for m in param_maps):
        return None
    pairs = [[float(m.get(p, classifier.getOrDefault(p))) for p in (classifier.regParam, classifier.elasticNetParam)] for m in param_maps]
    # Without a penalty its kind makes no difference.
    return [Penalty(strength, kind if strength else 0.0) for strength, kind in pairs]


def fold_confusion(
    pipeline: Pipeline, data: DataFrame, folds: list[int], candidates: list[Penalty] | None = None, fold_col: str = "fold"
) -> DataFrame:
    """Rows by (fold, candidate, label, prediction), each scored by logistic models fitted on the other folds.

    ``data`` should be cached, because fitting passes over it several times.
    """
    classifier = pipeline.getStages()[-1]
    label, features = classifier.getLabelCol(), pipeline.getStages()[0].getInputCols()
    candidates = candidates or penalties(pipeline, [{}])
    others = [F.col(fold_col) != k for k in folds]
    models = fit_logistic_models(data, features, label, others, candidates, classifier.getMaxIter())
    return confusion_by_part(data, label, fold_col, dict(zip(folds, models, strict=True)))


def fold_scores(
    pipeline: Pipeline, df: DataFrame, num_folds: int, fold_col: str = "fold", parallelism: int | None = None
) -> list[FoldScore]:
    """Fit on all folds but one and score the held-out fold, for every fold.

    Logistic models of all folds are fitted in common passes.  Other fits are
    independent, so up to ``parallelism`` of them run as concurrent Spark jobs,
    which keeps the cluster busy while an optimiser waits on its jobs.
    """
    scores, _ = cross_validate_and_refit(pipeline, df, num_folds, fold_col, parallelism, refit=False)
    return scores


def cross_validate_and_refit(
    pipeline: Pipeline,
    df: DataFrame,
    num_folds: int,
    fold_col: str = "fold",
    parallelism: int | None = None,
    refit: bool = True,
    cached: bool = False,
):
    """Per-fold scores plus (optionally) the pipeline refitted on all rows.

    ``cached`` tells that the rows behind ``df`` are cached already.
    """
    parallelism = parallelism or fit_parallelism(df)
    data = df if cached else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r[0]: r[1] for r in data.groupBy(fold_col).count().collect()}
        total = sum(sizes.values())

        def one_fold(k: int) -> FoldScore:
            held = F.col(fold_col) == k
            n_eval = sizes.get(k, 0)
            if not n_eval:
                return FoldScore(k, total, 0, float("nan"))
            model = pipeline.fit(data.where(~held))
            return FoldScore(k, total - n_eval, n_eval, weighted_f1_value(model.transform(data.where(held))))

        def all_folds() -> list[FoldScore]:
            held = [k for k in range(num_folds) if sizes.get(k)]
            found = weighted_summary(fold_confusion(pipeline, data, held, fold_col=fold_col), [fold_col]).collect() if held else []
            f1 = {r[fold_col]: r["weighted_f1"] for r in found}
            return [FoldScore(k, total - sizes.get(k, 0), sizes.get(k, 0), f1.get(k, float("nan"))) for k in range(num_folds)]

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            refit_future = pool.submit(pipeline.fit, few_partitions(data)) if refit else None
            scores = all_folds() if penalties(pipeline, [{}]) else list(pool.map(one_fold, range(num_folds)))
            model = refit_future.result() if refit_future is not None else None
        return scores, model
    finally:
        if not cached:
            data.unpersist()


def mean_score(scores: list[FoldScore]) -> float:
    """Plain mean of the fold scores (folds without rows are left out)."""
    vals = [s.f1 for s in scores if s.n_eval]
    return sum(vals) / len(vals)


def grid(estimator_param_pairs: list[tuple] | None = None) -> list[dict]:
    """A parameter grid; with no pairs, one candidate with the defaults."""
    builder = ParamGridBuilder()
    for param, values in estimator_param_pairs or []:
        builder = builder.addGrid(param, values)
    return builder.build()


def cross_validator(pipeline: Pipeline, param_maps: list[dict], num_folds: int, parallelism: int = 1) -> CrossValidator:
    """Spark's CrossValidator on precomputed folds (``fold`` column), weighted F1."""
    return CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_maps,
        evaluator=f1_evaluator(),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=parallelism,
    )


def best_index(avg_metrics: list[float]) -> int:
    """The largest mean score; the first candidate wins ties."""
    best = 0
    for i, m in enumerate(avg_metrics):
        if m > avg_metrics[best]:
            best = i
    return best


def fit_cross_validated(
    pipeline: Pipeline,
    train: DataFrame,
    num_folds: int,
    param_maps: list[dict] | None = None,
    parallelism: int | None = None,
    cached: bool = False,
) -> CrossValidatorModel:
    """Cross-validate the candidates and refit the best on all training rows.

    ``cached`` tells that the rows behind ``train`` are cached already.
    """
    parallelism = parallelism or fit_parallelism(train)
    param_maps = param_maps or grid()
    data = train if cached else train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv = cross_validator(pipeline, param_maps, num_folds, parallelism)
        candidates = penalties(pipeline, param_maps)
        if candidates is None:
            return cv.fit(data)
        different = list(dict.fromkeys(candidates))
        confusion = fold_confusion(pipeline, data, list(range(num_folds)), different)
        # Rounded, because the order in which Spark adds numbers up must not decide between equal candidates.
        f1 = {(r["candidate"], r["fold"]): round(r["weighted_f1"], 12) for r in weighted_summary(confusion, ["candidate", "fold"]).collect()}
        if missing := [k for k in range(num_folds) if (0, k) not in f1]:
            raise ValueError(f"folds without rows: {missing}")
        scores = [[f1[different.index(c), k] for k in range(num_folds)] for c in candidates]
        means = [fmean(s) for s in scores]
        best = pipeline.fit(few_partitions(data), param_maps[best_index(means)])
        return cv._copyValues(CrossValidatorModel(best, means, stdMetrics=[pstdev(s) for s in scores]))
    finally:
        if not cached:
            data.unpersist()
