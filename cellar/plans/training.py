"""Training jobs: split, fit, cross-validate, compare and persist grade classifiers.

Training rows are the current version of every graded sample whose 11
measurements are all present.  Every model is the same chain -- assemble the
measurements, divide by their sample standard deviation, classify -- so the
scaler is always fitted on exactly the rows the classifier sees.

Fitting is distributed by Spark ML (each optimiser step aggregates gradients
across partitions); the driver only loops over folds and candidates.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.metrics import weighted_f1_value
from cellar.functions.samples import FEATURES, GRADE, complete_features, latest_per_sample
from cellar.operators import models as mdl
from cellar.operators import split as sp
from cellar.operators import store, tuning
from cellar.operators.features import feature_pipeline
from cellar.plans import exports as xp
from cellar.plans.sample_profile import missing_counts
from cellar.session import work_dir
from cellar.sources.storage import write_table
from cellar.sources.tables import CSV_LINES, HOLDOUT_SAMPLES, WINE_SAMPLES, read_table

log = logging.getLogger(__name__)

SEED = 42
TRAIN_FRACTION = 0.7


def graded_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each graded sample with complete measurements."""
    cur = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES))
    graded = complete_features(cur.where(F.col(GRADE).isNotNull()))
    return graded.select(
        "sample_id",
        "measured_at",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col(GRADE).cast("double").alias(mdl.LABEL),
    )


def _require(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------ split


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Reproducible ~70/30 assignment of every graded sample."""
    cur = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES).select("sample_id", "loaded_at", GRADE))
    graded = cur.where(F.col(GRADE).isNotNull()).select("sample_id")
    return sp.with_split(graded, ["sample_id"], seed, TRAIN_FRACTION)


# ------------------------------------------------------------ single fits


def _fit(spark: SparkSession, tables_dir: str, classifier):
    """The chain fitted on all graded samples, which are read once and cached meanwhile."""
    rows = _persist(graded_samples(spark, tables_dir))
    try:
        _require(rows, "graded samples")
        return feature_pipeline(classifier).fit(rows)
    finally:
        rows.unpersist()


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of scaled multinomial logistic regression on all graded samples."""
    model = _fit(spark, tables_dir, mdl.logistic())
    return mdl.logistic_coefficients(spark, model.stages[-1])


def feature_pipeline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the assemble-scale-classify chain once and return its fitted stages.

    One row per class index with the classifier's intercept and coefficients
    and the scaler's fitted deviations, i.e. everything needed to score with
    the stored-model scorer (``x_j / feature_std[j]``, softmax of margins).
    """
    model = _fit(spark, tables_dir, mdl.logistic())
    std = [float(x) for x in model.stages[1].std.toArray()]
    coef = mdl.logistic_coefficients(spark, model.stages[-1])
    return coef.select(
        "class_index",
        "intercept",
        "coefficients",
        F.array(*[F.lit(v) for v in std]).alias("feature_std"),
        F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"),
    )


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of a depth-5 Gini tree fitted on scaled features of all graded samples."""
    model = _fit(spark, tables_dir, mdl.decision_tree())
    nodes = mdl.tree_nodes(spark, model.stages[-1], work_dir(spark, "decision_tree"))
    return nodes.drop("tree_id")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of a 20-tree forest fitted on scaled features of all graded samples."""
    model = _fit(spark, tables_dir, mdl.random_forest())
    return mdl.tree_nodes(spark, model.stages[-1], work_dir(spark, "random_forest"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 measurements ranked by the forest's impurity-based importance."""
    model = _fit(spark, tables_dir, mdl.random_forest())
    imp = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(FEATURES)), key=lambda j: (-imp[j], j))
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(FEATURES[j], float(imp[j]), rank[j]) for j in range(len(FEATURES))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


# ------------------------------------------------------------- comparison


def compare_classifiers(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Test weighted F1 of logistic regression, a tree and a forest on one split."""
    rows = _persist(sp.with_split(graded_samples(spark, tables_dir), ["sample_id"], seed, TRAIN_FRACTION))
    try:
        train, test = rows.where("is_train"), rows.where("NOT is_train")
        n_train, n_test = train.count(), test.count()
        if not n_train or not n_test:
            raise ValueError("the split left no training or no test rows")
        out = []
        for name, make in mdl.CLASSIFIERS.items():
            model = feature_pipeline(make()).fit(train)
            out.append((name, n_train, n_test, weighted_f1_value(model.transform(test))))
        return spark.createDataFrame(out, "classifier string, n_train bigint, n_test bigint, test_f1 double")
    finally:
        rows.unpersist()


def learning_curve(
    spark: SparkSession, tables_dir: str, fractions: tuple[float, ...] = (0.1, 0.25, 0.5, 1.0), seed: int = SEED
) -> DataFrame:
    """Test weighted F1 as the training set grows through nested subsets."""
    rows = _persist(sp.with_split(graded_samples(spark, tables_dir), ["sample_id"], seed, TRAIN_FRACTION))
    try:
        test = rows.where("NOT is_train")
        n_test = test.count()
        out = []
        for frac in fractions:
            train = rows.where(F.col("is_train") & sp.nested_subset(["sample_id"], frac, seed))
            n_train = train.count()
            if not n_train:
                raise ValueError(f"no training rows at fraction {frac}")
            model = feature_pipeline(mdl.logistic()).fit(train)
            out.append((float(frac), n_train, n_test, weighted_f1_value(model.transform(test))))
        return spark.createDataFrame(out, "fraction double, n_train bigint, n_test bigint, test_f1 double")
    finally:
        rows.unpersist()


# --------------------------------------------------------- cross-validation


def cross_validate(spark: SparkSession, tables_dir: str, num_folds: int = 10, seed: int = SEED) -> DataFrame:
    """Weighted F1 of the scale-and-classify pipeline on each of ``num_folds`` folds."""
    rows = sp.with_folds(graded_samples(spark, tables_dir), ["sample_id"], num_folds, seed)
    scores = tuning.fold_scores(feature_pipeline(mdl.logistic()), rows.select(*FEATURES, mdl.LABEL, "fold"), num_folds)
    return spark.createDataFrame(
        [(s.fold, s.n_fit, s.n_eval, s.f1) for s in scores], "fold int, n_fit bigint, n_eval bigint, f1 double"
    )


def fold_recall_by_grade(spark: SparkSession, tables_dir: str, num_folds: int = 10, seed: int = SEED) -> DataFrame:
    """Recall and F1 of every grade on every cross-validation fold.

    Each fold's held-out rows are scored by the pipeline fitted on the other
    folds; the predictions of all folds are counted in one aggregation keyed
    by fold, so grades the model learns unreliably show as unstable recall.
    """
    from cellar.functions import metrics

    rows = _persist(sp.with_folds(graded_samples(spark, tables_dir), ["sample_id"], num_folds, seed))
    try:
        _require(rows, "graded samples")
        folds = [r["fold"] for r in rows.select("fold").distinct().collect()]
        cm = tuning.fold_confusion(feature_pipeline(mdl.logistic()), rows, folds)
        per_class = metrics.per_class_metrics(cm, ["fold"]).where(F.col("support") > 0)
        out = per_class.select(
            F.col("fold").cast("int"), F.col("class").alias("grade"), "support", "recall", "f1"
        )
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()


# Candidate settings of the logistic classifier, in comparison order.
GRID_REG_PARAMS = (0.0, 0.01, 0.1)
GRID_ELASTIC_NETS = (0.0, 1.0)


def param_grid(spark: SparkSession, tables_dir: str, num_folds: int = 3, seed: int = SEED) -> DataFrame:
    """Cross-validated weighted F1 of each candidate setting and the best one."""
    lr = mdl.logistic()
    maps = [
        {lr.regParam: r, lr.elasticNetParam: e} for r in GRID_REG_PARAMS for e in GRID_ELASTIC_NETS
    ]
    rows = sp.with_folds(graded_samples(spark, tables_dir), ["sample_id"], num_folds, seed)
    cv_model = tuning.fit_cross_validated(feature_pipeline(lr), rows, num_folds, maps)
    metrics = list(cv_model.avgMetrics)
    best = tuning.best_index(metrics)
    out = [
        (float(m[lr.regParam]), float(m[lr.elasticNetParam]), float(metrics[i]), i == best)
        for i, m in enumerate(maps)
    ]
    return spark.createDataFrame(out, "reg_param double, elastic_net double, avg_f1 double, is_best boolean")


def train_and_evaluate_model(
    spark: SparkSession, rows: DataFrame, keys: list[str], num_folds: int = 10, seed: int = SEED
):
    """Split, cross-validate on the training part, refit and score the test part.

    Returns ``(summary_row, model)`` where the summary holds n_train, n_test,
    cv_f1 (plain mean over folds) and test_f1, and ``model`` is the pipeline
    refitted on the whole training part.
    """
    split = sp.with_folds(sp.with_split(rows, keys, seed, TRAIN_FRACTION), keys, num_folds, seed)
    split = _persist(split.select(*FEATURES, mdl.LABEL, "is_train", "fold"))
    try:
        train, test = split.where("is_train"), split.where("NOT is_train")
        n_train, n_test = train.count(), test.count()
        if not n_train + n_test:
            raise ValueError("there are no graded samples")
        if not n_train or not n_test:
            raise ValueError("the split left no training or no test rows")
        scores, model = tuning.cross_validate_and_refit(feature_pipeline(mdl.logistic()), train, num_folds, cached=True)
        test_f1 = weighted_f1_value(model.transform(test))
        return (n_train, n_test, tuning.mean_score(scores), test_f1), model
    finally:
        split.unpersist()


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated and test weighted F1 of the scaled logistic classifier."""
    rows = graded_samples(spark, tables_dir)
    summary, _ = train_and_evaluate_model(spark, rows, ["sample_id"])
    return spark.createDataFrame([summary], "n_train bigint, n_test bigint, cv_f1 double, test_f1 double")


# ------------------------------------------------------------ end to end


def train_quality_model(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
    num_folds: int = 10,
) -> DataFrame:
    """Train the grade classifier from the training export files and save it.

    Lines are parsed with header normalisation and quarantine, rows without a
    grade are dropped, the missing-value profile of the training rows is
    written next to the model, and the cross-validated model is saved
    (failing on an existing path unless ``overwrite``).
    """
    if model_path and not overwrite:
        store.require_free(spark, model_path)
    run = work_dir(spark, "train_quality_model")
    parsed = xp.ingest_exports(read_table(spark, tables_dir, CSV_LINES), f"{run}/parsed", role="training")
    good = xp.read_ingested(spark, parsed, "good").select(*xp.INGEST_COLUMNS)
    n_rows = good.count()
    if not n_rows:
        raise ValueError("the training exports have no good rows")
    write_table(missing_counts(good), f"{run}/missing_profile")
    labelled = good.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    n_labelled = labelled.count()
    summary, model = train_and_evaluate_model(spark, labelled, ["file_path", "line_no"], num_folds)
    n_train, n_test, cv_f1, test_f1 = summary
    store.save_model(model, model_path or f"{run}/model", overwrite=overwrite)
    return spark.createDataFrame(
        [(n_rows, n_rows - n_labelled, n_train, n_test, cv_f1, test_f1)],
        "n_rows bigint, n_dropped bigint, n_train bigint, n_test bigint, cv_f1 double, test_f1 double",
    )


def train_save_reload_score(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train, save, reload, and score the validation set with both copies."""
    if model_path and not overwrite:
        store.require_free(spark, model_path)
    rows = _persist(graded_samples(spark, tables_dir))
    try:
        n_train = rows.count()
        if not n_train:
            raise ValueError("graded samples has no rows")
        model = feature_pipeline(mdl.logistic()).fit(rows)
    finally:
        rows.unpersist()
    path = store.save_model(model, model_path or work_dir(spark, "train_save_reload_score"), overwrite=overwrite)
    loaded = store.load_pipeline(path)
    holdout = read_table(spark, tables_dir, HOLDOUT_SAMPLES).select(
        "holdout_id", *FEATURES, F.col(GRADE).cast("double").alias("label")
    )
    before = model.transform(holdout).select("holdout_id", "label", F.col("prediction").alias("p_before"))
    after = loaded.transform(holdout).select("holdout_id", F.col("prediction").alias("p_after"))
    both = _persist(before.join(after, "holdout_id"))
    try:
        f1_before = weighted_f1_value(both, prediction="p_before")
        f1_after = weighted_f1_value(both, prediction="p_after")
        n_holdout = both.count()
        n_mismatch = both.where(~F.col("p_before").eqNullSafe(F.col("p_after"))).count()
    finally:
        both.unpersist()
    return spark.createDataFrame(
        [(n_train, n_holdout, f1_before, f1_after, n_mismatch)],
        "n_train bigint, n_holdout bigint, f1_before double, f1_after double, n_mismatch bigint",
    )


CHAMPION_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
CHAMPION_MODEL = 9002


def retrain_champion_challenger(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = CHAMPION_CUTOFF,
    champion_id: int = CHAMPION_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Retrain on samples measured before ``cutoff`` and compare with the stored champion.

    The challenger is registered (saved with its registry and coefficient
    rows under ``registry_dir``) only when its holdout weighted F1 is higher.
    """
    from cellar.functions import scoring as sc

    rows = graded_samples(spark, tables_dir).where(F.col("measured_at") < F.lit(cutoff))
    rows = _persist(rows)
    try:
        n_train = rows.count()
        if not n_train:
            raise ValueError("no graded samples before the cutoff")
        challenger = feature_pipeline(mdl.logistic()).fit(rows)
    finally:
        rows.unpersist()
    holdout = read_table(spark, tables_dir, HOLDOUT_SAMPLES)
    if holdout.isEmpty():
        raise ValueError("holdout_samples has no rows")
    (champ,) = sc.logistic_params(spark, tables_dir, [champion_id])
    champ_scored = sc.score_logistic(holdout, champ, [GRADE]).withColumnRenamed(GRADE, "label")
    chall_scored = challenger.transform(holdout.withColumn("label", F.col(GRADE).cast("double")))
    f1_champ = weighted_f1_value(champ_scored)
    f1_chall = weighted_f1_value(chall_scored)
    if f1_chall > f1_champ:
        target = registry_dir or work_dir(spark, "challenger_registry")
        register_logistic(spark, challenger, target)
        log.info("challenger registered at %s (%.4f > %.4f)", target, f1_chall, f1_champ)
    return spark.createDataFrame(
        [("champion", champion_id, None, f1_champ), ("challenger", None, n_train, f1_chall)],
        "role string, model_id bigint, n_train bigint, weighted_f1 double",
    )


def register_logistic(spark: SparkSession, pipeline_model, target: str, model_id: int | None = None) -> str:
    """Save a fitted scaled logistic pipeline plus registry-format rows for it."""
    scaler_model, lr_model = pipeline_model.stages[1], pipeline_model.stages[-1]
    mid = model_id or int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S"))
    n_classes = lr_model.numClasses
    registry = spark.createDataFrame(
        [(mid, f"lr_{mid}", "logistic", dt.datetime.now(dt.timezone.utc), n_classes, list(FEATURES),
          [float(x) for x in scaler_model.std.toArray()], None)],
        "model_id bigint, model_name string, kind string, trained_at timestamp, num_classes int, "
        "feature_names array<string>, feature_std array<double>, num_trees int",
    )
    coef = mdl.logistic_coefficients(spark, lr_model).select(F.lit(mid).cast("bigint").alias("model_id"), "*")
    store.save_model(pipeline_model, f"{target}/model_{mid}/pipeline")
    write_table(registry, f"{target}/model_{mid}/registry")
    write_table(coef, f"{target}/model_{mid}/coefficients")
    return f"{target}/model_{mid}"
