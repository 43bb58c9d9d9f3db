"""Honest test sets, cheap searches and classifiers that know more about grades.

The jobs here work on the same training rows as ``cellar.plans.training``: the
current version of every graded sample whose 11 measurements are all present.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import scoring as sc
from cellar.functions.metrics import weighted_f1_value, weighted_summary
from cellar.functions.samples import FEATURES, GRADE, complete_features, latest_per_sample
from cellar.operators import models as mdl
from cellar.operators import split as sp
from cellar.operators.components import connected_groups
from cellar.operators.features import feature_pipeline
from cellar.operators.forest_fits import confusion_by_forest, grow_forests
from cellar.operators.tuning import fit_parallelism
from cellar.plans.training import SEED, TRAIN_FRACTION, graded_samples
from cellar.session import work_dir
from cellar.sources.storage import round_trip, write_table
from cellar.sources.tables import HOLDOUT_SAMPLES, WINE_SAMPLES, read_table

N_CLASSES = 9


# ------------------------------------------------------- leak-free split


def leak_free_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A 70/30 split in which no lot and no repeated measurement is on both sides.

    Samples of one lot, and samples with equal measurements, are linked; all
    samples connected through links form a group and stay together.
    """
    current = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES))
    graded = complete_features(current.where(F.col(GRADE).isNotNull()))
    # Adding 0.0 makes a negative zero equal to a positive one.
    measured = F.struct(*((F.col(name).cast("double") + F.lit(0.0)).alias(name) for name in FEATURES))
    rows = graded.select("sample_id", "winery_id", "lot_code", measured.alias("measured"))
    rows = round_trip(spark, rows, work_dir(spark, "graded_samples"))
    groups = connected_groups(rows, "sample_id", [["winery_id", "lot_code"], ["measured"]])
    grouped = rows.join(groups, rows.sample_id == groups.row, "left").select(
        "sample_id", F.coalesce("group_id", "sample_id").alias("group_id")
    )
    return sp.with_group_split(round_trip(spark, grouped, work_dir(spark, "sample_groups")), "group_id", seed, TRAIN_FRACTION)


# ----------------------------------------------------- ordered classifier


def reach_probability(models: list[sc.LogisticParams]) -> list[Column]:
    """Probability of reaching each further grade, never above that of the grade before."""
    reached: list[Column] = []
    for model in models:
        above = sc.softmax(sc.logistic_margins(model))[1]
        reached.append(F.least(reached[-1], above) if reached else above)
    return reached


def fit_ordinal(rows: DataFrame, grades: list[int], parallelism: int) -> list[sc.LogisticParams]:
    """One two-class model of "at least this grade" for every grade but the lowest."""

    def fit(grade: int) -> sc.LogisticParams:
        reached = rows.withColumn(mdl.LABEL, (F.col(mdl.LABEL) >= grade).cast("double"))
        return sc.fitted_logistic(feature_pipeline(mdl.logistic()).fit(reached))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fit, grades[1:]))


def score_ordinal(df: DataFrame, grades: list[int], models: list[sc.LogisticParams], keep: list[str]) -> DataFrame:
    """Rows with ``prediction`` and ``probability`` (index 0 to 8 at least, 0 for grades not trained)."""
    names = [f"_reach{k}" for k in range(len(models))]
    # Each margin is projected once; the differences below only refer to it.
    reached = df.select(*keep, *(column.alias(name) for name, column in zip(names, reach_probability(models), strict=True)))
    edges = [F.lit(1.0), *map(F.col, names), F.lit(0.0)]
    of_grade = {grade: edges[k] - edges[k + 1] for k, grade in enumerate(grades)}
    probability = F.array(*(of_grade.get(c, F.lit(0.0)) for c in range(max(N_CLASSES, grades[-1] + 1))))
    scored = reached.select(*keep, probability.alias("probability"))
    return scored.select(*keep, sc.argmax(F.col("probability")).alias("prediction"), "probability")


def ordinal_classifier(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Grades of the validation wines from a classifier that knows that grades are ordered.

    Weighted F1 and the mean distance from the true grade, next to those of the
    unordered model fitted on the same rows, are written to ``report_path``.
    """
    rows = graded_samples(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grades = sorted(int(r[0]) for r in rows.select(mdl.LABEL).distinct().collect())
        if not grades:
            raise ValueError("graded samples has no rows")
        models = fit_ordinal(rows, grades, fit_parallelism(rows))
        unordered = sc.fitted_logistic(feature_pipeline(mdl.logistic()).fit(rows))
    finally:
        rows.unpersist()
    holdout = read_table(spark, tables_dir, HOLDOUT_SAMPLES)
    scored = score_ordinal(holdout, grades, models, ["holdout_id", GRADE])
    compared = [("ordered", scored), ("unordered", sc.score_logistic(holdout, unordered, ["holdout_id", GRADE]))]
    report = [
        (name, weighted_f1_value(found, label=GRADE), found.agg(F.avg(F.abs(F.col("prediction") - F.col(GRADE)))).first()[0])
        for name, found in compared
    ]
    write_table(
        spark.createDataFrame(report, "model string, weighted_f1 double, mean_distance double"),
        report_path or work_dir(spark, "ordinal_report"),
    )
    return scored.select("holdout_id", GRADE, "prediction", "probability")


# ----------------------------------------------------- successive halving

FOREST_DEPTHS = (3, 5, 8)
FOREST_SIZES = (10, 20, 40)
# Share of the training rows in each round; a third of the candidates goes on.
ROUNDS = (1 / 9, 1 / 3, 1.0)


def halving_search(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Find good forest settings by trying all on few samples and only the best on more.

    Every round's samples lie within those of the next one, and the forests of a
    round grow together.  Ties go to the smaller depth, then to fewer trees.
    """
    rows = sp.with_split(graded_samples(spark, tables_dir), ["sample_id"], seed, TRAIN_FRACTION)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    candidates = [(depth, trees) for depth in FOREST_DEPTHS for trees in FOREST_SIZES]
    found = []
    try:
        test = rows.where("NOT is_train")
        for number, share in enumerate(ROUNDS, 1):
            part = rows.where(F.col("is_train") & sp.nested_subset(["sample_id"], share, seed))
            n_fit = part.count()
            if not n_fit:
                raise ValueError(f"no training rows in round {number}")
            settings = [mdl.random_forest(num_trees=trees, max_depth=depth, seed=seed) for depth, trees in candidates]
            forests = grow_forests(part, list(FEATURES), "sample_id", settings)
            scored = weighted_summary(confusion_by_forest(test, mdl.LABEL, forests), ["candidate"]).collect()
            if not scored:
                raise ValueError("cannot score an empty table")
            # Rounded, because the order in which Spark adds numbers up must not decide between equal candidates.
            scores = {candidates[r["candidate"]]: round(r["weighted_f1"], 12) for r in scored}
            best = sorted(candidates, key=lambda c: (-scores[c], c))[: max(1, len(candidates) // 3)]
            found += [(number, *c, n_fit, scores[c], c in best) for c in candidates]
            candidates = sorted(best)
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "round int, max_depth int, n_trees int, n_fit bigint, f1 double, kept boolean")


# ----------------------------------------------------- rare grades


def rare_grade_classifier(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """What rare grades gain and common ones lose when every grade has the same weight in training.

    The logistic classifier is fitted on all graded samples twice: plainly, and
    with each row weighing 1 / (rows of its grade).  Returns the recall of both
    per validation grade; their weighted F1 is written to ``report_path``.
    """
    graded = graded_samples(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = {int(r[0]): r[1] for r in graded.groupBy(mdl.LABEL).count().collect()}
        if not n_train:
            raise ValueError("graded samples has no rows")
        # Scaled to a mean of 1, which leaves the relation of the weights as it is.
        scale = sum(n_train.values()) / len(n_train)
        weight = F.create_map(*(F.lit(x) for grade, n in n_train.items() for x in (float(grade), scale / n)))[F.col(mdl.LABEL)]
        weighted = graded.withColumn("weight", weight)
        with ThreadPoolExecutor(max_workers=fit_parallelism(graded)) as pool:
            fits = [pool.submit(feature_pipeline(c).fit, weighted) for c in (mdl.logistic(), mdl.logistic().setWeightCol("weight"))]
            models = dict(zip(("plain", "balanced"), (sc.fitted_logistic(fit.result()) for fit in fits), strict=True))
    finally:
        graded.unpersist()
    holdout = read_table(spark, tables_dir, HOLDOUT_SAMPLES)
    both = holdout.select(GRADE, *(sc.argmax(sc.logistic_margins(model)).alias(name) for name, model in models.items()))
    both = round_trip(spark, both, work_dir(spark, "scored_holdout"))
    report = [(name, weighted_f1_value(both, label=GRADE, prediction=name)) for name in models]
    write_table(spark.createDataFrame(report, "model string, weighted_f1 double"), report_path or work_dir(spark, "rare_grade_report"))
    trained = spark.createDataFrame(list(n_train.items()), f"{GRADE} int, n_train bigint")
    recalls = both.groupBy(GRADE).agg(
        F.count(F.lit(1)).alias("n_holdout"), *(F.avg((F.col(name) == F.col(GRADE)).cast("double")).alias(f"recall_{name}") for name in models)
    )
    return recalls.join(F.broadcast(trained), GRADE, "left").select(
        GRADE, F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_holdout", "recall_plain", "recall_balanced"
    )
