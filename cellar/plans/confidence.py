"""How far grades and predictions can be trusted.

Grades that were probably recorded wrongly, confidences corrected by earlier
hits and misses, and sets of grades that hold the true one with a promised chance.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES, GRADE, complete_features, latest_per_sample
from cellar.functions.sizing import collect_bounded
from cellar.operators import models as mdl
from cellar.operators import split as sp
from cellar.operators.features import feature_pipeline
from cellar.operators.tuning import fit_parallelism
from cellar.plans.model_selection import N_CLASSES
from cellar.plans.training import SEED, graded_samples
from cellar.session import work_dir
from cellar.sources.storage import round_trip, write_table
from cellar.sources.tables import HOLDOUT_SAMPLES, SCORED_SAMPLES, WINE_SAMPLES, read_table

# ------------------------------------------------------------ label errors

SUSPECT_BELOW = 0.05
FOLDS = 5


def held_out_probabilities(rows: DataFrame, keep: list[str], num_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``keep`` and the ``probability`` of each grade from a model fitted on the other folds.

    Rows with equal measurements share a fold, so no copy of a row tells the
    model its grade.  Grades that a fold's training rows lack have probability 0.
    """
    dealt = sp.with_folds(rows, FEATURES, num_folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        used = sorted(r[0] for r in dealt.select("fold").distinct().collect())
        if len(used) < 2:
            raise ValueError("held-out probabilities need rows in at least two folds")

        def fit(fold: int) -> sc.LogisticParams:
            return sc.fitted_logistic(feature_pipeline(mdl.logistic()).fit(dealt.where(F.col("fold") != fold)))

        with ThreadPoolExecutor(max_workers=fit_parallelism(rows)) as pool:
            models = dict(zip(used, pool.map(fit, used), strict=True))
    finally:
        dealt.unpersist()
    # One pass over the rows: each takes the margins of its own fold's model.
    margins = F.coalesce(*(F.when(F.col("fold") == fold, sc.logistic_margins(model)) for fold, model in models.items()))
    absent = F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), N_CLASSES - F.size("_margins")))
    scored = dealt.select(*keep, margins.alias("_margins"))
    return scored.select(*keep, F.concat(sc.softmax(F.col("_margins")), absent).alias("probability"))


def find_label_errors(
    spark: SparkSession, tables_dir: str, suspect_below: float = SUSPECT_BELOW, review_path: str | None = None, seed: int = SEED
) -> DataFrame:
    """Graded samples with the grade probabilities of models that never saw them.

    A sample is suspect if its own grade has a probability below
    ``suspect_below``; suspect samples are written to ``review_path`` for the tasting panel.
    """
    found = held_out_probabilities(graded_samples(spark, tables_dir), ["sample_id", mdl.LABEL], seed=seed)
    grade = F.col(mdl.LABEL).cast("int")
    own = F.coalesce(F.get("probability", grade), F.lit(0.0))
    judged = found.select(
        "sample_id",
        grade.alias(GRADE),
        "probability",
        sc.argmax(F.col("probability")).cast("int").alias("suggested"),
        (own < suspect_below).alias("is_suspect"),
    )
    judged = round_trip(spark, judged, work_dir(spark, "judged_grades"))
    write_table(judged.where("is_suspect"), review_path or work_dir(spark, "grades_to_review"))
    return judged


# ------------------------------------------------------------- calibration

CALIBRATION_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
MAX_MODELS = 10_000


def calibrate_probabilities(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CALIBRATION_CUTOFF, report_path: str | None = None
) -> DataFrame:
    """Confidence of the rows scored from ``cutoff`` on, corrected by each model's hits before it.

    A model's curve is the non-decreasing function of confidence nearest to its
    hits.  Equal confidences are summed up first, so the fit reads one row per
    distinct confidence.  Hit rate, mean confidence and mean calibrated
    confidence of the later labelled rows are written to ``report_path``.
    """
    scored = read_table(spark, tables_dir, SCORED_SAMPLES).withColumn("confidence", F.array_max("probability"))
    hit = (F.col("prediction") == F.col("label")).cast("double")
    is_later = F.col("scored_at") >= F.lit(cutoff)
    past = scored.where(~is_later & F.col("label").isNotNull()).groupBy("model_id", "confidence")
    past = round_trip(
        spark, past.agg(F.avg(hit).alias("hit"), F.count(F.lit(1)).cast("double").alias("n")), work_dir(spark, "hits_by_confidence")
    )
    later = scored.where(is_later).select("score_id", "model_id", "confidence", hit.alias("hit"))
    models = [r[0] for r in collect_bounded(past.select("model_id").distinct().orderBy("model_id"), MAX_MODELS, "models")]
    isotonic = IsotonicRegression(featuresCol="confidence", labelCol="hit", weightCol="n", predictionCol="calibrated")

    def calibrated(model_id: int) -> DataFrame:
        curve = isotonic.fit(past.where(F.col("model_id") == model_id))
        return curve.transform(later.where(F.col("model_id") == model_id))

    with ThreadPoolExecutor(max_workers=fit_parallelism(scored)) as pool:
        parts = list(pool.map(calibrated, models))
    found = later.where(~F.col("model_id").isin(models)).withColumn("calibrated", F.lit(None).cast("double"))
    for part in parts:
        found = found.unionByName(part)
    found = round_trip(spark, found, work_dir(spark, "calibrated"))
    report = found.where("hit IS NOT NULL").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *(F.avg(name).alias(f"mean_{name}") for name in ("hit", "confidence", "calibrated"))
    )
    write_table(report, report_path or work_dir(spark, "calibration_report"))
    return found.select("score_id", "model_id", "confidence", "calibrated")


# -------------------------------------------------------------- grade sets

DEFAULT_MODEL = 9002
ERROR_RATE = Fraction(1, 10)
BINS = 4096


def smallest_values(df: DataFrame, group: str, value: str, wanted: Column) -> DataFrame:
    """Per ``group``, the value whose place in ascending order is ``wanted`` of the group's size ``n``.

    Values must lie within 0 and 1.  They are counted in bins, and only the bin
    that holds the wanted place is sorted.  Returns ``group``, ``n`` and
    ``limit``; groups whose wanted place is 0 have a NULL ``limit``.
    """
    # A bin is never NULL. Otherwise Spark tests for NULL before the join, by computing each value several times more.
    binned = df.select(group, value, F.coalesce(F.floor(F.col(value) * BINS), F.lit(-1)).alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n_bin"))
    everything = Window.partitionBy(group)
    before = F.sum("n_bin").over(everything.orderBy("bin")) - F.col("n_bin")
    places = counts.withColumn("before", before).withColumn("n", F.sum("n_bin").over(everything)).withColumn("place", wanted)
    here = places.where((F.col("before") < F.col("place")) & (F.col("place") <= F.col("before") + F.col("n_bin")))
    order = F.row_number().over(Window.partitionBy(group).orderBy(value))
    found = (
        binned.join(here, [group, "bin"])
        .withColumn("order", order)
        .where(F.col("order") == F.col("place") - F.col("before"))
        .select(group, F.col(value).alias("limit"))
    )
    return places.select(group, "n").distinct().join(found, group, "left")


def grade_limits(holdout: DataFrame, params: sc.LogisticParams, error_rate: Fraction) -> dict[int, float]:
    """The least probability that each grade must have to be in a set."""
    scored = sc.score_logistic(holdout, params, [GRADE])
    own = scored.select(GRADE, F.coalesce(F.get("probability", F.col(GRADE)), F.lit(0.0)).alias("own"))
    place = F.floor(F.lit(error_rate.numerator) * (F.col("n") + 1) / F.lit(error_rate.denominator))
    limits = collect_bounded(smallest_values(own, GRADE, "own", place), 1000, "grades")
    return {r[GRADE]: 0.0 if r["limit"] is None else r["limit"] for r in limits}


def grade_sets(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, error_rate: float | Fraction = ERROR_RATE
) -> DataFrame:
    """For each ungraded wine the grades that cannot be ruled out at ``error_rate``.

    A grade is ruled out where its probability is lower than for all but that
    share of the validation wines that truly have it.  For wines drawn like
    those, the set misses the true grade at most that often, whatever the grade.
    """
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    rate = Fraction(str(error_rate))
    if not 0 <= rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    limits = grade_limits(read_table(spark, tables_dir, HOLDOUT_SAMPLES), params, rate)
    current = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES))
    ungraded = sc.score_logistic(complete_features(current.where(F.col(GRADE).isNull())), params, ["sample_id"])
    likely = [
        F.when(F.coalesce(F.get("probability", F.lit(grade)), F.lit(0.0)) >= limit, F.lit(grade)) for grade, limit in sorted(limits.items())
    ]
    sets = F.array_compact(F.array(*likely)) if likely else F.array()
    return ungraded.select("sample_id", sets.cast("array<int>").alias("grades"))
