"""Jobs that follow samples through time: versions, late grades, stale scores, backtests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import metrics
from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES, GRADE, complete_features, latest_per_sample, utc_date
from cellar.operators import models as mdl
from cellar.operators.logistic_fits import confusion_by_part, fit_logistic_models
from cellar.session import work_dir
from cellar.sources.storage import round_trip, try_read
from cellar.sources.tables import SCORED_SAMPLES, WINE_SAMPLES, read_table

RESCORED_MODEL = 9002


def sample_history(spark: SparkSession, tables_dir: str, uri: str | None = None) -> DataFrame:
    """Every version of each sample with the time it was valid, written at ``uri``.

    A version is a distinct load time of a sample.  It is valid from
    ``loaded_at`` until the next version's, so the training data of any past
    moment is one filter away.
    """
    # Spread by sample first: removing copies and numbering versions then need no further shuffle.
    versions = read_table(spark, tables_dir, WINE_SAMPLES).repartition("sample_id").dropDuplicates(["sample_id", "loaded_at"])
    by_time = Window.partitionBy("sample_id").orderBy("loaded_at")
    history = versions.select(
        "*", F.row_number().over(by_time).alias("version_no"), F.lead("loaded_at").over(by_time).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
    return round_trip(spark, history, uri or work_dir(spark, "sample_history"))


def backfill_late_grades(spark: SparkSession, tables_dir: str, uri: str | None = None) -> DataFrame:
    """Weighted F1 of every model against the grades known at scoring time and those known now.

    The scored rows with ``grade_now`` are written at ``uri``.  A sample whose
    newest delivery has no grade keeps the label it was scored with.
    """
    known = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES).select("sample_id", "loaded_at", GRADE))
    scored = read_table(spark, tables_dir, SCORED_SAMPLES)
    filled = scored.join(known.select("sample_id", F.col(GRADE).alias("_grade")), "sample_id", "left").select(
        *scored.columns, F.coalesce("_grade", F.col("label").cast("int")).alias("grade_now")
    )
    filled = round_trip(spark, filled, uri or work_dir(spark, "backfill_late_grades"))
    cells = filled.groupBy("model_id", "label", "grade_now", F.col("prediction").cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    n, label, now = F.col("n_rows"), F.col("label"), F.col("grade_now")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(F.lit(0).cast("long")))

    totals = cells.groupBy("model_id").agg(
        F.sum(n).alias("n_rows"),
        rows_where(label.isNotNull()).alias("n_labelled"),
        rows_where(label.isNull() & now.isNotNull()).alias("n_filled"),
        rows_where(label != now).alias("n_changed"),
    )
    for grade, name in ((label.cast("int"), "f1_then"), (now, "f1_now")):
        f1 = metrics.weighted_summary(cells.select("model_id", grade.alias("label"), "prediction", "n_rows"), ["model_id"])
        totals = totals.join(f1.select("model_id", F.col("weighted_f1").alias(name)), "model_id", "left")
    return totals


def rescore_stale_samples(
    spark: SparkSession, tables_dir: str, model_id: int = RESCORED_MODEL, scores_uri: str | None = None
) -> DataFrame:
    """Score the samples that a model has never scored or that were delivered anew since.

    New scores are added to the table at ``scores_uri`` and count as scores in
    the next run with the same table, which therefore finds nothing to do.
    """
    uri = scores_uri or work_dir(spark, "rescore_stale_samples")
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    scores = read_table(spark, tables_dir, SCORED_SAMPLES).select("sample_id", "model_id", "scored_at")
    earlier = try_read(spark, uri)
    if earlier is not None:
        scores = scores.unionByName(earlier.select("sample_id", "model_id", "scored_at"))
    last = scores.where(F.col("model_id") == model_id).groupBy("sample_id").agg(F.max("scored_at").alias("last_scored_at"))
    current = complete_features(latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES)))
    stale = current.join(last, "sample_id", "left").where("last_scored_at IS NULL OR last_scored_at < loaded_at")
    fresh = sc.score_logistic(stale, params, ["sample_id", "loaded_at", "last_scored_at"])
    run = uuid.uuid4().hex
    fresh.select(
        "*",
        F.lit(model_id).cast("long").alias("model_id"),
        F.greatest(F.current_timestamp(), "loaded_at").alias("scored_at"),
        F.lit(run).alias("run"),
    ).write.mode("append").partitionBy("run").parquet(uri)
    written = try_read(spark, uri)
    # A run without stale samples may leave no file to read.
    return fresh.limit(0) if written is None else written.where(F.col("run") == run).select(fresh.columns)


def backtest_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 per quarter of a model trained on what was known when the quarter began.

    A delivery was the known one from its load time until the next delivery of
    its sample, so the training rows of all quarters are parts of one table.
    """
    deliveries = read_table(spark, tables_dir, WINE_SAMPLES).select("sample_id", "loaded_at", "measured_at", GRADE, *FEATURES)
    following = F.lead(F.struct("loaded_at")).over(Window.partitionBy("sample_id").orderBy("loaded_at"))
    usable = complete_features(deliveries.withColumn("following", following)).where(F.col(GRADE).isNotNull())
    usable = usable.withColumn(mdl.LABEL, F.col(GRADE).cast("double")).withColumn("quarter", F.trunc(utc_date("measured_at"), "quarter"))
    versions = usable.persist(StorageLevel.MEMORY_AND_DISK)

    def known(quarter: dt.date) -> Column:
        start = F.lit(dt.datetime(quarter.year, quarter.month, 1, tzinfo=dt.timezone.utc))
        superseded = F.coalesce(F.col("following.loaded_at") < start, F.lit(False))
        return (F.col("loaded_at") < start) & (F.col("measured_at") < start) & ~superseded

    try:
        tests = versions.where("following IS NULL AND quarter IS NOT NULL")
        n_test = {r["quarter"]: r["count"] for r in tests.groupBy("quarter").count().collect()}
        quarters = sorted(n_test)
        # One row per grade, with its training rows in every quarter.
        grades = versions.groupBy(mdl.LABEL).agg(*(F.count_if(known(q)).alias(str(q)) for q in quarters)).collect() if quarters else []
        n_train = {q: sum(r[str(q)] for r in grades) for q in quarters}
        quarters = [q for q in quarters if n_train[q]]
        rows = []
        if quarters:
            usual = {q: min(grades, key=lambda r, q=q: (-r[str(q)], r[mdl.LABEL]))[mdl.LABEL] for q in quarters}
            models = fit_logistic_models(versions, list(FEATURES), mdl.LABEL, [known(q) for q in quarters])
            of_quarter = F.create_map(*(F.lit(x) for k, q in enumerate(quarters) for x in (q, k)))[F.col("quarter")]
            always = F.create_map(*(F.lit(x) for k, q in enumerate(quarters) for x in (k, usual[q])))[F.col("number")]
            numbered = tests.withColumn("number", of_quarter).where("number IS NOT NULL")
            scored = metrics.weighted_summary(confusion_by_part(numbered, mdl.LABEL, "number", dict(enumerate(models))), ["number"])
            majority = metrics.weighted_f1_by(numbered.withColumn("prediction", always), ["number"])
            f1, majority_f1 = ({r["number"]: r["weighted_f1"] for r in found.collect()} for found in (scored, majority))
            rows = [(q, n_train[q], n_test[q], f1[k], majority_f1[k]) for k, q in enumerate(quarters)]
    finally:
        versions.unpersist()
    return spark.createDataFrame(rows, "quarter date, n_train long, n_test long, test_f1 double, majority_f1 double")
