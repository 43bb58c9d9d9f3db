"""Raise an alarm when a stored model has lastingly become worse.

The stream keeps the labelled and the wrong rows of every model and day in its
state.  From these few numbers every micro-batch works out the drop score anew: a
running sum of the errors beyond what the model's first 90 days allow, which
never falls below 0.  Rows therefore count on their own day however late they
arrive, and neither batches nor restarts change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.samples import utc_date
from cellar.session import work_dir
from cellar.sources.storage import try_read
from cellar.sources.tables import SCORED_SAMPLES, table_path
from cellar.streaming.jobs import read_stream, run_available

BASE_DAYS = 90
TOLERATED = 0.05
ALARM_ABOVE = 30
# Files per micro-batch.  Rows are shuffled into them: merging partitions instead would run the whole aggregation in one task.
FILES = 4

DAY = ["model_id", "day"]


def drop_scores(days: DataFrame) -> DataFrame:
    """The drop score of each model on each day after its base period, and where it raises an alarm.

    ``days`` has n_rows and n_wrong per model and day.  An alarm is the first
    day above ALARM_ABOVE since the score was last 0; ``since_zero`` numbers these stretches.
    """
    model = Window.partitionBy("model_id")
    in_base = F.col("day") < F.date_add(F.min("day").over(model), BASE_DAYS)
    base = F.sum(F.when(F.col("in_base"), F.col("n_wrong"))).over(model) / F.sum(F.when(F.col("in_base"), F.col("n_rows"))).over(model)
    later = days.withColumn("in_base", in_base).withColumn("base", base).where("NOT in_base")
    so_far = model.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    excess = F.col("n_wrong") - F.col("n_rows") * (F.col("base") + TOLERATED)
    # What the sum has risen since its lowest point is the score that is cut off at 0 every day.
    scored = later.withColumn("total", F.sum(excess).over(so_far)).withColumn(
        "drop_score", F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far))
    )
    stretches = scored.withColumn("since_zero", F.count_if(F.col("drop_score") == 0).over(so_far))
    stretch = Window.partitionBy("model_id", "since_zero").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    above = F.col("drop_score") > ALARM_ABOVE
    return stretches.withColumn("is_alarm", above & (F.count_if(above).over(stretch) == 1)).select(
        *DAY, "n_rows", "n_wrong", "drop_score", "is_alarm", "since_zero"
    )


def new_alarms(scores: DataFrame, reported: DataFrame) -> DataFrame:
    """Alarms of stretches in which none was reported yet; late rows may move an alarm within its stretch."""
    known = reported.select("model_id", "day").distinct().withColumn("known", F.lit(True))
    stretch = Window.partitionBy("model_id", "since_zero")
    judged = scores.join(known, DAY, "left").withColumn("told", F.count("known").over(stretch) > 0)
    return judged.where("is_alarm AND NOT told").select(*DAY, "drop_score")


def watch_models(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the counts of all days below ``target``/days and each new alarm below ``target``/alarms.

    Every micro-batch writes folders named by its number; one that is run again
    after a failure sees only earlier ones and replaces its own.
    """
    wrong = F.count_if(F.col("prediction") != F.col("label"))
    counts = (
        stream.where(F.col("label").isNotNull())
        .groupBy("model_id", utc_date("scored_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), wrong.alias("n_wrong"))
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        days = changed
        if (before := latest_days(spark, target, batch_id)) is not None:
            days = before.join(changed, DAY, "left_anti").unionByName(changed)
        days.repartition(FILES, "model_id").write.mode("overwrite").parquet(f"{target}/days/batch_id={batch_id}")
        scores = drop_scores(spark.read.parquet(f"{target}/days/batch_id={batch_id}"))
        reported = try_read(spark, f"{target}/alarms")
        reported = scores.limit(0) if reported is None else reported.where(F.col("batch_id") < batch_id)
        new_alarms(scores, reported).repartition(FILES, "model_id").write.mode("overwrite").parquet(f"{target}/alarms/batch_id={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_days(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame | None:
    """The counts of all days as the last micro-batch (before ``before_batch``) left them."""
    days = try_read(spark, f"{target}/days")
    if days is None:
        return None
    if before_batch is not None:
        days = days.where(F.col("batch_id") < before_batch)
    last = days.agg(F.max("batch_id")).first()[0]
    return None if last is None else days.where(F.col("batch_id") == last).drop("batch_id")


def model_quality_alarm(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily drop score of every model from the stream of graded scores, with its alarms.

    Run again with the same ``target`` and ``checkpoint``, it takes up only new
    files and reports only new alarms.
    """
    run = work_dir(spark, "model_quality_alarm")
    target, checkpoint = target or f"{run}/target", checkpoint or f"{run}/checkpoint"
    watch_models(read_stream(spark, table_path(tables_dir, SCORED_SAMPLES), max_files_per_trigger), target, checkpoint)
    days = latest_days(spark, target)
    if days is None:  # no labelled row has arrived yet
        days = spark.createDataFrame([], "model_id bigint, day date, n_rows bigint, n_wrong bigint")
    return drop_scores(days).drop("since_zero")
