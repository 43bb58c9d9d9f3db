"""Structured Streaming jobs over sample deliveries and scorings.

Every job reads its table as a file stream, keeps its progress and state in
a checkpoint folder and writes its sink exactly once:

* each micro-batch is written to a folder named by its batch id with
  overwrite, so a batch replayed after a failure replaces its own earlier
  attempt instead of adding to it;
* repeated deliveries are recognised by what is already stored for their load
  day, not by a state that grows with the stream.

Run with ``trigger(availableNow=True)`` the jobs process what has arrived and
stop; run again with the same checkpoint they pick up only new files.  Each
job function returns the final table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import metrics
from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES, GRADE, all_present, missing, utc_date
from cellar.session import work_dir
from cellar.sources.storage import try_read
from cellar.sources.tables import SCORED_SAMPLES, WINE_SAMPLES, table_path

DELIVERY_KEY = ["sample_id", "loaded_at"]


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a stream.

    The schema is taken from what is there now.  A file stream watches a
    folder, so a single file is streamed as its folder filtered to its name.
    """
    current = spark.read.parquet(path)
    reader = spark.readStream.schema(current.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = current.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(target: str):
    """foreachBatch function writing each micro-batch to ``target/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def _folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (target and checkpoint) else work_dir(spark, job)
    return target or f"{base}/target", checkpoint or f"{base}/checkpoint"


# ------------------------------------------------------------ ingestion


def new_deliveries(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Deliveries of a micro-batch that no earlier one stored below ``target``, with their ``load_day``.

    What was stored is the only memory, so no state grows with the stream, and a
    delivery is recognised however late its copy arrives.  Stored files are
    ordered by load day: parts without the days that the batch touches are skipped.
    """
    rows = batch.dropDuplicates(DELIVERY_KEY).withColumn("load_day", utc_date("loaded_at"))
    stored = try_read(batch.sparkSession, target)
    if stored is None:
        return rows
    touched = [r[0] for r in rows.select("load_day").distinct().collect()]  # calendar days
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("load_day").isin(touched))
    return rows.join(earlier.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti").select(*rows.columns)


def store_deliveries(rows: DataFrame, batch_id: int, target: str) -> None:
    """Write a micro-batch's new deliveries in order of load day; run again, it replaces its own folder."""
    ordered = rows.repartitionByRange("load_day", "sample_id").sortWithinPartitions("load_day")
    ordered.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def ingest_deliveries(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Store each delivery once, whenever and however often it arrives."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(new_deliveries(batch, batch_id, target), batch_id, target)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def incremental_sample_ingest(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream deliveries into a curated table, each distinct delivery once."""
    tgt, ckpt = _folders(spark, "incremental_sample_ingest", target, checkpoint)
    stream = read_stream(spark, table_path(tables_dir, WINE_SAMPLES), max_files_per_trigger)
    ingest_deliveries(stream, tgt, ckpt)
    stored = try_read(spark, tgt)
    return spark.createDataFrame([], stream.schema) if stored is None else stored.select(*stream.columns)


# -------------------------------------------------------------- scoring


def score_deliveries(stream: DataFrame, params: sc.LogisticParams, target: str, checkpoint: str) -> None:
    """Score each distinct complete delivery; count those left unscored per batch.

    Columns are chosen before the stream is cut into batches: a batch comes with
    all columns of its stream, used or not.
    """
    used = {*DELIVERY_KEY, *FEATURES, *params.feature_names}
    stream = stream.select(*[c for c in stream.columns if c in used])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_deliveries(batch, batch_id, f"{target}/seen").persist()
        try:
            store_deliveries(batch.select("load_day", *DELIVERY_KEY), batch_id, f"{target}/seen")
            ok = all_present(batch, FEATURES)
            scored = sc.score_logistic(batch.where(ok), params, DELIVERY_KEY).select(
                *DELIVERY_KEY, F.lit(params.model_id).cast("bigint").alias("model_id"), "prediction", "probability"
            )
            scored.write.mode("overwrite").parquet(f"{target}/scores/batch_id={batch_id}")
            batch.agg(F.count_if(~ok).alias("n_unscored")).write.mode("overwrite").parquet(
                f"{target}/unscored/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def streaming_score_samples(
    spark: SparkSession,
    tables_dir: str,
    model_id: int = 9002,
    target: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Scores of every distinct complete delivery under a stored logistic model."""
    tgt, ckpt = _folders(spark, "streaming_score_samples", target, checkpoint)
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    score_deliveries(read_stream(spark, table_path(tables_dir, WINE_SAMPLES)), params, tgt, ckpt)
    return spark.read.parquet(f"{tgt}/scores").drop("batch_id")


def unscored_count(spark: SparkSession, target: str) -> int:
    return spark.read.parquet(f"{target}/unscored").agg(F.sum("n_unscored")).first()[0] or 0


# ------------------------------------------------------ running counts


def running_missing_counts(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running NULL/NaN counts of every column, as one continuously updated row."""
    cols = stream.columns
    counts = stream.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(missing(stream, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def _latest_batch(spark: SparkSession, target: str) -> DataFrame:
    snap = spark.read.parquet(target)
    last = snap.agg(F.max("batch_id")).first()[0]
    return snap.where(F.col("batch_id") == last).drop("batch_id")


def streaming_missing_profile(
    spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Missing values per column of the delivery stream, kept across restarts."""
    tgt, ckpt = _folders(spark, "streaming_missing_profile", target, checkpoint)
    stream = read_stream(spark, table_path(tables_dir, WINE_SAMPLES))
    cols = stream.columns
    running_missing_counts(stream, tgt, ckpt)
    snap = _latest_batch(spark, tgt)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"), F.col("n_rows"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return snap.select(rows.alias("r")).select("r.*")


def running_confusion(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Labelled scorings counted by (model, UTC day, label, prediction); late rows still count."""
    cm = (
        stream.where(F.col("label").isNotNull())
        .groupBy(
            "model_id",
            utc_date("scored_at").alias("day"),
            F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"),
        )
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    run_available(cm.writeStream.outputMode("update").foreachBatch(_batch_writer(target)), checkpoint)


def streaming_windowed_f1(
    spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Daily weighted F1 and accuracy per model from the scoring stream.

    The stream keeps confusion counts per day in its state and emits the
    cells a micro-batch changed; the newest value of each cell is the count.
    """
    tgt, ckpt = _folders(spark, "streaming_windowed_f1", target, checkpoint)
    running_confusion(read_stream(spark, table_path(tables_dir, SCORED_SAMPLES)), tgt, ckpt)
    updates = spark.read.parquet(tgt)
    key = ["model_id", "day", "label", "prediction"]
    newest = updates.groupBy(*key).agg(F.max_by("n_rows", "batch_id").alias("n_rows"))
    summary = metrics.weighted_summary(newest, ["model_id", "day"])
    return summary.select("model_id", "day", "n_rows", "accuracy", "weighted_f1")


# ----------------------------------------------- current-sample grade counts


def current_version_updates(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Per-sample state of the newest delivery, emitted whenever it changes.

    A streaming aggregation keeps, per sample_id, the (measurement day,
    grade) of the delivery with the greatest load time seen so far.  In
    update mode each micro-batch emits only the samples whose current row it
    touched; a correction arriving later replaces the sample's row.
    """
    current = stream.groupBy("sample_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by(F.struct(utc_date("measured_at").alias("day"), F.col(GRADE).alias("quality")), "loaded_at").alias("cur"),
    )
    rows = current.select("sample_id", "loaded_at", "cur.day", "cur.quality")
    run_available(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(target)), checkpoint)


def streaming_grade_counts(
    spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Current samples per measurement day and grade, maintained from the delivery stream.

    The sink holds each sample's successive current rows; the newest one per
    sample (highest batch id) is its current row, so a correction moves the
    sample between (day, grade) groups and emptied groups disappear.
    """
    tgt, ckpt = _folders(spark, "streaming_grade_counts", target, checkpoint)
    current_version_updates(read_stream(spark, table_path(tables_dir, WINE_SAMPLES)), tgt, ckpt)
    updates = spark.read.parquet(tgt)
    newest = updates.groupBy("sample_id").agg(
        F.max_by(F.struct("day", "quality"), F.struct("batch_id", "loaded_at")).alias("cur")
    )
    return newest.groupBy("cur.day", "cur.quality").agg(F.count(F.lit(1)).alias("n_samples"))


# -------------------------------------------------- watermark and lateness

WATERMARK_DAYS = 7


def count_by_day(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Count new deliveries per load day and measurement day, with the newest measurement of each."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(batch.select(*DELIVERY_KEY, "measured_at"), batch_id, f"{target}/seen").persist()
        try:
            store_deliveries(fresh.drop("measured_at"), batch_id, f"{target}/seen")
            counts = fresh.groupBy("load_day", utc_date("measured_at").alias("day")).agg(
                F.count(F.lit(1)).alias("n"), F.max("measured_at").alias("newest")
            )
            counts.coalesce(1).write.mode("overwrite").parquet(f"{target}/counts/batch_id={batch_id}")
        finally:
            fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def streaming_late_measurements(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliveries counted per measurement day under a 7-day watermark, and those dropped as late.

    The watermark of a load day is the newest measurement loaded before that
    day, less 7 days; deliveries of earlier measurement days are late.  It
    follows the load times, so the order in which files arrive changes nothing.
    """
    tgt, ckpt = _folders(spark, "streaming_late_measurements", target, checkpoint)
    count_by_day(read_stream(spark, table_path(tables_dir, WINE_SAMPLES), max_files_per_trigger), tgt, ckpt)
    counts = try_read(spark, f"{tgt}/counts")
    if counts is None:
        return spark.createDataFrame([], "day date, n_counted bigint, n_dropped bigint")
    # One row per load day: few enough for one sorted pass.
    earlier_days = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("load_day").agg(F.max("newest").alias("newest"))
    marks = marks.select("load_day", F.date_sub(utc_date(F.max("newest").over(earlier_days)), WATERMARK_DAYS).alias("watermark"))
    late = F.coalesce(F.col("day") < F.col("watermark"), F.lit(False))
    return (
        counts.join(marks, "load_day")
        .groupBy("day")
        .agg(F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("n_counted"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_dropped"))
        .where("n_counted > 0")
    )


# DuckDB statements of the final tables the streaming jobs converge to.

INCREMENTAL_SAMPLE_INGEST_SQL = """
SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id, loaded_at ORDER BY sample_id) = 1
"""

STREAMING_WINDOWED_F1_SQL = """
WITH cm AS (
  SELECT model_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, label AS l, CAST(prediction AS INTEGER) AS p,
         count(*) AS n
  FROM scored_samples WHERE label IS NOT NULL GROUP BY ALL),
cls AS (
  SELECT model_id, day, c, sum(nc) AS nc, sum(mc) AS mc, sum(tp) AS tp FROM (
    SELECT model_id, day, l AS c, n AS nc, 0 AS mc, CASE WHEN l = p THEN n ELSE 0 END AS tp FROM cm
    UNION ALL SELECT model_id, day, p, 0, n, 0 FROM cm) GROUP BY ALL)
SELECT model_id, day, CAST(sum(nc) AS BIGINT) AS n_rows, sum(tp) / sum(nc) AS accuracy,
       sum(CASE WHEN nc > 0 THEN nc * 2.0 * tp / (nc + mc) END) / sum(nc) AS weighted_f1
FROM cls GROUP BY model_id, day
"""

STREAMING_GRADE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', measured_at) AS DATE) AS day, quality, count(*) AS n_samples
FROM (SELECT * FROM wine_samples
      QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)
GROUP BY ALL
"""


def _score_samples_sql() -> str:
    from cellar.plans.stored_models import _margin_sql

    cond = " AND ".join(
        f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
        for c in FEATURES
    )
    src = (
        "(SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id, loaded_at "
        f"ORDER BY sample_id) = 1)"
    )
    src = f"(SELECT * FROM {src} WHERE {cond})"
    return (
        f"WITH {_margin_sql(9002, src, 'sample_id, loaded_at')}\n"
        "SELECT sample_id, loaded_at, CAST(9002 AS BIGINT) AS model_id, prediction, probability FROM s"
    )


STREAMING_SCORE_SAMPLES_SQL = _score_samples_sql()
