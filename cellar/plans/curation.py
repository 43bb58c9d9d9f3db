"""Curation jobs: validation with quarantine, keyed upserts, storage round
trips and feature preparation over delivered samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES, GRADE, clean_wine_type, complete_features, latest_per_sample, present
from cellar.operators import features as feat
from cellar.session import work_dir
from cellar.sources.storage import round_trip, try_read, write_table
from cellar.sources.tables import HOLDOUT_SAMPLES, WINE_SAMPLES, read_table

# ------------------------------------------------------------- validation

VALIDATION_REASONS = [
    "missing_feature",
    "missing_label",
    "negative_value",
    "ph_out_of_range",
    "density_out_of_range",
    "alcohol_out_of_range",
    "sulfur_inconsistent",
    "bad_wine_type",
]


def validation_reasons(df: DataFrame) -> Column:
    """Failed checks of one delivery, in a fixed order.

    Range checks only look at present values: a NULL or NaN fails only the
    completeness check (Spark orders NaN above every number, so the guard
    matters).
    """
    ok = {c: present(df, c) for c in FEATURES}
    v = {c: F.col(c) for c in FEATURES}
    any_missing = F.lit(False)
    any_negative = F.lit(False)
    for c in FEATURES:
        any_missing = any_missing | ~ok[c]
        any_negative = any_negative | (ok[c] & (v[c] < 0))
    t = clean_wine_type("wine_type")
    checks = [
        any_missing,
        F.col(GRADE).isNull(),
        any_negative,
        ok["pH"] & ((v["pH"] < 0) | (v["pH"] > 14)),
        ok["density"] & ((v["density"] < 0.9) | (v["density"] > 1.1)),
        ok["alcohol"] & ((v["alcohol"] <= 0) | (v["alcohol"] > 25)),
        ok["free_sulfur_dioxide"] & ok["total_sulfur_dioxide"]
        & (v["free_sulfur_dioxide"] > v["total_sulfur_dioxide"]),
        t.isNull() | ~t.isin("red", "white"),
    ]
    return F.array_compact(
        F.array(*[F.when(check, F.lit(name)) for name, check in zip(VALIDATION_REASONS, checks)])
    )


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery with ``n_copies``; copies are identical rows."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def validate_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivery; clean ones go to a clean table, others to quarantine.

    Both tables are written by one job as partitions of a ``status`` column;
    the returned DataFrame reads the quarantine back.
    """
    out = out_dir or work_dir(spark, "validate_samples")
    deliveries = distinct_deliveries(read_table(spark, tables_dir, WINE_SAMPLES))
    checked = deliveries.withColumn("reasons", validation_reasons(deliveries)).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    write_table(checked, out, partition_by=["status"])
    quarantine = spark.read.schema(checked.schema).parquet(out).where(F.col("status") == "quarantine")
    return quarantine.select("sample_id", "loaded_at", "n_copies", "reasons")


def _validate_sql() -> str:
    def ok(c):
        frac = c not in ("free_sulfur_dioxide", "total_sulfur_dioxide")
        return f'("{c}" IS NOT NULL' + (f' AND NOT isnan("{c}"))' if frac else ")")

    missing = " OR ".join(f"NOT {ok(c)}" for c in FEATURES)
    negative = " OR ".join(f'({ok(c)} AND "{c}" < 0)' for c in FEATURES)
    t = "lower(trim(wine_type, E' \\t\\n\\r'))"
    cases = [
        f"CASE WHEN {missing} THEN 'missing_feature' END",
        "CASE WHEN quality IS NULL THEN 'missing_label' END",
        f"CASE WHEN {negative} THEN 'negative_value' END",
        f"CASE WHEN {ok('pH')} AND (pH < 0 OR pH > 14) THEN 'ph_out_of_range' END",
        f"CASE WHEN {ok('density')} AND (density < 0.9 OR density > 1.1) THEN 'density_out_of_range' END",
        f"CASE WHEN {ok('alcohol')} AND (alcohol <= 0 OR alcohol > 25) THEN 'alcohol_out_of_range' END",
        f"CASE WHEN {ok('free_sulfur_dioxide')} AND {ok('total_sulfur_dioxide')} "
        "AND free_sulfur_dioxide > total_sulfur_dioxide THEN 'sulfur_inconsistent' END",
        f"CASE WHEN wine_type IS NULL OR {t} NOT IN ('red', 'white') THEN 'bad_wine_type' END",
    ]
    return f"""
WITH d AS (SELECT *, count(*) OVER (PARTITION BY sample_id, loaded_at) AS n_copies FROM wine_samples
           QUALIFY row_number() OVER (PARTITION BY sample_id, loaded_at) = 1),
r AS (SELECT sample_id, loaded_at, n_copies,
             list_filter([{", ".join(cases)}], lambda x: x IS NOT NULL) AS reasons FROM d)
SELECT * FROM r WHERE len(reasons) > 0
"""


VALIDATE_SAMPLES_SQL = _validate_sql()


# --------------------------------------------------------- training table

IMPLAUSIBLE = VALIDATION_REASONS[2:7]


def build_training_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, report_path: str | None = None
) -> DataFrame:
    """The table to train on: current, complete, plausible samples that are no validation wines, one row per measurement.

    Samples with equal measurements become one row with their most frequent
    grade (the lowest on ties).  The table is written to ``out_dir``, the number
    of samples left out for each reason to ``report_path``.
    """
    current = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES))
    # Adding 0.0 makes a negative zero equal to a positive one.
    values = F.struct(*((F.col(name).cast("double") + F.lit(0.0)).alias(name) for name in FEATURES))
    known = read_table(spark, tables_dir, HOLDOUT_SAMPLES).select(values.alias("measured")).distinct().withColumn("known", F.lit(True))
    failed = validation_reasons(current)
    judged = current.select("sample_id", *FEATURES, GRADE, values.alias("measured"), failed.alias("failed")).join(known, "measured", "left")
    reason = (
        F.when(F.arrays_overlap("failed", F.array(F.lit("missing_feature"), F.lit("missing_label"))), "incomplete")
        .when(F.arrays_overlap("failed", F.array(*map(F.lit, IMPLAUSIBLE))), "implausible")
        .when(F.col("known"), "in_holdout")
    )
    judged = round_trip(spark, judged.withColumn("reason", reason), work_dir(spark, "judged_samples"))
    dropped = judged.where("reason IS NOT NULL").groupBy("reason").agg(F.count(F.lit(1)).alias("n_samples"))
    write_table(dropped, report_path or work_dir(spark, "left_out_samples"))
    # Counted by grade first, so a measurement repeated very often stays small.
    by_grade = judged.where("reason IS NULL").groupBy("measured", GRADE).agg(F.count(F.lit(1)).alias("n"), F.min("sample_id").alias("sample_id"))
    settled = by_grade.groupBy("measured").agg(
        F.min("sample_id").alias("sample_id"),
        F.max_by(F.struct(F.col(GRADE).alias("label"), "n"), F.struct("n", -F.col(GRADE))).alias("top"),
        F.sum("n").alias("n_samples"),
    )
    types = dict(current.dtypes)
    table = settled.select(
        "sample_id",
        *(F.col("measured")[name].cast(types[name]).alias(name) for name in FEATURES),
        "top.label",
        "n_samples",
        F.col("top.n").alias("n_agreeing"),
    )
    return round_trip(spark, table, out_dir or work_dir(spark, "training_table"))


# ---------------------------------------------------------------- upsert

_DELIVERY_COLUMNS = [
    "sample_id", "winery_id", "lot_code", "wine_type", *FEATURES, GRADE,
    "measured_at", "loaded_at", "source_file", "lab_note",
]


N_BUCKETS = 16


def completed_merges(spark: SparkSession, target: str) -> DataFrame | None:
    """The merges whose rows count: version, batch_id and the buckets that each wrote.

    This record is written after the rows, so those of a merge that stopped halfway are never read.
    """
    return try_read(spark, f"{target}/merges")


def current_samples(spark: SparkSession, target: str) -> DataFrame | None:
    """The current table with its ``bucket`` and ``loads``; None before the first merge."""
    merges = completed_merges(spark, target)
    if merges is None:
        return None
    newest = merges.select("version", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version"))
    wanted = F.lit(False)
    for row in newest.groupBy("version").agg(F.collect_list("bucket").alias("buckets")).collect():
        wanted |= (F.col("version") == row["version"]) & F.col("bucket").isin(row["buckets"])
    return spark.read.parquet(f"{target}/rows").where(wanted).drop("version")


def merge_deliveries(spark: SparkSession, target: str, deliveries: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge a delivery log into the current table at ``target``, keyed by sample_id.

    A delivery is known by its sample and load time.  The table keeps the load
    times of every sample with their number of copies, so late deliveries and
    deliveries that share a load time are merged whatever the order of batches.

    With a ``batch_id`` the copies in a batch add to those merged before, and a
    batch merged already changes nothing.  Without one, ``deliveries`` is taken
    as the log up to now: copies known already are not counted again.

    Samples are kept in buckets.  A merge writes new versions of the buckets it
    changes and leaves the old ones readable; it counts once its record is written.
    """
    current, merges = current_samples(spark, target), completed_merges(spark, target)
    version = 1 if merges is None else merges.agg(F.max("version")).first()[0] + 1
    if batch_id is not None and merges is not None and not merges.where(F.col("batch_id") == batch_id).isEmpty():
        return _without_bookkeeping(current)
    incoming = deliveries.select(*_DELIVERY_COLUMNS)
    bucket = F.pmod(F.xxhash64("sample_id"), F.lit(N_BUCKETS)).cast("int")
    counts = incoming.groupBy("sample_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    changed = counts
    if current is not None:
        known = current.select("sample_id", F.inline("loads"))
        if batch_id is None:
            before = known.withColumnRenamed("n", "known")
            changed = counts.join(before, ["sample_id", "loaded_at"], "left").where("known IS NULL OR known < n")
    if current is None:
        buckets = [] if incoming.isEmpty() else list(range(N_BUCKETS))
    else:
        buckets = sorted(r[0] for r in changed.select(bucket.alias("bucket")).distinct().collect())
    if current is not None and not buckets:
        return _without_bookkeeping(current)
    counts, incoming = (rows.where(bucket.isin(buckets)) for rows in (counts, incoming))
    if current is not None:
        combined = F.max("n") if batch_id is None else F.sum("n")
        counts = counts.unionByName(known.where(bucket.isin(buckets))).groupBy("sample_id", "loaded_at").agg(combined.alias("n"))
        incoming = incoming.unionByName(current.where(F.col("bucket").isin(buckets)).select(*_DELIVERY_COLUMNS))
    loads = counts.groupBy("sample_id").agg(
        F.sum("n").alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.collect_list(F.struct("loaded_at", "n")).alias("loads"),
    )
    latest = Window.partitionBy("sample_id").orderBy(F.col("loaded_at").desc())
    newest = incoming.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")
    merged = newest.join(loads, "sample_id")
    if not buckets:  # an empty log into a new table
        return merged.drop("loads")
    rows = merged.withColumn("bucket", bucket).hint("rebalance", "bucket")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/rows/version={version}")
    done = spark.createDataFrame([(batch_id, buckets)], "batch_id string, buckets array<int>")
    done.coalesce(1).write.parquet(f"{target}/merges/version={version}")
    return _without_bookkeeping(current_samples(spark, target))


def _without_bookkeeping(current: DataFrame) -> DataFrame:
    return current.drop("loads", "bucket")


def upsert_sample_corrections(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current table with one row per sample; later deliveries replace earlier ones."""
    tgt = target or work_dir(spark, "sample_corrections")
    return merge_deliveries(spark, tgt, read_table(spark, tables_dir, WINE_SAMPLES))


UPSERT_SAMPLE_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY sample_id) AS n_deliveries,
         min(loaded_at) OVER (PARTITION BY sample_id) AS first_loaded_at
  FROM wine_samples) WHERE rn = 1
"""


# ---------------------------------------------------------------- storage


def uri_io(spark: SparkSession, tables_dir: str, uri: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the delivered samples to a URI and return them read back."""
    target = uri or work_dir(spark, "uri_io")
    return round_trip(spark, read_table(spark, tables_dir, WINE_SAMPLES), target, overwrite=overwrite)


URI_IO_SQL = "SELECT * FROM wine_samples"


# ------------------------------------------------------ feature preparation


def assemble_features(spark: SparkSession, tables_dir: str, handle_invalid: str = "skip") -> DataFrame:
    """Every delivered row's 11 measurements as one ordered vector."""
    df = read_table(spark, tables_dir, WINE_SAMPLES)
    out, _ = feat.assemble(df, FEATURES, handle_invalid, keep=["sample_id", "loaded_at"])
    return out


def _complete_sql() -> str:
    return " AND ".join(
        f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
        for c in FEATURES
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, loaded_at, [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)}] AS features
FROM wine_samples WHERE {_complete_sql()}
"""


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete delivered rows divided by each feature's sample standard deviation."""
    rows = complete_features(read_table(spark, tables_dir, WINE_SAMPLES))
    model = feat.fit_scaling(rows)
    return feat.scaled_array(model, rows, ["sample_id", "loaded_at"], name="scaled")


def _scaled_sql(where_fit: str, where_apply: str, name: str) -> str:
    sds = ", ".join(f'stddev_samp(CAST("{c}" AS DOUBLE)) AS s{i}' for i, c in enumerate(FEATURES))
    vals = ", ".join(
        f'CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 0.0 ELSE CAST("{c}" AS DOUBLE) / s{i} END'
        for i, c in enumerate(FEATURES)
    )
    return f"""
WITH k AS (SELECT * FROM wine_samples WHERE {_complete_sql()}),
s AS (SELECT {sds} FROM k WHERE {where_fit})
SELECT sample_id, loaded_at, [{vals}] AS {name} FROM k, s WHERE {where_apply}
"""


SCALE_FEATURES_SQL = _scaled_sql("true", "true", "scaled")

FEATURE_CHAIN_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def feature_chain(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = FEATURE_CHAIN_CUTOFF) -> DataFrame:
    """Fit assemble-and-scale on rows measured before ``cutoff``; apply to later rows."""
    rows = complete_features(read_table(spark, tables_dir, WINE_SAMPLES))
    before = F.col("measured_at") < F.lit(cutoff)
    model = feat.fit_scaling(rows.where(before))
    return feat.scaled_array(model, rows.where(~before), ["sample_id", "loaded_at"], name="features")


FEATURE_CHAIN_SQL = _scaled_sql(
    "measured_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'", "measured_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'", "features"
)
