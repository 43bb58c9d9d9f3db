"""Profiles of any date range from small summaries kept per load day.

A summary holds, for one measurement on one load day, exact counts and limits,
a sketch of its quantiles and one of its distinct values.  Summaries merge, so a
quarter or any other range is answered without reading the samples again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES, utc_date
from cellar.session import work_dir
from cellar.sources.tables import WINE_SAMPLES, read_table

# Sizes of the sketches: ranks are off by about 0.4 % and distinct counts by about 1.6 % (one standard error).
QUANTILE_SKETCH = 800
DISTINCT_SKETCH = 12

SUMMARY = (
    "feature string, n_deliveries bigint, n_missing bigint, min_value double, max_value double,"
    " quantiles binary, distinct_values binary, load_day date"
)


def summarise(deliveries: DataFrame) -> DataFrame:
    """One summary per load day and measurement over the distinct deliveries (sample_id, loaded_at)."""
    day = utc_date("loaded_at").alias("load_day")
    # Adding 0.0 makes a negative zero equal to a positive one.
    values = [F.nanvl(F.col(name).cast("double"), F.lit(None)) + F.lit(0.0) for name in FEATURES]
    distinct = deliveries.select("sample_id", "loaded_at", *FEATURES).dropDuplicates(["sample_id", "loaded_at"])
    wide = distinct.select(day, *(value.alias(name) for value, name in zip(values, FEATURES, strict=True)))
    return wide.unpivot(["load_day"], FEATURES, "feature", "value").groupBy("load_day", "feature").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", QUANTILE_SKETCH).alias("quantiles"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64("value")), DISTINCT_SKETCH).alias("distinct_values"),
    )


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def store_summaries(deliveries: DataFrame, target: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> None:
    """Summarise the deliveries loaded from ``first_day`` to ``last_day`` (all by default) and keep them below ``target``.

    Only the folders of days with deliveries are written; those of other days
    stay as they are.  Loading a day again replaces its summaries.
    """
    if first_day is not None:
        deliveries = deliveries.where(F.col("loaded_at") >= F.lit(_midnight(first_day)))
    if last_day is not None:
        deliveries = deliveries.where(F.col("loaded_at") < F.lit(_midnight(last_day + dt.timedelta(days=1))))
    summaries = summarise(deliveries).select(*(field.split()[0] for field in SUMMARY.split(", "))).repartition("load_day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(target)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(target)


def profile(summaries: DataFrame, period: Column) -> DataFrame:
    """Figures per measurement and ``period``, from summaries alone.

    Counts, minimum and maximum are exact.  A period without values has 0
    distinct ones and NULL limits and quantiles.
    """
    merged = summaries.groupBy("feature", period).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_missing").alias("n_missing"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("approx_distinct"),
    )
    has_values = F.col("n_missing") < F.col("n_deliveries")
    quantiles = F.when(has_values, F.col("quantiles"))
    return merged.withColumns(
        {
            "median": F.kll_sketch_get_quantile_double(quantiles, F.lit(0.5)),
            "p95": F.kll_sketch_get_quantile_double(quantiles, F.lit(0.95)),
        }
    ).drop("quantiles")


def merged_feature_profile(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Profile of every measurement per quarter of loading, answered from stored day summaries."""
    target = target or work_dir(spark, "day_summaries")
    store_summaries(read_table(spark, tables_dir, WINE_SAMPLES), target)
    quarter = F.trunc("load_day", "quarter").alias("quarter")
    return profile(read_summaries(spark, target), quarter).select(
        "feature", "quarter", "n_deliveries", "n_missing", "min_value", "max_value", "median", "p95", "approx_distinct"
    )
