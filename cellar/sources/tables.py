"""Readers for the project's Parquet tables.

Tables live in one folder as ``<name>.parquet``.  Readers return lazy
DataFrames so that Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
WINE_SAMPLES = "wine_samples"
HOLDOUT_SAMPLES = "holdout_samples"
CSV_LINES = "csv_lines"
SCORED_SAMPLES = "scored_samples"
MODEL_REGISTRY = "model_registry"
LOGIT_COEFFICIENTS = "logit_coefficients"
TREE_NODES = "tree_nodes"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
