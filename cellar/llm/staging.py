"""Intermediate tables in the shared folder.

A job that needs the same derived rows more than once writes them here and
reads them back: the plan behind them is cut, a lost executor does not force
a recomputation, and Spark knows their size when it plans a join.
"""

from __future__ import annotations

import atexit

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cellar.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    The folder lives until the Python process that made it ends, because the
    returned rows are read lazily.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made with ``work_dir``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _remove(spark: SparkSession, path: str) -> None:
    try:
        discard(spark, path)
    except (Py4JError, OSError, AttributeError):
        pass  # the session has already ended; the shared folder's own clean-up takes over
