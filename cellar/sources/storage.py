"""Writing and reading tables by URI.

Any scheme the deployment's Hadoop configuration supports works (``s3a://``,
``abfss://``, ``gs://``, ``hdfs://``, ``file://``); credentials and endpoints
belong to the cluster configuration, never to job code.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def by_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of a folder brought together, so that it gets few files.

    Spark divides the rows of large folders among several tasks again.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_table(df: DataFrame, uri: str, overwrite: bool = False, partition_by: list[str] | None = None) -> None:
    """Write Parquet at ``uri``; an existing location fails unless ``overwrite``."""
    if partition_by:
        df = by_folder(df, partition_by)
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def read_table_uri(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(uri)


def try_read(spark: SparkSession, uri: str) -> DataFrame | None:
    """The Parquet table at ``uri``, or None when nothing is there yet."""
    try:
        return spark.read.parquet(uri)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def round_trip(spark: SparkSession, df: DataFrame, uri: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` to ``uri`` and return the table read back from it."""
    write_table(df, uri, overwrite=overwrite)
    return read_table_uri(spark, uri)


def qualified(spark: SparkSession, uri: str) -> str:
    """``uri`` with its scheme, as Spark reports the paths of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
