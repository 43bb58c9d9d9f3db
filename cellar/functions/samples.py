"""Column expressions over lab sample tables.

The measurement vector has a fixed order everywhere (training, scoring and
stored models), so it is defined once here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 11 lab measurements, in the order they form a feature vector.
FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

GRADE = "quality"

MICROS_PER_DAY = 86_400_000_000


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns; text and timestamps are never cast."""
    c = F.col(name)
    if is_fractional(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def all_present(df: DataFrame, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [present(df, n) for n in names])


def complete_features(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rows whose measurements are all present and not NaN."""
    return df.where(all_present(df, names or FEATURES))


def latest_per_sample(df: DataFrame, key: str = "sample_id", order: str = "loaded_at") -> DataFrame:
    """Per sample, the delivery with the greatest load time.

    Rows equal in (key, order) are identical copies, so any of them will do.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so only one row per sample and map task crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def clean_wine_type(c: Column | str) -> Column:
    """Outer white space removed and lower-cased; empty text becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(t == "", F.lit(None)).otherwise(t)


def feature_array(names: list[str] | None = None) -> Column:
    """The measurements as one ordered ``array<double>``."""
    return F.array(*[F.col(n).cast("double") for n in (names or FEATURES)])


def unpivot_columns(df: DataFrame, ids: list[str], names: list[str], var: str, value: str) -> DataFrame:
    """Wide to long over ``names`` (all cast to double)."""
    casted = df.select(*ids, *[F.col(n).cast("double").alias(n) for n in names])
    return casted.unpivot(ids, names, var, value)
