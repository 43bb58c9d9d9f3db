"""Feature preparation: assemble measurements into a vector and scale it.

The scaler divides each feature by its sample standard deviation (divisor
n - 1) without centring, and maps a constant feature to 0.0.  Both stages are
stock ``pyspark.ml`` transformers, so a fitted chain is an ordinary
``PipelineModel`` that can be saved, loaded and applied to new rows.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES, all_present

log = logging.getLogger(__name__)

RAW_VECTOR = "raw_features"
SCALED_VECTOR = "features"

HANDLE_INVALID = ("error", "skip", "keep")


def assembler(features: list[str] | None = None, handle_invalid: str = "error", output: str = RAW_VECTOR) -> VectorAssembler:
    if handle_invalid not in HANDLE_INVALID:
        raise ValueError(f"handle_invalid must be one of {HANDLE_INVALID}")
    return VectorAssembler(inputCols=list(features or FEATURES), outputCol=output, handleInvalid=handle_invalid)


def scaler(input_col: str = RAW_VECTOR, output: str = SCALED_VECTOR) -> StandardScaler:
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def feature_pipeline(
    classifier=None, features: list[str] | None = None, handle_invalid: str = "error"
) -> Pipeline:
    """Assembler, scaler and (optionally) a classifier as one estimator.

    The scaler is a pipeline stage, so under cross-validation it is refitted
    on each fold's training rows and never sees the held-out rows.
    """
    stages = [assembler(features, handle_invalid), scaler()]
    if classifier is not None:
        stages.append(classifier)
    return Pipeline(stages=stages)


def count_invalid(df: DataFrame, features: list[str] | None = None) -> int:
    """Rows with a NULL or NaN measurement (one aggregation)."""
    return df.agg(F.count_if(~all_present(df, list(features or FEATURES)))).first()[0]


def assemble(
    df: DataFrame, features: list[str] | None = None, handle_invalid: str = "error", keep: list[str] | None = None
) -> tuple[DataFrame, int]:
    """Measurements as an ordered ``array<double>`` plus the invalid-row count.

    ``error`` fails before any output when a row is invalid, ``skip`` leaves
    invalid rows out; the count is reported either way.
    """
    feats = list(features or FEATURES)
    n_invalid = count_invalid(df, feats)
    log.info("assemble: %d invalid rows (handle_invalid=%s)", n_invalid, handle_invalid)
    if handle_invalid == "error" and n_invalid:
        raise ValueError(f"{n_invalid} rows have a NULL or NaN feature")
    out = assembler(feats, handle_invalid).transform(df)
    cols = list(keep or [])
    return out.select(*cols, vector_to_array(RAW_VECTOR).alias("features")), n_invalid


def fit_scaling(df: DataFrame, features: list[str] | None = None):
    """Fit assembler + scaler on complete rows; returns the fitted PipelineModel."""
    return feature_pipeline(None, features, handle_invalid="error").fit(df)


def scaled_array(model, df: DataFrame, keep: list[str], name: str = "features") -> DataFrame:
    """Apply a fitted assembler + scaler and return the scaled vector as an array."""
    return model.transform(df).select(*keep, vector_to_array(SCALED_VECTOR).alias(name))
