"""Saving and loading fitted models with Spark ML persistence.

A fitted pipeline keeps its scaler, so a loaded model scores new rows exactly
like the one that was saved.  Saving to an existing location fails unless
``overwrite`` is asked for.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession

from cellar.sources.storage import exists


def require_free(spark: SparkSession, path: str) -> None:
    """Fail before any training when a model could not be saved at ``path`` afterwards."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists; ask for overwriting to replace it")


def save_model(model, path: str, overwrite: bool = False) -> str:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_cross_validated(path: str) -> CrossValidatorModel:
    return CrossValidatorModel.load(path)
