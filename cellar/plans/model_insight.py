"""Why a stored model chose a grade, and what it would say of incomplete samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import scoring as sc
from cellar.functions import tree_shares
from cellar.functions.samples import latest_per_sample, missing, present
from cellar.sources.tables import HOLDOUT_SAMPLES, WINE_SAMPLES, read_table

DEFAULT_MODEL = 9002
DEFAULT_FOREST = 9004


def score_incomplete_samples(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Grades of current samples with missing measurements, each gap filled with the measurement's mean.

    Fails when a measurement is missing everywhere, because it has no mean.
    """
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    names = params.feature_names
    current = latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES).select("sample_id", "loaded_at", *names))
    figures = current.agg(F.count(F.lit(1)).alias("n_rows"), *(F.avg(F.when(present(current, f), F.col(f))).alias(f) for f in names)).first()
    unknown = [f for f in names if figures[f] is None]
    if figures["n_rows"] and unknown:
        raise ValueError(f"no current sample has a value of {unknown}")
    gaps = F.filter(F.array(*(F.when(missing(current, f), F.lit(f)) for f in names)), lambda name: name.isNotNull())
    filled = current.select(
        "sample_id",
        gaps.alias("filled_features"),
        *(F.when(missing(current, f), F.lit(figures[f])).otherwise(F.col(f).cast("double")).alias(f) for f in names),
    ).where(F.size("filled_features") > 0)
    return sc.score_logistic(filled, params, ["sample_id", "filled_features"])


def explain_predictions(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """How far each measurement speaks for the chosen grade against the next likeliest one.

    A contribution is the measurement's part of the difference of the two
    margins, relative to the mean validation wine.
    """
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    scaled = F.array(*(sc.scaled_feature(params, j) for j in range(len(params.feature_names))))
    rows = read_table(spark, tables_dir, HOLDOUT_SAMPLES).select(
        "holdout_id", scaled.alias("x"), sc.logistic_margins(params).alias("margins")
    )
    means = rows.agg(*(F.avg(F.col("x")[j]) for j in range(len(params.feature_names)))).first()
    order = F.sort_array(F.transform("margins", lambda m, k: F.struct((-m).alias("m"), k.alias("k"))))
    ranked = rows.select("holdout_id", "x", order[0]["k"].alias("p"), order[1]["k"].alias("r"))
    weights, mean = F.lit(params.coefficients), F.lit([0.0 if m is None else float(m) for m in means])
    contributions = F.transform("x", lambda x, j: (weights[F.col("p")][j] - weights[F.col("r")][j]) * (x - mean[j]))
    top = F.array_position("contributions", F.array_max("contributions")).cast("int")
    return ranked.select("holdout_id", "p", "r", contributions.alias("contributions")).select(
        "holdout_id",
        F.col("p").cast("double").alias("prediction"),
        F.col("r").cast("double").alias("runner_up"),
        "contributions",
        F.try_element_at(F.lit(params.feature_names), top).alias("top_feature"),
    )


def explain_tree_predictions(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_FOREST) -> DataFrame:
    """How much each measurement raised or lowered the probability of the grade a stored forest or tree predicts.

    The contributions are Shapley values; with ``base_value``, the probability
    when no measurement is known, they sum to the predicted probability.
    """
    params = sc.tree_params(spark, tables_dir, model_id)
    names = params.feature_names
    scaled = F.array(*(sc.scaled_feature(params, j) for j in range(len(names))))
    holdout = read_table(spark, tables_dir, HOLDOUT_SAMPLES).withColumn("scaled", scaled)

    def explain(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in filter(len, parts):
            base, found = tree_shares.explain(params, np.stack(part["scaled"]), part["prediction"].to_numpy().astype(int))
            top = [names[j] for j in found.argmax(axis=1)]
            yield pd.DataFrame(
                {"holdout_id": part["holdout_id"], "prediction": part["prediction"], "base_value": base, "contributions": list(found), "top_feature": top}
            )

    return sc.score_forest(holdout, params, ["holdout_id", "scaled"]).select("holdout_id", "scaled", "prediction").mapInPandas(
        explain, "holdout_id bigint, prediction double, base_value double, contributions array<double>, top_feature string"
    )
