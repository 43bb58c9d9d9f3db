"""Small hand-made inputs for the edge cases of the building blocks."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES
from cellar.operators import models as mdl
from cellar.operators import split as sp
from cellar.operators.features import feature_pipeline
from cellar.plans.sample_profile import missing_counts


def test_missing_counts_do_not_cast_text(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (None, "b"), (float("nan"), None)], "v double, t string"
    )
    got = {r.column_name: (r.n_missing, r.n_rows) for r in missing_counts(df).collect()}
    assert got == {"v": (2, 3), "t": (1, 3)}


def test_missing_counts_of_empty_table(spark):
    df = spark.createDataFrame([], "v double, t string")
    assert {r.n_rows for r in missing_counts(df).collect()} == {0}


def _graded_rows(spark, labels):
    rng = np.random.default_rng(7)
    rows = []
    for i, y in enumerate(labels):
        x = rng.normal(size=len(FEATURES)) + y * 0.5
        rows.append((i, *[float(v) for v in x], float(y) if y is not None else None))
    schema = "sample_id long, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double"
    return spark.createDataFrame(rows, schema)


def test_logistic_probabilities_match_numpy(spark):
    df = _graded_rows(spark, [3, 4, 5, 6, 7, 8] * 30)
    model = feature_pipeline(mdl.logistic(max_iter=50)).fit(df)
    lr, scaler = model.stages[-1], model.stages[1]
    out = model.transform(df).select(*FEATURES, vector_to_array("probability").alias("p"), "prediction").collect()
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    std = scaler.std.toArray()
    assert w.shape == (9, len(FEATURES))
    for r in out[:50]:
        x = np.array([r[c] for c in FEATURES]) / std
        m = w @ x + b
        p = np.exp(m - m.max())
        p /= p.sum()
        assert np.allclose(p, r.p, atol=1e-9)
        assert abs(sum(r.p) - 1) < 1e-9 and int(r.prediction) == int(np.argmax(p))


@pytest.mark.parametrize("bad", [-1.0, 1.5, None])
def test_invalid_labels_fail(spark, bad):
    df = _graded_rows(spark, [3, 4, 5] * 10)
    df = df.withColumn("label", F.when(F.col("sample_id") == 0, F.lit(bad).cast("double")).otherwise(F.col("label")))
    with pytest.raises(Exception):
        feature_pipeline(mdl.logistic(max_iter=5)).fit(df)


def test_assembler_rejects_missing_features(spark):
    df = _graded_rows(spark, [3, 4] * 5).withColumn(
        "pH", F.when(F.col("sample_id") == 1, F.lit(None).cast("double")).otherwise(F.col("pH"))
    )
    with pytest.raises(Exception):
        feature_pipeline(mdl.logistic(max_iter=5)).fit(df)
    skipping = feature_pipeline(mdl.logistic(max_iter=5), handle_invalid="skip").fit(df)
    assert skipping.transform(df).count() == 9


def test_split_modes(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "sample_id")
    keyed = sp.with_split(df, ["sample_id"])
    a = {r.sample_id for r in keyed.where("is_train").collect()}
    b = {r.sample_id for r in sp.with_split(df.repartition(5), ["sample_id"]).where("is_train").collect()}
    assert a == b and abs(len(a) / 5000 - 0.7) < 3 * math.sqrt(0.21 / 5000)
    train, test = sp.random_split(df)
    assert train.count() + test.count() == 5000
    assert train.join(test, "sample_id").count() == 0
    folds = sp.with_folds(df, ["sample_id"], 10).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == list(range(10))
    small = {r.sample_id for r in df.where(sp.nested_subset(["sample_id"], 0.1)).collect()}
    large = {r.sample_id for r in df.where(sp.nested_subset(["sample_id"], 0.5)).collect()}
    assert small <= large


def test_fit_parallelism_setting(spark):
    from cellar.operators import tuning

    df = spark.range(3)
    assert tuning.fit_parallelism(df) == tuning.DEFAULT_FIT_PARALLELISM
    spark.conf.set(tuning.FIT_PARALLELISM_CONF, "2")
    try:
        assert tuning.fit_parallelism(df) == 2
    finally:
        spark.conf.unset(tuning.FIT_PARALLELISM_CONF)
