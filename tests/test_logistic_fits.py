"""Logistic models of many folds or periods, fitted in common passes."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES
from cellar.functions.scoring import fitted_logistic
from cellar.operators import logistic_fits
from cellar.operators import models as mdl
from cellar.operators.features import feature_pipeline
from cellar.operators.logistic_fits import Penalty, fit_logistic_models
from cellar.plans import sample_versions, training


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up samples of three overlapping grades, measured and loaded over two years."""
    draw = np.random.default_rng(7)
    x = draw.normal(size=(1500, len(FEATURES)))
    grade = 5 + np.digitize(x[:, 0] - x[:, 1] + draw.normal(size=len(x)), [-1, 1])
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=11 * k) for k in range(len(x))]
    rows = [(k, t, t, int(g), *map(float, v + 10)) for k, (t, g, v) in enumerate(zip(times, grade, x, strict=True))]
    names = ", ".join(f"{name} double" for name in FEATURES)
    root = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(rows, f"sample_id long, measured_at timestamp, loaded_at timestamp, quality int, {names}")
    table.write.parquet(f"{root}/wine_samples.parquet")
    table.select(F.col("sample_id").alias("holdout_id"), "quality", *FEATURES).limit(200).write.parquet(f"{root}/holdout_samples.parquet")
    return root


@pytest.fixture()
def single_fits(monkeypatch) -> list:
    """Filled with one entry for every chain that is fitted on its own."""
    calls, fit = [], Pipeline.fit

    def counted(self, *args):
        calls.append(self)
        return fit(self, *args)

    monkeypatch.setattr(Pipeline, "fit", counted)
    return calls


@pytest.mark.parametrize("penalty", [Penalty(), Penalty(0.05, 0.0), Penalty(0.05, 1.0)])
def test_models_equal_those_fitted_one_by_one(spark, tables, penalty):
    rows = training.graded_samples(spark, tables).cache()
    parts = [F.col("sample_id") % 3 != k for k in range(2)]
    for part, (found,) in zip(parts, fit_logistic_models(rows, list(FEATURES), "label", parts, [penalty]), strict=True):
        classifier = mdl.logistic(reg_param=penalty.reg_param, elastic_net=penalty.elastic_net, tol=1e-12, max_iter=500)
        expected = fitted_logistic(feature_pipeline(classifier).fit(rows.where(part)))
        assert found.feature_std == pytest.approx(expected.feature_std)
        # Grades 0 to 4 do not occur; a shift common to all classes changes no prediction.
        a, b = (np.array(p.coefficients)[5:] for p in (found, expected))
        assert a - a.mean(axis=0) == pytest.approx(b - b.mean(axis=0), abs=1e-3)


def test_a_grade_missing_from_a_part_is_never_predicted(spark, tables):
    rows = training.graded_samples(spark, tables).cache()
    ((model,),) = fit_logistic_models(rows, list(FEATURES), "label", [F.col("label") != 7])
    assert model.intercepts[7] < -1e8 < model.intercepts[6]
    with pytest.raises(ValueError, match="no rows"):
        fit_logistic_models(rows, list(FEATURES), "label", [F.col("label") > 7])


def test_passes_read_few_cached_blocks(spark, tables, monkeypatch):
    read, sums = [], logistic_fits._sums

    def watched(blocks, *args):
        read.append((blocks.storageLevel.useMemory, blocks.agg(F.count("*"), F.sum("n_rows")).first()))
        return sums(blocks, *args)

    monkeypatch.setattr(logistic_fits, "_sums", watched)
    rows = training.graded_samples(spark, tables).coalesce(1).cache()
    fit_logistic_models(rows, list(FEATURES), "label", [F.col("sample_id") % 2 == 0])
    assert len(read) > 2 and set(read) == {(True, (2, 1500))}


def test_param_grid_fits_only_the_best_candidate_on_its_own(spark, tables, single_fits):
    found = training.param_grid(spark, tables).collect()
    assert len(found) == 6 and sum(r["is_best"] for r in found) == 1
    assert found[0]["avg_f1"] == found[1]["avg_f1"] and not found[1]["is_best"]
    assert len(single_fits) == 1


def test_fold_recall_fits_no_fold_on_its_own(spark, tables, single_fits):
    found = training.fold_recall_by_grade(spark, tables).collect()
    assert sum(r["support"] for r in found) == 1500 and {r["fold"] for r in found} == set(range(10))
    assert not single_fits


def test_cross_validate_fits_no_fold_on_its_own(spark, tables, single_fits):
    found = training.cross_validate(spark, tables).collect()
    assert sum(r["n_eval"] for r in found) == 1500 and all(0.5 < r["f1"] < 1 for r in found)
    assert not single_fits


def test_backtest_fits_no_quarter_on_its_own(spark, tables, single_fits):
    found = sample_versions.backtest_by_quarter(spark, tables).collect()
    assert len(found) == 7 and found[0]["n_train"] + sum(r["n_test"] for r in found) == 1500
    assert all(r["test_f1"] > r["majority_f1"] for r in found)
    assert not single_fits


def test_train_and_evaluate_fits_only_the_final_model_on_its_own(spark, tables, single_fits):
    (found,) = training.train_and_evaluate(spark, tables).collect()
    assert found["n_train"] + found["n_test"] == 1500 and abs(found["cv_f1"] - found["test_f1"]) < 0.1
    assert len(single_fits) == 1


def test_train_and_evaluate_reads_its_samples_once(spark, tables, monkeypatch):
    seen, graded = spark.sparkContext.accumulator(0), training.graded_samples

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counted(*args):
        rows = graded(*args)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(training, "graded_samples", counted)
    training.train_and_evaluate(spark, tables).collect()
    assert seen.value == 1500
