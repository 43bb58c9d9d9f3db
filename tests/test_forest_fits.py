"""Forests of several settings, grown in common passes."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from cellar.functions.metrics import weighted_f1_value, weighted_summary
from cellar.operators import models as mdl
from cellar.operators.features import feature_pipeline
from cellar.operators.forest_fits import confusion_by_forest, grow_forests
from cellar.plans import model_selection as ms

NAMES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of three classes; one feature is constant and one has a rare value that settles the class."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(6000, 5)) * [1, 10, 0.1, 0, 1]
    x[:, 4] = draw.random(len(x)) < 0.02
    label = np.where(x[:, 4] > 0, 4, 2 + (x[:, 0] + x[:, 1] / 10 + draw.normal(size=len(x)) / 2 > 0))
    table = [(k, float(c), *map(float, v)) for k, (c, v) in enumerate(zip(label, x, strict=True))]
    return spark.createDataFrame(table, "id long, label double, " + ", ".join(f"{n} double" for n in NAMES)).cache()


def confusion(rows, settings) -> dict:
    """Counts by (label, prediction) on a third of the rows, for each setting fitted on the others."""
    classifiers = [mdl.random_forest(num_trees=trees, max_depth=depth) for depth, trees in settings]
    forests = grow_forests(rows.where("id % 3 > 0"), NAMES, "id", classifiers)
    found = {setting: {} for setting in settings}
    for r in confusion_by_forest(rows.where("id % 3 = 0"), "label", forests).collect():
        found[settings[r.candidate]][r.label, r.prediction] = r.n_rows
    return found


def test_forests_equal_those_grown_alone_and_in_other_partitions(rows):
    settings = [(2, 7), (4, 3), (4, 9)]
    together = confusion(rows, settings)
    assert all(sum(cells.values()) == 2000 for cells in together.values())
    assert together == {s: confusion(rows.repartition(3), [s])[s] for s in settings}


def test_forests_are_as_good_as_those_of_spark(rows):
    classifier = mdl.random_forest(num_trees=20, max_depth=6)
    fit, test = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    expected = weighted_f1_value(feature_pipeline(classifier, NAMES).fit(fit).transform(test))
    found = weighted_summary(confusion_by_forest(test, "label", grow_forests(fit, NAMES, "id", [classifier])), ["candidate"]).first()
    assert found.n_rows == 2000 and found.weighted_f1 == pytest.approx(expected, abs=0.02)


def test_one_tree_of_one_level_splits_where_classes_part(rows):
    split = rows.select("id", *NAMES[:1], (F.col("a") > 0.5).cast("double").alias("label"))
    forests = grow_forests(split, ["a"], "id", [mdl.random_forest(num_trees=1, max_depth=1)])
    cells = {(r.label, r.prediction): r.n_rows for r in confusion_by_forest(split, "label", forests).collect()}
    # The split is at one of 31 quantiles, so it misses by less than one bin.
    assert cells.get((0, 1), 0) + cells.get((1, 0), 0) < 6000 / 32


def test_different_kinds_of_forests_are_refused(rows):
    with pytest.raises(ValueError, match="same label"):
        grow_forests(rows, NAMES, "id", [mdl.random_forest(), mdl.random_forest(seed=1)])
    with pytest.raises(ValueError, match="no rows"):
        grow_forests(rows.where("id < 0"), NAMES, "id", [mdl.random_forest()])


def test_search_does_not_fit_forests_one_by_one(spark, sf0001, monkeypatch):
    fits = []
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, _: fits.append(self))
    assert ms.halving_search(spark, sf0001).count() == 13 and not fits
