"""Label errors, calibration, grade sets and explanations of tree predictions."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import factorial, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES
from cellar.plans import confidence as cf
from cellar.plans import model_insight, stored_models
from cellar.plans.training import graded_samples


def test_moved_grades_are_suspect(spark, sf001, scratch):
    # Every fiftieth sample gets a made-up grade two or more away from its own.
    samples = spark.read.parquet(f"{sf001}/wine_samples.parquet")
    moved = F.pmod(F.xxhash64("sample_id"), F.lit(50)) == 0
    wrong = F.when(F.col("quality") <= 5, F.col("quality") + 2).otherwise(F.col("quality") - 2 - F.col("sample_id") % 2)
    samples.withColumn("quality", F.when(moved, wrong).otherwise(F.col("quality")).cast("int")).write.parquet(f"{scratch}/wine_samples.parquet")
    found = cf.find_label_errors(spark, scratch, review_path=f"{scratch}/review").withColumn("moved", moved)
    rows = found.collect()
    assert len(rows) == graded_samples(spark, scratch).count()
    for r in rows[:500]:
        assert len(r.probability) == 9 and sum(r.probability) == pytest.approx(1)
        assert r.suggested == int(np.argmax(r.probability)) and r.is_suspect == (r.probability[r.quality] < 0.05)
    share = {m: np.mean([r.is_suspect for r in rows if r.moved == m]) for m in (True, False)}
    assert share[True] >= 10 * share[False]
    assert spark.read.parquet(f"{scratch}/review").count() == sum(r.is_suspect for r in rows)


def test_own_grade_has_no_influence(spark, sf0001):
    rows = graded_samples(spark, sf0001)
    one = rows.orderBy("sample_id").first()
    same = F.lit(True)
    for name in FEATURES:
        same &= F.col(name) == one[name]
    changed = rows.withColumn("label", F.when(same, 9.0 - F.col("label")).otherwise(F.col("label")))
    before, after = (
        cf.held_out_probabilities(table, ["sample_id"]).where(F.col("sample_id") == one.sample_id).first().probability
        for table in (rows, changed)
    )
    assert before == pytest.approx(after, abs=1e-9)


def nearest_rising(points):
    """Least squares among non-decreasing functions, by the largest of the smallest means around each point."""
    values, weights = np.array([v for _, v, _ in points]), np.array([w for _, _, w in points])
    total, weight = np.append(0, np.cumsum(values * weights)), np.append(0, np.cumsum(weights))
    n = len(points)
    return [
        max(min((total[b + 1] - total[a]) / (weight[b + 1] - weight[a]) for b in range(k, n)) for a in range(k + 1)) for k in range(n)
    ]


def test_calibration_matches_least_squares(spark, scratch, sf0001):
    random = np.random.default_rng(5)
    start = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(900):
        top = round(float(random.uniform(0.4, 1)), 2)
        model = 1 + i % 3
        label = None if i % 11 == 0 else (5 if random.uniform() < top**2 else 6)
        when = start + dt.timedelta(days=40 if model == 3 else i % 60)
        rows.append((i, model, label, 5.0, [1 - top, top], when))
    schema = "score_id long, model_id long, label int, prediction double, probability array<double>, scored_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/scored_samples.parquet")
    curves = {}
    for model in (1, 2):
        hits = defaultdict(list)
        for _, m, label, _, p, when in rows:
            if m == model and label is not None and when < cf.CALIBRATION_CUTOFF:
                hits[max(p)].append(label == 5)
        points = [(c, np.mean(h), len(h)) for c, h in sorted(hits.items())]
        curves[model] = [c for c, *_ in points], nearest_rising(points)
    found = cf.calibrate_probabilities(spark, scratch, report_path=f"{scratch}/report").collect()
    assert len(found) == sum(row[-1] >= cf.CALIBRATION_CUTOFF for row in rows)
    for r in found:
        assert r.calibrated is None if r.model_id == 3 else r.calibrated == pytest.approx(np.interp(r.confidence, *curves[r.model_id]), abs=1e-9)


def test_calibration_narrows_the_gap(spark, sf001, scratch):
    cf.calibrate_probabilities(spark, sf001, report_path=f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report").collect()
    gaps = [(abs(r.mean_confidence - r.mean_hit), abs(r.mean_calibrated - r.mean_hit)) for r in report if r.mean_calibrated is not None]
    assert gaps and sum(after for _, after in gaps) < sum(before for before, _ in gaps)


@pytest.mark.parametrize("rate", [Fraction(1, 10), 0.29, 0.001])
def test_grade_sets_match_sorted_lists(spark, sf001, rate):
    own = defaultdict(list)
    for r in stored_models.batch_score(spark, sf001, 9002).collect():
        own[r.quality].append(r.probability[r.quality])
    limits = {}
    for grade, values in own.items():
        k = floor(Fraction(str(rate)) * (len(values) + 1))
        limits[grade] = sorted(values)[k - 1] if k else 0
        # The promise, over the wines that set the limits.
        assert np.mean([v >= limits[grade] for v in values]) >= 1 - rate
    (params,) = sc.logistic_params(spark, sf001, [9002])
    current = cf.complete_features(cf.latest_per_sample(spark.read.parquet(f"{sf001}/wine_samples.parquet")).where("quality IS NULL"))
    scored = {r.sample_id: r.probability for r in sc.score_logistic(current, params, ["sample_id"]).collect()}
    found = {r.sample_id: r.grades for r in cf.grade_sets(spark, sf001, error_rate=rate).collect()}
    assert found and found == {i: [c for c in sorted(limits) if p[c] >= limits[c]] for i, p in scored.items()}


def test_smallest_values_keep_missing_ones_first(spark):
    rows = [(1, v) for v in (None, None, 0.5, 0.25, 1.0, 0.25)] + [(2, 0.75), (2, 0.5), (None, 0.5)]
    df = spark.createDataFrame(rows, "kind int, v double")
    for place, limits in ((0, (None, None)), (1, (None, 0.5)), (2, (None, 0.75)), (3, (0.25, None)), (5, (0.5, None)), (6, (1.0, None))):
        found = {r.kind: (r.n, r.limit) for r in cf.smallest_values(df, "kind", "v", F.lit(place)).collect()}
        assert found == {1: (6, limits[0]), 2: (2, limits[1]), None: (1, None)}


def test_grade_limits_score_each_reading_once(spark, sf001):
    (params,) = sc.logistic_params(spark, sf001, [9002])
    holdout = spark.read.parquet(f"{sf001}/holdout_samples.parquet")
    own = sc.score_logistic(holdout, params, ["quality"]).select("quality", F.coalesce(F.get("probability", "quality"), F.lit(0.0)).alias("own"))
    plan = cf.smallest_values(own, "quality", "own", F.lit(1))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("EXP" in line for line in filters)


def known_probability(nodes, x, known, node_id=0):
    """Class probabilities when only the features of ``known`` are known, and the weight below the node."""
    node = nodes[node_id]
    if node.feature_index is None:
        return np.array(node.class_weights) / sum(node.class_weights), sum(node.class_weights)
    (left, a), (right, b) = (known_probability(nodes, x, known, child) for child in (node.left, node.right))
    if node.feature_index in known:
        return (left if x[node.feature_index] <= node.threshold else right), a + b
    return (a * left + b * right) / (a + b), a + b


@pytest.mark.parametrize("model_id", [9003, 9004])
def test_tree_explanations_match_all_subsets(spark, sf0001, model_id):
    params = sc.tree_params(spark, sf0001, model_id)
    params.trees = dict(list(params.trees.items())[:3])
    holdout = {r.holdout_id: r for r in spark.read.parquet(f"{sf0001}/holdout_samples.parquet").limit(2).collect()}
    for row in holdout.values():
        x = [row[f] / s for f, s in zip(params.feature_names, params.feature_std, strict=True)]
        value = {}
        for size in range(12):
            for known in combinations(range(11), size):
                value[known] = np.mean([known_probability(nodes, x, known)[0] for nodes in params.trees.values()], axis=0)
        grade = int(np.argmax(value[tuple(range(11))]))
        expected = np.zeros(11)
        for known, v in value.items():
            for j in set(range(11)) - set(known):
                joined = value[tuple(sorted((*known, j)))]
                expected[j] += factorial(len(known)) * factorial(10 - len(known)) / factorial(11) * (joined - v)[grade]
        base, found = model_insight.tree_shares.explain(params, np.array([x]), np.array([grade]))
        assert base[0] == pytest.approx(value[()][grade]) and found[0] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("model_id", [9003, 9004])
def test_tree_explanations_sum_to_the_prediction(spark, sf001, model_id):
    params = sc.tree_params(spark, sf001, model_id)
    holdout = spark.read.parquet(f"{sf001}/holdout_samples.parquet")
    scored = {r.holdout_id: r for r in sc.score_forest(holdout, params, ["holdout_id"]).collect()}
    rows = model_insight.explain_tree_predictions(spark, sf001, model_id).collect()
    used = {n.feature_index for nodes in params.trees.values() for n in nodes.values()}
    assert len(rows) == len(scored)
    for r in rows:
        assert r.prediction == scored[r.holdout_id].prediction
        assert r.base_value + sum(r.contributions) == pytest.approx(scored[r.holdout_id].probability[int(r.prediction)])
        assert all(r.contributions[j] == 0 for j in set(range(11)) - used)
        assert r.top_feature == FEATURES[int(np.argmax(r.contributions))]
