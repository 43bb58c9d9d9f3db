import math
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES, complete_features
from cellar.plans import stored_models as sm
from oracle import assert_matches

CASES = [
    (sm.batch_score, sm.BATCH_SCORE_SQL),
    (sm.score_holdout_with_stored_model, sm.SCORE_HOLDOUT_WITH_STORED_MODEL_SQL),
    (sm.holdout_f1_by_set, sm.HOLDOUT_F1_BY_SET_SQL),
    (sm.grade_agreement_by_lab, sm.GRADE_AGREEMENT_BY_LAB_SQL),
    (sm.score_with_decision_tree, sm.SCORE_WITH_DECISION_TREE_SQL),
    (sm.score_with_random_forest, sm.SCORE_WITH_RANDOM_FOREST_SQL),
    (sm.model_save, sm.MODEL_SAVE_SQL),
    (sm.scaler_drift, sm.SCALER_DRIFT_SQL),
    (sm.score_and_write_monthly, sm.SCORE_AND_WRITE_MONTHLY_SQL),
    (sm.score_new_exports, sm.SCORE_NEW_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql, tol=1e-7)
    if job in (sm.score_with_decision_tree, sm.score_with_random_forest):
        # The odd tables hold broken tree nodes: scoring must refuse them.
        with pytest.raises(ValueError):
            job(spark, odd)
    else:
        assert_matches(job(spark, odd), odd, sql, tol=1e-7)


def test_model_load_refuses_broken_trees(spark, odd):
    with pytest.raises(ValueError):
        sm.model_load(spark, odd)


def test_probabilities_and_prediction_laws(spark, sf001):
    for job in (sm.batch_score, sm.score_with_decision_tree, sm.score_with_random_forest):
        for r in job(spark, sf001).collect():
            assert abs(sum(r.probability) - 1) < 1e-9
            assert r.probability[int(r.prediction)] == max(r.probability)


def test_tree_leaf_rules(spark, sf001):
    rows = sm.tree_leaf_rules(spark, sf001).collect()
    from cellar.sources.tables import read_table

    nodes = read_table(spark, sf001, "tree_nodes")
    assert len(rows) == nodes.where("feature_index IS NULL").count()
    for r in rows:
        assert r.depth == len(r.conditions)
        assert all((" <= " in c) or (" > " in c) for c in r.conditions)


def test_model_load(spark, sf001):
    rows = {r.model_id: r for r in sm.model_load(spark, sf001).collect()}
    assert rows[9001].n_coefficient_rows == 9 and rows[9001].max_depth is None
    assert rows[9004].n_trees == 20 and rows[9004].max_depth <= 5


def test_model_save_refuses_existing(spark, sf0001, scratch):
    base = f"{scratch}/models"
    sm.save_stored_models(spark, sf0001, base)
    with pytest.raises(FileExistsError):
        sm.save_stored_models(spark, sf0001, base)
    locs = sm.save_stored_models(spark, sf0001, base, overwrite=True)
    assert sm.read_saved_logistic(spark, locs).count() == 18


def test_monthly_rerun_replaces_only_its_months(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    out = f"{scratch}/monthly"
    first = sm.score_and_write_monthly(spark, sf0001, out_dir=out).count()
    assert sm.score_and_write_monthly(spark, sf0001, out_dir=out).count() == first
    months = spark.read.parquet(out).select("measured_month").distinct().count()
    assert months > 1
    assert spark.read.parquet(out).where(F.col("prediction").isNull()).count() == 0


def test_score_validation_exports(spark, sf001):
    import os

    # The small tables hold only a header-only validation export: empty result.
    assert sm.score_validation_exports(spark, sf001).count() == 0
    big = os.path.join(os.path.dirname(sf001), "sf0.1")
    assert assert_matches(sm.score_validation_exports(spark, big), big, sm.SCORE_VALIDATION_EXPORTS_SQL, tol=1e-7) == 2


def test_correction_impact_matches_brute_force(spark, sf001):
    import math

    import numpy as np

    from cellar.functions.samples import FEATURES, complete_features
    from cellar.sources.tables import read_table

    per = sm.first_and_last_versions(read_table(spark, sf001, "wine_samples")).collect()
    models = sc.logistic_params(spark, sf001)

    def predict(p, row, version):
        x = np.array([row[f"{version}_{c}"] for c in FEATURES], dtype=float) / np.array(p.feature_std)
        m = np.array(p.intercepts) + np.array(p.coefficients) @ x
        return int(np.argmax(m))

    want = {}
    for p in models:
        n = changed = fixed = broken = 0
        for r in per:
            vals = [r[f"{v}_{c}"] for v in ("first", "last") for c in FEATURES]
            if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
                continue
            a, b = predict(p, r, "first"), predict(p, r, "last")
            n += 1
            if a != b:
                changed += 1
                if r.grade is not None:
                    fixed += b == r.grade
                    broken += a == r.grade
        want[p.model_id] = (n, changed, fixed, broken)
    got = {r.model_id: (r.n_samples, r.n_changed, r.n_fixed, r.n_broken) for r in sm.correction_impact(spark, sf001).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 0


def test_threshold_sensitivity_matches_brute_force(spark, sf001):
    from cellar.sources.tables import read_table

    p = sc.tree_params(spark, sf001, 9003)
    nodes = p.trees[sorted(p.trees)[0]]
    got = {r.holdout_id: r for r in sm.threshold_sensitivity(spark, sf001).collect()}
    rows = read_table(spark, sf001, "holdout_samples").collect()
    assert len(got) == len(rows)
    for h in rows:
        x = [h[n] / s for n, s in zip(p.feature_names, p.feature_std)]
        node, best = nodes[0], None
        while node.feature_index is not None:
            gap = abs(x[node.feature_index] - node.threshold)
            if best is None or gap < best[0] or (gap == best[0] and node.feature_index < best[1]):
                best = (gap, node.feature_index)
            node = nodes[node.left if x[node.feature_index] <= node.threshold else node.right]
        r = got[h.holdout_id]
        assert r.leaf_node == node.node_id
        assert abs(r.min_gap - best[0]) < 1e-9
        assert r.near_threshold == (best[0] < 0.05)


def random_tree(rng, depth):
    """Nodes of a full tree over two features with random splits and class weights."""
    nodes = {}
    for node_id in range(2 ** (depth + 1) - 1):
        inner = node_id < 2**depth - 1
        nodes[node_id] = (
            sc.TreeNode(node_id, rng.randrange(2), rng.random(), 2 * node_id + 1, 2 * node_id + 2, None)
            if inner
            else sc.TreeNode(node_id, None, None, None, None, [rng.random() for _ in range(3)])
        )
    return nodes


def test_large_forest_scores_like_a_plain_walk(spark):
    rng = random.Random(3)
    forest = sc.TreeParams(1, "forest", ["x", "y"], [2.0, 0.5], {t: random_tree(rng, t % 7) for t in range(200)})
    rows = [(i, rng.random() * 2, rng.random() / 2) for i in range(50)] + [(50, None, 0.2), (51, float("nan"), None)]
    scored = sc.score_forest(spark.createDataFrame(rows, "id int, x double, y double"), forest, ["id"])

    def walked(tree, xs):
        node = tree[0]
        while node.feature_index is not None:
            value = xs[node.feature_index]
            node = tree[node.left if value is not None and value <= node.threshold else node.right]
        return [w / sum(node.class_weights) for w in node.class_weights]

    found = {r.id: r for r in scored.collect()}
    for i, x, y in rows:
        xs = [None if x is None else x / 2.0, None if y is None else y / 0.5]
        shares = [walked(tree, xs) for tree in forest.trees.values()]
        mean = [sum(column) / 200 for column in zip(*shares, strict=True)]
        assert found[i].probability == pytest.approx(mean, abs=1e-12)
        assert found[i].prediction == mean.index(max(mean))

    small = sc.TreeParams(1, "forest", ["x", "y"], [2.0, 0.5], {0: forest.trees[0]})
    one_row = spark.range(1).selectExpr("id", "1D x", "1D y")
    plans = [sc.score_forest(one_row, f, ["id"])._jdf.queryExecution().analyzed().toString() for f in (small, forest)]
    assert plans[0].count("CASE WHEN") == plans[1].count("CASE WHEN")


def test_forest_with_a_loop_is_refused():
    looped = {0: sc.TreeNode(0, 0, 0.5, 0, 0, None), 1: sc.TreeNode(1, None, None, None, None, [1.0])}
    with pytest.raises(ValueError):
        sc.flat_forest(sc.TreeParams(1, "forest", ["x"], [1.0], {0: looped}))


def test_each_month_gets_few_files(spark, sf001, scratch):
    sm.score_and_write_monthly(spark, sf001, out_dir=f"{scratch}/scores")
    for month in Path(scratch, "scores").glob("measured_month=*"):
        assert len(list(month.glob("*.parquet"))) == 1


def nine_grades():
    """A made-up logistic model of 9 grades; its last measurement never varied."""
    rng = random.Random(5)
    numbers = [[rng.uniform(-1, 1) for _ in FEATURES] for _ in range(9)]
    return sc.LogisticParams(1, FEATURES, [*(rng.uniform(0.1, 9) for _ in FEATURES[1:]), 0.0], [rng.uniform(-1, 1) for _ in range(9)], numbers)


def test_logistic_scores_equal_plain_sums(spark):
    params, rng = nine_grades(), random.Random(6)
    rows = [[i, *(rng.uniform(0, 50) for _ in FEATURES)] for i in range(40)]
    rows += [[40, None, *rows[0][2:]], [41, *rows[0][1:-1], None], [42, math.nan, *rows[0][2:]], [43, *[0.0] * 11], rows[0]]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in FEATURES))
    found = sc.score_logistic(df, params, ["id"]).collect()
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    values = {r[0]: r[1:] for r in rows}
    for r in found:
        if None in values[r.id]:
            assert r.prediction is None and r.probability == [None] * 9
            continue
        xs = [x / s if s else 0.0 for x, s in zip(values[r.id], params.feature_std, strict=True)]
        margins = []
        for b, weights in zip(params.intercepts, params.coefficients, strict=True):
            for w, x in zip(weights, xs, strict=True):
                b += w * x
            margins.append(b)
        if math.isnan(margins[0]):
            assert r.prediction == 0 and all(map(math.isnan, r.probability))
            continue
        exps = [math.exp(m - max(margins)) for m in margins]
        assert r.prediction == margins.index(max(margins))
        assert r.probability == pytest.approx([e / sum(exps) for e in exps], rel=1e-14)


def test_logistic_margins_are_compiled(spark, sf001, capsys):
    samples = complete_features(spark.read.parquet(f"{sf001}/wine_samples.parquet"))
    samples.select("sample_id", sc.logistic_margins(nine_grades())).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # Java leaves longer methods uncompiled


def test_probabilities_need_one_exponential_per_class(spark):
    plan = spark.range(1).select(sc.softmax(F.array(F.rand(1), F.rand(2))))._jdf.queryExecution().analyzed().toString()
    bodies = re.findall(r"lambdafunction\((.*?), lambda ", plan)
    assert bodies and not any("rand" in body for body in bodies)
