import math

import pytest
from cellar.functions import scoring as sc
from cellar.functions.metrics import majority_f1_value, weighted_f1_value
from cellar.functions.samples import FEATURES
from cellar.plans import training as tr


@pytest.fixture(scope="module")
def graded(spark, sf001):
    return tr.graded_samples(spark, sf001).cache()


def test_split_is_stable_and_near_70(spark, sf001, graded):
    a = tr.train_test_split(spark, sf001)
    b = tr.train_test_split(spark, sf001).repartition(7)
    ra = {r.sample_id: r.is_train for r in a.collect()}
    rb = {r.sample_id: r.is_train for r in b.collect()}
    assert ra == rb
    n = len(ra)
    share = sum(ra.values()) / n
    assert abs(share - 0.7) <= max(0.01, 3 * math.sqrt(0.21 / n))
    other = {r.sample_id: r.is_train for r in tr.train_test_split(spark, sf001, seed=7).collect()}
    assert other != ra
    grades = {r.sample_id: r.label for r in graded.select("sample_id", "label").collect()}
    per_grade = {}
    for sid, g in grades.items():
        per_grade.setdefault(g, []).append(ra[sid])
    for g, flags in per_grade.items():
        if len(flags) >= 1000:
            assert abs(sum(flags) / len(flags) - 0.7) <= 0.05, g


@pytest.fixture(scope="module")
def deviations(graded):
    return [graded.agg({name: "stddev_samp"}).first()[0] for name in FEATURES]


def forest_of(rows, deviations):
    trees = {}
    for r in rows:
        node = sc.TreeNode(r.node_id, r.feature_index, r.threshold, r.left_child, r.right_child, r.class_weights)
        trees.setdefault(getattr(r, "tree_id", 0), {})[r.node_id] = node
    return sc.TreeParams(0, "forest", FEATURES, deviations, trees)


def test_logistic_regression(spark, sf001, graded, deviations):
    coef = tr.logistic_regression(spark, sf001).orderBy("class_index").collect()
    assert [r.class_index for r in coef] == list(range(9))
    assert all(math.isfinite(x) for r in coef for x in [r.intercept, *r.coefficients])
    params = sc.LogisticParams(0, FEATURES, deviations, [r.intercept for r in coef], [r.coefficients for r in coef])
    assert weighted_f1_value(sc.score_logistic(graded, params, ["label"])) > majority_f1_value(graded) + 0.05


def test_decision_tree_laws(spark, sf001, graded, deviations):
    nodes = {r.node_id: r for r in tr.decision_tree(spark, sf001).collect()}
    scored = sc.score_forest(graded, forest_of(nodes.values(), deviations), ["label"])
    assert weighted_f1_value(scored) > majority_f1_value(graded) + 0.05
    assert 0 in nodes

    def walk(nid, depth):
        n = nodes[nid]
        if n.feature_index is None:
            assert len(n.class_weights) == 9
            return [depth]
        return walk(n.left_child, depth + 1) + walk(n.right_child, depth + 1)

    depths = walk(0, 0)
    assert max(depths) <= 5
    assert len(depths) == sum(1 for n in nodes.values() if n.feature_index is None)


def test_random_forest_and_importance(spark, sf001, graded, deviations):
    forest = forest_of(tr.random_forest(spark, sf001).collect(), deviations)
    assert len(forest.trees) == 20
    assert weighted_f1_value(sc.score_forest(graded, forest, ["label"])) > majority_f1_value(graded) + 0.05
    imp = tr.feature_importance(spark, sf001).collect()
    assert len(imp) == 11 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert sorted(r.rank for r in imp) == list(range(1, 12))


def test_compare_classifiers_beat_majority(spark, sf001, graded):
    rows = tr.compare_classifiers(spark, sf001).collect()
    from cellar.operators.split import with_split

    test = with_split(graded, ["sample_id"]).where("NOT is_train")
    floor = majority_f1_value(test)
    assert {r.classifier for r in rows} == {"logistic", "tree", "forest"}
    assert len({(r.n_train, r.n_test) for r in rows}) == 1
    assert rows[0].n_train + rows[0].n_test == graded.count()
    for r in rows:
        assert r.test_f1 > floor, (r.classifier, r.test_f1, floor)


def test_cross_validate(spark, sf001, graded):
    rows = tr.cross_validate(spark, sf001).collect()
    n = graded.count()
    assert [r.fold for r in rows] == list(range(10))
    assert sum(r.n_eval for r in rows) == n
    assert all(r.n_fit + r.n_eval == n and 0 <= r.f1 <= 1 for r in rows)
    if n >= 5000:
        assert all(abs(r.n_eval / n - 0.1) <= 0.02 for r in rows)


def test_param_grid(spark, sf001):
    rows = tr.param_grid(spark, sf001).collect()
    assert len(rows) == 6 and sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: r.avg_f1)
    assert [r for r in rows if r.is_best][0].avg_f1 == best.avg_f1


def test_train_and_evaluate(spark, sf001, graded):
    (r,) = tr.train_and_evaluate(spark, sf001).collect()
    assert r.n_train + r.n_test == graded.count()
    assert abs(r.cv_f1 - r.test_f1) < 0.1
    assert r.test_f1 > 0.3


def test_learning_curve(spark, sf001):
    rows = tr.learning_curve(spark, sf001).orderBy("fraction").collect()
    assert [r.fraction for r in rows] == [0.1, 0.25, 0.5, 1.0]
    assert all(a.n_train < b.n_train for a, b in zip(rows, rows[1:]))
    assert len({r.n_test for r in rows}) == 1
    assert rows[-1].test_f1 >= rows[0].test_f1 - 0.02


def test_train_save_reload_score(spark, sf001, scratch):
    (r,) = tr.train_save_reload_score(spark, sf001, model_path=f"{scratch}/m").collect()
    assert r.n_mismatch == 0 and r.f1_before == r.f1_after
    with pytest.raises(Exception):
        tr.train_save_reload_score(spark, sf001, model_path=f"{scratch}/m")


def test_retrain_champion_challenger(spark, sf001, scratch):
    rows = {r.role: r for r in tr.retrain_champion_challenger(spark, sf001, registry_dir=f"{scratch}/reg").collect()}
    assert rows["champion"].model_id == 9002 and rows["challenger"].n_train > 0
    assert 0 <= rows["challenger"].weighted_f1 <= 1


def test_train_quality_model(spark, sf001, scratch):
    (r,) = tr.train_quality_model(spark, sf001, model_path=f"{scratch}/q", num_folds=3).collect()
    assert r.n_train + r.n_test == r.n_rows - r.n_dropped
    assert 0.68 <= r.n_train / (r.n_train + r.n_test) <= 0.72


def test_feature_pipeline_fit_scores_like_stored_models(spark, sf001, graded):
    from cellar.functions import scoring as sc

    rows = tr.feature_pipeline_fit(spark, sf001).orderBy("class_index").collect()
    params = sc.LogisticParams(
        model_id=0,
        feature_names=list(rows[0].feature_names),
        feature_std=list(rows[0].feature_std),
        intercepts=[r.intercept for r in rows],
        coefficients=[list(r.coefficients) for r in rows],
    )
    scored = sc.score_logistic(graded, params, ["sample_id", "label"])
    from cellar.functions.metrics import majority_f1_value, weighted_f1_value

    assert weighted_f1_value(scored) > majority_f1_value(graded)


def test_feature_importance_matches_node_gains(spark, sf001, scratch):
    """Importance = per-tree normalised sum of gain x rows over a feature's splits."""
    import numpy as np

    from cellar.operators.features import feature_pipeline

    rows = tr.graded_samples(spark, sf001)
    forest = feature_pipeline(tr.mdl.random_forest()).fit(rows).stages[-1]
    forest.write().save(f"{scratch}/forest")
    nodes = spark.read.parquet(f"{scratch}/forest/data").select("treeID", "nodeData.*").collect()
    per_tree = {}
    for n in nodes:
        if n.leftChild < 0:
            continue
        imp = per_tree.setdefault(n.treeID, np.zeros(11))
        imp[n.split.featureIndex] += n.gain * sum(n.impurityStats)
    total = sum(v / v.sum() for v in per_tree.values() if v.sum() > 0)
    expected = total / total.sum()
    assert np.allclose(forest.featureImportances.toArray(), expected, atol=1e-9)


def test_fold_recall_by_grade(spark, sf001, graded):
    rows = tr.fold_recall_by_grade(spark, sf001).collect()
    per_grade = {}
    for r in rows:
        assert 0 <= r.recall <= 1 and 0 <= r.f1 <= 1 and 0 <= r.fold < 10
        per_grade[r.grade] = per_grade.get(r.grade, 0) + r.support
    want = {int(r.label): r["count"] for r in graded.groupBy("label").count().collect()}
    assert per_grade == want
