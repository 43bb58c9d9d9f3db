"""Leak-free splits, the ordered classifier and successive halving."""

from collections import Counter, defaultdict

import pytest

from cellar.functions.metrics import majority_f1_value, weighted_f1_value
from cellar.functions.samples import FEATURES
from cellar.operators import split as sp
from cellar.operators.components import connected_groups
from cellar.plans import model_selection as ms
from cellar.plans.training import graded_samples


def joined(rows: dict, keys: list) -> dict:
    """The smallest member of each row's group, by union-find."""
    parent = {row: row for row in rows}

    def root(row):
        while parent[row] != row:
            parent[row] = parent[parent[row]]
            row = parent[row]
        return row

    for key in keys:
        first = {}
        for row, values in rows.items():
            a, b = root(row), root(first.setdefault(key(values), row))
            parent[max(a, b)] = min(a, b)
    return {row: root(row) for row in rows}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_groups_match_union_find(spark, request, tables):
    tables = request.getfixturevalue(tables)
    used = [r.sample_id for r in graded_samples(spark, tables).select("sample_id").collect()]
    newest = {}
    for r in spark.read.parquet(f"{tables}/wine_samples.parquet").collect():
        if r.sample_id not in newest or newest[r.sample_id].loaded_at < r.loaded_at:
            newest[r.sample_id] = r
    rows = {i: newest[i] for i in used}
    expected = joined(rows, [lambda r: (r.winery_id, r.lot_code), lambda r: tuple(r[f] for f in FEATURES)])
    found = ms.leak_free_split(spark, tables).collect()
    assert {r.sample_id: r.group_id for r in found} == expected and len(found) == len(expected)
    sides = defaultdict(set)
    for r in found:
        sides[r.group_id].add(r.is_train)
    assert all(len(side) == 1 for side in sides.values())
    share = sum(r.is_train for r in found) / len(found)
    largest = max(Counter(expected.values()).values()) / len(expected)
    assert share == largest if largest > 0.7 else abs(share - 0.7) <= 0.02


def test_split_does_not_depend_on_partitioning(spark, sf0001, scratch):
    samples = spark.read.parquet(f"{sf0001}/wine_samples.parquet")
    samples.orderBy("pH").repartition(5).write.parquet(f"{scratch}/wine_samples.parquet")
    first, second = (sorted(ms.leak_free_split(spark, tables).collect()) for tables in (sf0001, scratch))
    assert first == second


def test_long_chains_and_hot_keys_are_joined(spark):
    # A chain of 300 rows in shuffled order, 500 rows with one key, and rows of their own.
    order = [i * 77 % 300 for i in range(300)]
    rows = [(row, at // 2, (at + 1) // 2) for at, row in enumerate(order)]
    rows += [(1000 + i, -1, 1000 + i) for i in range(500)] + [(2000 + i, 2000 + i, 2000 + i) for i in range(3)]
    found = connected_groups(spark.createDataFrame(rows, "id long, a long, b long"), "id", [["a"], ["b"]]).collect()
    assert {r.row: r.group_id for r in found} == {**dict.fromkeys(range(1, 300), 0), **dict.fromkeys(range(1001, 1500), 1000)}


@pytest.mark.parametrize(
    "sizes", [[8000] + [1] * 2000, [5000, 2500] + [1] * 2500, [3000, 3000, 3000] + [1] * 1000, [40] * 250, [1] * 10000, [4000, 3000, 3000]]
)
def test_share_of_grouped_splits(spark, sizes):
    rows = spark.createDataFrame(list(enumerate(sizes)), "g long, n int").selectExpr("g", "explode(sequence(1, n)) AS x")
    found = sp.with_group_split(rows, "g").groupBy("g").agg({"is_train": "max", "x": "count"}).collect()
    share = sum(r["count(x)"] for r in found if r["max(is_train)"]) / sum(sizes)
    assert share == 0.8 if sizes[0] == 8000 else abs(share - 0.7) <= 0.02


def test_ordered_classifier(spark, sf001, scratch):
    scored = ms.ordinal_classifier(spark, sf001, f"{scratch}/report").cache()
    rows = scored.collect()
    for r in rows:
        assert min(r.probability) >= 0 and sum(r.probability) == pytest.approx(1) and len(r.probability) == 9
        assert r.prediction == max(range(9), key=lambda c: (r.probability[c], -c))
    holdout = spark.read.parquet(f"{sf001}/holdout_samples.parquet")
    assert len(rows) == holdout.count()
    assert weighted_f1_value(scored, label="quality") > majority_f1_value(holdout.withColumnRenamed("quality", "label"))
    report = {r.model: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report["ordered"].mean_distance == pytest.approx(sum(abs(r.prediction - r.quality) for r in rows) / len(rows))
    assert report["ordered"].mean_distance <= 1.05 * report["unordered"].mean_distance


def test_halving_keeps_the_best(spark, sf001):
    rows = ms.halving_search(spark, sf001).collect()
    n_train = sp.with_split(graded_samples(spark, sf001), ["sample_id"]).where("is_train").count()
    for number, (n_candidates, n_kept) in enumerate([(9, 3), (3, 1), (1, 1)], 1):
        tried = [r for r in rows if r.round == number]
        best = sorted(tried, key=lambda r: (-r.f1, r.max_depth, r.n_trees))[:n_kept]
        assert len(tried) == n_candidates and [r for r in tried if r.kept] == sorted(best, key=lambda r: (r.max_depth, r.n_trees))
        (n_fit,) = {r.n_fit for r in tried}
        assert n_fit / n_train == pytest.approx(ms.ROUNDS[number - 1], abs=0.02)
        if number > 1:
            assert {(r.max_depth, r.n_trees) for r in tried} == {(r.max_depth, r.n_trees) for r in rows if r.round == number - 1 and r.kept}


def test_rare_grades_gain_from_equal_weights(spark, sf001, scratch):
    rows = {r.quality: r for r in ms.rare_grade_classifier(spark, sf001, f"{scratch}/report").collect()}
    count = Counter(r.quality for r in spark.read.parquet(f"{sf001}/holdout_samples.parquet").collect())
    trained = Counter(int(r.label) for r in graded_samples(spark, sf001).select("label").collect())
    assert {g: (r.n_holdout, r.n_train) for g, r in rows.items()} == {g: (n, trained[g]) for g, n in count.items()}
    assert sum(r.recall_balanced for r in rows.values()) > sum(r.recall_plain for r in rows.values())
    commonest = max(trained, key=trained.get)
    assert rows[commonest].recall_balanced < rows[commonest].recall_plain
    f1 = {r.model: r.weighted_f1 for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert f1["plain"] > f1["balanced"] > 0
