"""Scoring with stored model parameters as column expressions.

Stored models are small and bounded (a few models, 9 classes, 11 features,
trees of limited depth).  Their parameters are fetched once with a size check,
so no row is ever joined to the model tables.  Logistic margins and single
trees become plain Spark expressions (sums of products, nested ``CASE WHEN``)
inside whole-stage code generation.  A forest would make such code grow with
its nodes until Java no longer compiles it; its nodes are constant arrays
instead, which built-in functions walk by index.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.sizing import MODEL_TABLE_MAX_ROWS, collect_bounded
from cellar.sources.tables import LOGIT_COEFFICIENTS, MODEL_REGISTRY, TREE_NODES, read_table


@dataclass
class LogisticParams:
    model_id: int
    feature_names: list[str]
    feature_std: list[float]
    intercepts: list[float]
    coefficients: list[list[float]]


@dataclass
class TreeNode:
    node_id: int
    feature_index: int | None
    threshold: float | None
    left: int | None
    right: int | None
    class_weights: list[float] | None


@dataclass
class TreeParams:
    model_id: int
    kind: str
    feature_names: list[str]
    feature_std: list[float]
    trees: dict[int, dict[int, TreeNode]] = field(default_factory=dict)


def registry_rows(spark: SparkSession, tables_dir: str) -> list:
    return collect_bounded(read_table(spark, tables_dir, MODEL_REGISTRY), 10_000, "model_registry")


def logistic_params(spark: SparkSession, tables_dir: str, model_ids: list[int] | None = None) -> list[LogisticParams]:
    """Parameters of the stored logistic models (all of them by default)."""
    reg = [r for r in registry_rows(spark, tables_dir) if r["kind"] == "logistic"]
    if model_ids is not None:
        reg = [r for r in reg if r["model_id"] in set(model_ids)]
        missing = set(model_ids) - {r["model_id"] for r in reg}
        if missing:
            raise ValueError(f"no stored logistic model {sorted(missing)}")
    ids = [r["model_id"] for r in reg]
    coef_rows = collect_bounded(
        read_table(spark, tables_dir, LOGIT_COEFFICIENTS).where(F.col("model_id").isin(ids)).dropDuplicates(
            ["model_id", "class_index"]
        ),
        MODEL_TABLE_MAX_ROWS,
        "logit_coefficients",
    )
    out = []
    for r in reg:
        rows = sorted((c for c in coef_rows if c["model_id"] == r["model_id"]), key=lambda c: c["class_index"])
        n = r["num_classes"]
        if [c["class_index"] for c in rows] != list(range(n)):
            raise ValueError(f"model {r['model_id']}: expected coefficient rows for classes 0..{n - 1}")
        out.append(
            LogisticParams(
                model_id=r["model_id"],
                feature_names=list(r["feature_names"]),
                feature_std=list(r["feature_std"]),
                intercepts=[c["intercept"] for c in rows],
                coefficients=[list(c["coefficients"]) for c in rows],
            )
        )
    return out


def fitted_logistic(pipeline_model, model_id: int = 0) -> LogisticParams:
    """Parameters of a freshly fitted assemble-scale-classify chain."""
    assembler, scaler, classifier = pipeline_model.stages
    return LogisticParams(
        model_id=model_id,
        feature_names=list(assembler.getInputCols()),
        feature_std=[float(x) for x in scaler.std.toArray()],
        intercepts=[float(x) for x in classifier.interceptVector.toArray()],
        coefficients=[[float(x) for x in row] for row in classifier.coefficientMatrix.toArray()],
    )


def tree_params(spark: SparkSession, tables_dir: str, model_id: int) -> TreeParams:
    """Nodes of a stored tree or forest model, per tree."""
    reg = [r for r in registry_rows(spark, tables_dir) if r["model_id"] == model_id]
    if not reg or reg[0]["kind"] not in ("tree", "forest"):
        raise ValueError(f"no stored tree model {model_id}")
    r = reg[0]
    rows = collect_bounded(
        read_table(spark, tables_dir, TREE_NODES).where(F.col("model_id") == model_id),
        MODEL_TABLE_MAX_ROWS,
        "tree_nodes",
    )
    if not rows:
        raise ValueError(f"model {model_id} has no tree nodes")
    broken = [
        (n["tree_id"], n["node_id"])
        for n in rows
        if (n["feature_index"] is None and n["class_weights"] is None)
        or (n["feature_index"] is not None and None in (n["threshold"], n["left_child"], n["right_child"]))
    ]
    if broken:
        raise ValueError(f"model {model_id} has malformed tree nodes (tree, node): {sorted(broken)[:10]}")
    params = TreeParams(model_id, r["kind"], list(r["feature_names"]), list(r["feature_std"]))
    for n in rows:
        params.trees.setdefault(n["tree_id"], {})[n["node_id"]] = TreeNode(
            n["node_id"], n["feature_index"], n["threshold"], n["left_child"], n["right_child"],
            list(n["class_weights"]) if n["class_weights"] is not None else None,
        )
    return params


def _scaled(names: list[str], std: list[float], j: int, columns: dict[str, str] | None) -> Column:
    name = names[j]
    col = F.col((columns or {}).get(name, name)).cast("double")
    if std[j] == 0:  # a constant feature: 0, as the fitted scaler gives
        return F.when(col.isNotNull(), F.lit(0.0))
    return col / F.lit(float(std[j]))


def logistic_margins(p: LogisticParams, columns: dict[str, str] | None = None) -> Column:
    """``array<double>`` of class margins: intercept + coefficients . (x / std).

    A missing measurement makes every margin NULL.  That is tested once a row:
    a test in each product makes the generated code too long for Java to compile.
    """
    scaled = [_scaled(p.feature_names, p.feature_std, j, columns) for j in range(len(p.feature_names))]
    known = reduce(lambda a, b: a & b, [x.isNotNull() for x in scaled], F.lit(True))
    null_if_missing = F.when(known, F.lit(-0.0))  # adding -0.0 changes no number
    xs = [F.coalesce(x, F.lit(0.0)) for x in scaled]
    margins = []
    for k, b in enumerate(p.intercepts):
        m = F.lit(float(b))
        for j, w in enumerate(p.coefficients[k]):
            m = m + F.lit(float(w)) * xs[j]
        margins.append(m + null_if_missing)
    return F.array(*margins)


def softmax(margins: Column) -> Column:
    """exp(m_k) / sum_i exp(m_i), computed shifted by the largest margin.

    The largest margin and the sum are repeated in arrays, because Spark computes
    what stands inside a lambda function anew for every class.
    """
    n = F.size(margins)
    exps = F.zip_with(margins, F.array_repeat(F.array_max(margins), n), lambda m, top: F.exp(m - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.zip_with(exps, F.array_repeat(total, n), lambda e, whole: e / whole)


def argmax(values: Column) -> Column:
    """Index of the largest value, the lowest index on ties, as DOUBLE."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("double")


def score_logistic(df: DataFrame, p: LogisticParams, keep: list[str], columns: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``df`` with ``prediction`` and ``probability`` under model ``p``."""
    scored = df.select(*keep, logistic_margins(p, columns).alias("_margins"))
    return scored.select(
        *keep, argmax(F.col("_margins")).alias("prediction"), softmax(F.col("_margins")).alias("probability")
    )


def _tree_expr(nodes: dict[int, TreeNode], node_id: int, xs: list[Column], leaf_value, depth: int = 0) -> Column:
    if depth > 64:
        raise ValueError("tree deeper than 64 levels or cyclic")
    n = nodes.get(node_id)
    if n is None:
        raise ValueError(f"tree refers to missing node {node_id}")
    if n.feature_index is None:
        return leaf_value(n)
    return F.when(
        xs[n.feature_index] <= F.lit(float(n.threshold)),
        _tree_expr(nodes, n.left, xs, leaf_value, depth + 1),
    ).otherwise(_tree_expr(nodes, n.right, xs, leaf_value, depth + 1))


def tree_leaf(p: TreeParams, tree_id: int, columns: dict[str, str] | None = None) -> Column:
    """Node id of the leaf a row reaches in one tree (scaled values <= threshold go left)."""
    xs = [_scaled(p.feature_names, p.feature_std, j, columns) for j in range(len(p.feature_names))]
    return _tree_expr(p.trees[tree_id], 0, xs, lambda n: F.lit(n.node_id))


def leaf_paths(nodes: dict[int, TreeNode]) -> dict[int, list[tuple[int, float]]]:
    """For every leaf reachable from node 0, the (feature_index, threshold) splits on its path."""
    paths: dict[int, list[tuple[int, float]]] = {}
    stack = [(0, [])]
    while stack:
        node_id, path = stack.pop()
        if len(path) > 64:
            raise ValueError("tree deeper than 64 levels or cyclic")
        n = nodes[node_id]
        if n.feature_index is None:
            paths[node_id] = path
            continue
        step = path + [(n.feature_index, float(n.threshold))]
        stack.append((n.left, step))
        stack.append((n.right, step))
    return paths


def tree_path_splits(p: TreeParams, tree_id: int, columns: dict[str, str] | None = None) -> Column:
    """The splits on the path a row takes: ``array<struct<f:int, t:double>>``, root first."""
    xs = [_scaled(p.feature_names, p.feature_std, j, columns) for j in range(len(p.feature_names))]
    paths = leaf_paths(p.trees[tree_id])

    def leaf(n: TreeNode) -> Column:
        steps = [F.struct(F.lit(f).alias("f"), F.lit(t).alias("t")) for f, t in paths[n.node_id]]
        empty = F.array().cast("array<struct<f:int,t:double>>")
        return F.array(*steps) if steps else empty

    return _tree_expr(p.trees[tree_id], 0, xs, leaf)


def tree_probability(p: TreeParams, tree_id: int, columns: dict[str, str] | None = None) -> Column:
    """Leaf class weights divided by their sum, for one tree."""
    xs = [_scaled(p.feature_names, p.feature_std, j, columns) for j in range(len(p.feature_names))]

    def leaf(n: TreeNode) -> Column:
        total = sum(n.class_weights)
        return F.array(*[F.lit(float(w / total) if total else 0.0) for w in n.class_weights])

    return _tree_expr(p.trees[tree_id], 0, xs, leaf)


@dataclass
class FlatForest:
    """All nodes of a forest in lists; a leaf leads to itself on both sides."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    shares: list[list[float]]
    roots: list[int]
    depth: int


def flat_forest(p: TreeParams) -> FlatForest:
    """The reachable nodes of every tree, numbered through; missing nodes and cycles are refused."""
    feature, threshold, left, right, shares, roots, depths = ([] for _ in range(7))
    n_classes = max(len(n.class_weights) for t in p.trees.values() for n in t.values() if n.class_weights is not None)
    for tree_id in sorted(p.trees):
        nodes = p.trees[tree_id]
        roots.append(len(feature))
        level, depth, end = [0], 0, len(feature) + 1
        while level:
            below = []
            if end - roots[-1] > len(nodes):
                raise ValueError(f"tree {tree_id} refers to missing nodes or reaches one twice")
            for node_id in level:
                n = nodes.get(node_id)
                if n is None:
                    raise ValueError(f"tree refers to missing node {node_id}")
                own = len(feature)
                if n.feature_index is None:
                    total = sum(n.class_weights)
                    shares.append([w / total if total else 0.0 for w in n.class_weights])
                    children = (own, own)
                else:
                    shares.append([0.0] * n_classes)
                    children = (end, end + 1)
                    end += 2
                    below += [n.left, n.right]
                feature.append(n.feature_index or 0)
                threshold.append(n.threshold if n.feature_index is not None else 0.0)
                left.append(children[0])
                right.append(children[1])
            level = below
            depth += bool(below)
        depths.append(depth)
    return FlatForest(feature, threshold, left, right, shares, roots, max(depths))


def constants(values: list, kind: str) -> Column:
    """An array of numbers that Spark reads once, when it optimises the query."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def score_forest(df: DataFrame, p: TreeParams, keep: list[str], columns: dict[str, str] | None = None) -> DataFrame:
    """Mean of the trees' normalised leaf weights and its argmax."""
    forest = flat_forest(p)
    feature, left, right = (constants(v, "int") for v in (forest.feature, forest.left, forest.right))
    threshold = constants(forest.threshold, "double")
    scaled = F.array(*[_scaled(p.feature_names, p.feature_std, j, columns) for j in range(len(p.feature_names))])

    def leaf(xs: Column, root: Column) -> Column:
        def step(at: Column, _: Column) -> Column:
            # A missing value is not <= any threshold and goes right.
            goes_left = F.get(xs, F.get(feature, at)) <= F.get(threshold, at)
            return F.when(goes_left, F.get(left, at)).otherwise(F.get(right, at))

        return F.aggregate(F.array_repeat(F.lit(0), forest.depth), root, step)

    # The outer transform over one element computes the scaled values once a row.
    leaves = F.transform(F.array(scaled), lambda xs: F.transform(constants(forest.roots, "int"), lambda root: leaf(xs, root)))[0]
    reached = df.select(*keep, leaves.alias("_leaves"))

    def mean(shares: list[float]) -> Column:
        of_class = constants(shares, "double")
        total = F.aggregate("_leaves", F.lit(0.0), lambda acc, at: acc + F.get(of_class, at))
        return total / F.lit(float(len(forest.roots)))

    out = reached.select(*keep, F.array(*[mean(list(shares)) for shares in zip(*forest.shares, strict=True)]).alias("probability"))
    return out.select(*keep, argmax(F.col("probability")).alias("prediction"), "probability")


def scaled_feature(p: LogisticParams | TreeParams, j: int) -> Column:
    """Measurement ``j`` of a stored model, divided by its stored deviation."""
    return _scaled(p.feature_names, p.feature_std, j, None)
