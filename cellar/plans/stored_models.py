"""Jobs around the stored classifiers (``model_registry``, ``logit_coefficients``,
``tree_nodes``): scoring, description, persistence and drift of the scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellar.functions import metrics
from cellar.functions import scoring as sc
from cellar.functions.samples import FEATURES, complete_features, latest_per_sample, utc_month
from cellar.functions.sizing import broadcast_if_small, collect_bounded
from cellar.plans import exports as xp
from cellar.session import work_dir
from cellar.sources.storage import by_folder, try_read, write_table
from cellar.sources.tables import (
    CSV_LINES,
    HOLDOUT_SAMPLES,
    LOGIT_COEFFICIENTS,
    MODEL_REGISTRY,
    TREE_NODES,
    WINE_SAMPLES,
    read_table,
)

DEFAULT_HOLDOUT_MODEL = 9001
DEFAULT_BATCH_MODEL = 9002
DEFAULT_TREE_MODEL = 9003
DEFAULT_FOREST_MODEL = 9004


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLDOUT_SAMPLES)


# ------------------------------------------------------------ logistic


def batch_score(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_HOLDOUT_MODEL) -> DataFrame:
    """Grade and class probabilities of every validation row under one stored logistic model."""
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    return sc.score_logistic(_holdout(spark, tables_dir), params, ["holdout_id", "quality"])


def _margin_sql(model_id: int, source: str, keep: str) -> str:
    """DuckDB: margins of one stored logistic model for rows of ``source``."""
    feats = ", ".join(f'"{c}"' for c in FEATURES)
    return f"""
m AS (
  SELECT r.feature_names, r.feature_std, list(c.intercept ORDER BY c.class_index) AS b,
         list(c.coefficients ORDER BY c.class_index) AS w
  FROM model_registry r JOIN logit_coefficients c USING (model_id)
  WHERE model_id = {model_id} GROUP BY ALL),
x AS (
  SELECT {keep}, list_transform(range(1, 12), lambda j: CAST([{feats}][j] AS DOUBLE) / m.feature_std[j]) AS xs, m.b, m.w
  FROM {source}, m),
g AS (
  SELECT {keep}, list_transform(range(1, len(b) + 1),
           lambda k: b[k] + list_sum(list_transform(range(1, 12), lambda j: w[k][j] * xs[j]))) AS margins
  FROM x),
s AS (
  SELECT {keep}, CAST(list_position(margins, list_max(margins)) - 1 AS DOUBLE) AS prediction,
         list_transform(margins, lambda v: exp(v - list_max(margins))
                        / list_sum(list_transform(margins, lambda u: exp(u - list_max(margins))))) AS probability
  FROM g)"""


BATCH_SCORE_SQL = f"WITH {_margin_sql(9001, 'holdout_samples', 'holdout_id, quality')}\nSELECT * FROM s"


def _all_logistic_predictions(spark: SparkSession, tables_dir: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Every stored logistic model's prediction for every row, in one pass.

    Per-model predictions are packed into an array and exploded, giving one
    row per (row, model) with ``model_id`` and ``prediction``.
    """
    models = sc.logistic_params(spark, tables_dir)
    preds = F.array(
        *[
            F.struct(F.lit(p.model_id).cast("bigint").alias("model_id"), sc.argmax(sc.logistic_margins(p)).alias("prediction"))
            for p in models
        ]
    )
    return rows.select(*keep, F.explode(preds).alias("s")).select("s.model_id", *keep, "s.prediction")


def score_holdout_with_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every stored logistic model on the validation set."""
    holdout = _holdout(spark, tables_dir)
    if holdout.isEmpty():
        raise ValueError("holdout_samples has no rows")
    rows = holdout.withColumn("label", F.col("quality"))
    summary = metrics.weighted_f1_by(_all_logistic_predictions(spark, tables_dir, rows, ["label"]), ["model_id"])
    return summary.select("model_id", "n_rows", "n_correct", "accuracy", "weighted_f1")


def holdout_f1_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every stored logistic model per validation set (quarter).

    Shows whether a model holds up on the newer curated sets as well as on
    the older ones.
    """
    holdout = _holdout(spark, tables_dir)
    if holdout.isEmpty():
        raise ValueError("holdout_samples has no rows")
    rows = holdout.withColumn("label", F.col("quality"))
    scored = _all_logistic_predictions(spark, tables_dir, rows, ["holdout_set", "label"])
    summary = metrics.weighted_f1_by(scored, ["model_id", "holdout_set"])
    return summary.select("model_id", "holdout_set", "n_rows", "n_correct", "accuracy", "weighted_f1")


def _holdout_f1_sql(source: str = "holdout_samples", label: str = "quality") -> str:
    parts = []
    for mid in (9001, 9002):
        parts.append(
            f"""SELECT {mid} AS model_id, * FROM (WITH {_margin_sql(mid, source, label)}
               SELECT {label} AS l, CAST(prediction AS INTEGER) AS p FROM s WHERE {label} IS NOT NULL)"""
        )
    rows = " UNION ALL ".join(f"({p})" for p in parts)
    return f"""
WITH sc AS ({rows}),
cm AS (SELECT model_id, l, p, count(*) AS n FROM sc GROUP BY ALL),
cls AS (
  SELECT model_id, c, sum(nc) AS nc, sum(mc) AS mc, sum(tp) AS tp FROM (
    SELECT model_id, l AS c, n AS nc, 0 AS mc, CASE WHEN l = p THEN n ELSE 0 END AS tp FROM cm
    UNION ALL SELECT model_id, p, 0, n, 0 FROM cm) GROUP BY ALL)
SELECT CAST(model_id AS BIGINT) AS model_id, CAST(sum(nc) AS BIGINT) AS n_rows, CAST(sum(tp) AS BIGINT) AS n_correct,
       sum(tp) / sum(nc) AS accuracy,
       sum(CASE WHEN nc > 0 THEN nc * 2.0 * tp / (nc + mc) END) / sum(nc) AS weighted_f1
FROM cls GROUP BY model_id
"""


SCORE_HOLDOUT_WITH_STORED_MODEL_SQL = _holdout_f1_sql()


def first_and_last_versions(samples: DataFrame) -> DataFrame:
    """Samples delivered in at least two versions, with their first and last measurements.

    Columns: sample_id, n_versions, ``first_<feature>``/``last_<feature>`` for
    the 11 measurements, and ``grade`` (the last version's quality).
    """
    versions = samples.dropDuplicates(["sample_id", "loaded_at"])
    row = F.struct(F.col("loaded_at"), *[F.col(c) for c in FEATURES], F.col("quality"))
    per = versions.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(row).alias("first"), F.max(row).alias("last")
    ).where("n_versions >= 2")
    return per.select(
        "sample_id",
        "n_versions",
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in FEATURES],
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in FEATURES],
        F.col("last.quality").alias("grade"),
    )


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a correction changes each stored logistic model's predicted grade.

    For every sample delivered in several versions with complete first and
    last measurements, both versions are scored in the same row by every
    stored logistic model.  Per model: corrected samples, predictions that
    changed, and among graded samples the changes that fixed a wrong
    prediction or broke a right one (judged by the last version's grade).
    """
    per = first_and_last_versions(read_table(spark, tables_dir, WINE_SAMPLES))
    both = [F.col(f"{v}_{c}") for v in ("first", "last") for c in FEATURES]
    complete = per.where(F.forall(F.array(*[x.cast("double") for x in both]), lambda x: x.isNotNull() & ~F.isnan(x)))
    models = sc.logistic_params(spark, tables_dir)
    per_model = F.array(
        *[
            F.struct(
                F.lit(p.model_id).cast("bigint").alias("model_id"),
                sc.argmax(sc.logistic_margins(p, {c: f"first_{c}" for c in FEATURES})).alias("p_first"),
                sc.argmax(sc.logistic_margins(p, {c: f"last_{c}" for c in FEATURES})).alias("p_last"),
            )
            for p in models
        ]
    )
    scored = complete.select("grade", F.explode(per_model).alias("s")).select("s.*", "grade")
    changed = F.col("p_first") != F.col("p_last")
    graded = F.col("grade").isNotNull()
    out = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(changed).alias("n_changed"),
        F.count_if(graded & changed & (F.col("p_last") == F.col("grade"))).alias("n_fixed"),
        F.count_if(graded & changed & (F.col("p_first") == F.col("grade"))).alias("n_broken"),
    )
    return out.select(
        "model_id", "n_samples", "n_changed", (F.col("n_changed") / F.col("n_samples")).alias("changed_share"),
        "n_fixed", "n_broken",
    )


def _grouped_f1_sql(source: str, group: str) -> str:
    """DuckDB: accuracy and weighted F1 of models 9001 and 9002 per ``group``."""
    parts = []
    for mid in (9001, 9002):
        parts.append(
            f"""SELECT {mid} AS model_id, * FROM (WITH {_margin_sql(mid, source, f'{group}, quality')}
               SELECT {group}, quality AS l, CAST(prediction AS INTEGER) AS p FROM s)"""
        )
    rows = " UNION ALL ".join(f"({p})" for p in parts)
    return f"""
WITH sc AS ({rows}),
cm AS (SELECT model_id, {group}, l, p, count(*) AS n FROM sc GROUP BY ALL),
cls AS (
  SELECT model_id, {group}, c, sum(nc) AS nc, sum(mc) AS mc, sum(tp) AS tp FROM (
    SELECT model_id, {group}, l AS c, n AS nc, 0 AS mc, CASE WHEN l = p THEN n ELSE 0 END AS tp FROM cm
    UNION ALL SELECT model_id, {group}, p, 0, n, 0 FROM cm) GROUP BY ALL)
SELECT CAST(model_id AS BIGINT) AS model_id, {group}, CAST(sum(nc) AS BIGINT) AS n_rows,
       CAST(sum(tp) AS BIGINT) AS n_correct, sum(tp) / sum(nc) AS accuracy,
       sum(CASE WHEN nc > 0 THEN nc * 2.0 * tp / (nc + mc) END) / sum(nc) AS weighted_f1
FROM cls GROUP BY model_id, {group}
"""


def _holdout_by_set_sql() -> str:
    return _grouped_f1_sql("holdout_samples", "holdout_set")


HOLDOUT_F1_BY_SET_SQL = _holdout_by_set_sql()


def grade_agreement_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stored logistic model agrees with the panel grade, per producing lab.

    Current graded samples with complete measurements are scored by every
    stored logistic model; the lab is taken from the export path of the
    sample's latest delivery.  A lab whose samples score far below the
    others points at measurements that mislead the models.
    """
    from cellar.plans.sample_profile import lab_of

    cur = complete_features(latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES)))
    rows = cur.where(F.col("quality").isNotNull()).select(
        "*", lab_of(F.col("source_file")).alias("lab"), F.col("quality").alias("label")
    )
    scored = _all_logistic_predictions(spark, tables_dir, rows, ["lab", "label"])
    summary = metrics.weighted_f1_by(scored, ["model_id", "lab"])
    return summary.select("model_id", "lab", "n_rows", "n_correct", "accuracy", "weighted_f1")


def _by_lab_sql() -> str:
    cond = " AND ".join(
        f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
        for c in FEATURES
    )
    current = (
        "(SELECT *, CASE WHEN len(string_split(source_file, '/')) >= 3 THEN string_split(source_file, '/')[2] END "
        "AS lab FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)"
    )
    return _grouped_f1_sql(f"(SELECT * FROM {current} WHERE quality IS NOT NULL AND {cond})", "lab")


GRADE_AGREEMENT_BY_LAB_SQL = _by_lab_sql()


def score_validation_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and weighted F1 of every stored logistic model on the raw validation exports.

    The validation files are parsed like any export (header cleaning, bad
    lines quarantined), graded good lines are scored by all stored logistic
    models in one pass, and the scores are summarised per model.  Without
    graded validation lines the result is empty.
    """
    out = out_dir or work_dir(spark, "score_validation_exports")
    parsed = xp.ingest_exports(read_table(spark, tables_dir, CSV_LINES), f"{out}/parsed", role="validation")
    good = xp.read_ingested(spark, parsed, "good").where(F.col("label").isNotNull())
    summary = metrics.weighted_f1_by(_all_logistic_predictions(spark, tables_dir, good, ["label"]), ["model_id"])
    return summary.select("model_id", "n_rows", "n_correct", "accuracy", "weighted_f1")


SCORE_VALIDATION_EXPORTS_SQL = _holdout_f1_sql(
    f"(SELECT * FROM ({xp.INGEST_LAB_EXPORTS_SQL.strip()}) WHERE role = 'validation')", "label"
)


# ---------------------------------------------------------------- trees


def score_with_decision_tree(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_TREE_MODEL) -> DataFrame:
    """Leaf, grade and probabilities of every validation row under the stored tree."""
    p = sc.tree_params(spark, tables_dir, model_id)
    (tree_id,) = sorted(p.trees)[:1]
    keep = ["holdout_id", "quality"]
    step = _holdout(spark, tables_dir).select(
        *keep, sc.tree_leaf(p, tree_id).alias("leaf_node"), sc.tree_probability(p, tree_id).alias("probability")
    )
    return step.select(*keep, "leaf_node", sc.argmax(F.col("probability")).alias("prediction"), "probability")


def threshold_sensitivity(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_TREE_MODEL, margin: float = 0.05
) -> DataFrame:
    """Validation rows whose stored-tree prediction a small re-measurement could flip.

    For every holdout row, the path through the stored tree is taken and the
    smallest distance between the row's scaled value and a split threshold on
    that path is reported, with the feature of that split.  Rows closer than
    ``margin`` (in scaled units) to a threshold are flagged as near.
    """
    p = sc.tree_params(spark, tables_dir, model_id)
    (tree_id,) = sorted(p.trees)[:1]
    keep = ["holdout_id", "quality"]
    xs = F.array(*[F.col(name).cast("double") / F.lit(float(std)) for name, std in zip(p.feature_names, p.feature_std)])
    step = _holdout(spark, tables_dir).select(
        *keep,
        sc.tree_leaf(p, tree_id).alias("leaf_node"),
        sc.argmax(sc.tree_probability(p, tree_id)).alias("prediction"),
        sc.tree_path_splits(p, tree_id).alias("_path"),
        xs.alias("_x"),
    )
    gaps = F.transform(
        "_path",
        lambda s: F.struct(F.abs(F.element_at(F.col("_x"), s["f"] + 1) - s["t"]).alias("gap"), s["f"].alias("f")),
    )
    closest = F.array_min(gaps)
    names = F.array(*[F.lit(n) for n in p.feature_names])
    return step.select(
        *keep,
        "leaf_node",
        "prediction",
        closest["gap"].alias("min_gap"),
        F.element_at(names, closest["f"] + 1).alias("closest_feature"),
        F.coalesce(closest["gap"] < F.lit(margin), F.lit(False)).alias("near_threshold"),
    )


def _walk_sql(model_id: int, depth: int = 12) -> str:
    """DuckDB: walk every holdout row down every tree of a stored model."""
    feats = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
    return f"""
reg AS (SELECT feature_std FROM model_registry WHERE model_id = {model_id}),
x AS (SELECT holdout_id, quality, list_transform(range(1, 12), lambda j: [{feats}][j] / reg.feature_std[j]) AS xs
      FROM holdout_samples, reg),
nodes AS (SELECT * FROM tree_nodes WHERE model_id = {model_id}),
walk AS (
  SELECT x.holdout_id, x.quality, x.xs, n.tree_id, 0 AS node_id, 0 AS step
  FROM x, (SELECT DISTINCT tree_id FROM nodes) n
  UNION ALL
  SELECT w.holdout_id, w.quality, w.xs, w.tree_id,
         CASE WHEN w.xs[n.feature_index + 1] <= n.threshold THEN n.left_child ELSE n.right_child END, w.step + 1
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature_index IS NOT NULL AND w.step < {depth}),
leaves AS (
  SELECT w.holdout_id, w.quality, w.tree_id, w.node_id AS leaf_node,
         list_transform(n.class_weights, lambda v: v / list_sum(n.class_weights)) AS prob
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.feature_index IS NULL)"""


SCORE_WITH_DECISION_TREE_SQL = f"""
WITH RECURSIVE {_walk_sql(9003)}
SELECT holdout_id, quality, leaf_node, CAST(list_position(prob, list_max(prob)) - 1 AS DOUBLE) AS prediction,
       prob AS probability
FROM leaves
"""


def score_with_random_forest(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_FOREST_MODEL) -> DataFrame:
    """Grade and mean tree probabilities of every validation row under the stored forest."""
    p = sc.tree_params(spark, tables_dir, model_id)
    return sc.score_forest(_holdout(spark, tables_dir), p, ["holdout_id", "quality"])


SCORE_WITH_RANDOM_FOREST_SQL = f"""
WITH RECURSIVE {_walk_sql(9004)},
per AS (SELECT holdout_id, quality, unnest(range(1, 10)) AS k, tree_id, prob FROM leaves),
avg AS (SELECT holdout_id, quality, k, avg(prob[k]) AS v FROM per GROUP BY ALL),
vec AS (SELECT holdout_id, quality, list(v ORDER BY k) AS probability FROM avg GROUP BY ALL)
SELECT holdout_id, quality, CAST(list_position(probability, list_max(probability)) - 1 AS DOUBLE) AS prediction,
       probability
FROM vec
"""


def _tree_paths(spark: SparkSession, tables_dir: str, max_depth: int = 64) -> DataFrame:
    """Every root-to-leaf path of every stored tree, walked level by level.

    Each level is one join of the frontier with the node table; nodes not
    reachable from node 0 are never visited.  Returns one row per leaf with its
    depth and conditions (feature index, threshold, went-left flags).
    """
    nodes = read_table(spark, tables_dir, TREE_NODES).select(
        "model_id", "tree_id", "node_id", "feature_index", "threshold", "left_child", "right_child", "class_weights"
    )
    frontier = nodes.where(F.col("node_id") == 0).select(
        "model_id", "tree_id", "node_id", F.array().cast("array<struct<f:int,t:double,left:boolean>>").alias("path")
    )
    leaves = None
    for _ in range(max_depth + 1):
        here = frontier.join(nodes, ["model_id", "tree_id", "node_id"])
        done = here.where(F.col("feature_index").isNull()).select(
            "model_id", "tree_id", F.col("node_id").alias("leaf_node"), "path", "class_weights"
        )
        leaves = done if leaves is None else leaves.unionByName(done)
        splits = here.where(F.col("feature_index").isNotNull())
        step = F.explode(
            F.array(
                F.struct(F.col("left_child").alias("child"), F.lit(True).alias("left")),
                F.struct(F.col("right_child").alias("child"), F.lit(False).alias("left")),
            )
        )
        nxt = splits.select("model_id", "tree_id", "feature_index", "threshold", "path", step.alias("s"))
        frontier = nxt.select(
            "model_id",
            "tree_id",
            F.col("s.child").alias("node_id"),
            F.concat(
                "path",
                F.array(F.struct(F.col("feature_index").alias("f"), F.col("threshold").alias("t"), F.col("s.left").alias("left"))),
            ).alias("path"),
        )
        if frontier.isEmpty():
            return leaves
    raise ValueError(f"stored trees deeper than {max_depth} levels")


def tree_leaf_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable root-to-leaf rules of every stored tree with the leaf's grade."""
    leaves = _tree_paths(spark, tables_dir)
    names = read_table(spark, tables_dir, MODEL_REGISTRY).select("model_id", "feature_names")
    j = leaves.join(broadcast_if_small(names), "model_id", "left")
    cond = F.transform(
        "path",
        lambda s: F.concat(
            F.element_at(F.col("feature_names"), s["f"] + 1),
            F.when(s["left"], F.lit(" <= ")).otherwise(F.lit(" > ")),
            s["t"].cast("string"),
        ),
    )
    w = F.col("class_weights")
    return j.select(
        "model_id",
        "tree_id",
        "leaf_node",
        F.size("path").alias("depth"),
        cond.alias("conditions"),
        (F.array_position(w, F.array_max(w)) - 1).cast("int").alias("prediction"),
        F.aggregate(w, F.lit(0.0), lambda a, x: a + x).alias("leaf_rows"),
    )


# ------------------------------------------------------- describe, persist


def _lacks_nodes(model: Row) -> bool:
    """Whether a tree model misses trees, roots or children.

    In whole binary trees every leaf is reached from a root, and each tree has
    one leaf more than it has splits.
    """
    splits = model["n_nodes"] - model["n_leaves"]
    return (
        model["n_nodes"] == 0
        or model["_malformed"] > 0
        or model["n_trees"] < model["_num_trees"]
        or model["_reached"] != model["n_leaves"]
        or model["n_leaves"] != splits + model["n_trees"]
    )


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model with counts of its parts; a model missing parts fails."""
    reg = read_table(spark, tables_dir, MODEL_REGISTRY)
    coef = read_table(spark, tables_dir, LOGIT_COEFFICIENTS).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_coefficient_rows")
    )
    leaf = F.col("feature_index").isNull()
    malformed = (leaf & F.col("class_weights").isNull()) | (
        ~leaf & (F.col("threshold").isNull() | F.col("left_child").isNull() | F.col("right_child").isNull())
    )
    nodes = read_table(spark, tables_dir, TREE_NODES).groupBy("model_id").agg(
        F.count_distinct("tree_id").alias("n_trees"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(leaf).alias("n_leaves"),
        F.count_if(malformed).alias("_malformed"),
    )
    depth = _tree_paths(spark, tables_dir).groupBy("model_id").agg(
        F.max(F.size("path")).alias("max_depth"), F.count(F.lit(1)).alias("_reached")
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = (
        reg.join(coef, "model_id", "left")
        .join(nodes, "model_id", "left")
        .join(depth, "model_id", "left")
        .select(
            "model_id",
            "kind",
            F.size("feature_std").alias("n_features"),
            F.col("num_classes").alias("n_classes"),
            z("n_coefficient_rows").alias("n_coefficient_rows"),
            z("n_trees").alias("n_trees"),
            z("n_nodes").alias("n_nodes"),
            z("n_leaves").alias("n_leaves"),
            F.when(F.col("kind") != "logistic", F.col("max_depth")).cast("int").alias("max_depth"),
            z("_malformed").alias("_malformed"),
            z("_reached").alias("_reached"),
            z("num_trees").alias("_num_trees"),
        )
    )
    rows = collect_bounded(out, 10_000, "model_registry")
    broken = [
        r["model_id"]
        for r in rows
        if (r["kind"] == "logistic" and r["n_coefficient_rows"] < r["n_classes"])
        or (r["kind"] != "logistic" and _lacks_nodes(r))
    ]
    if broken:
        raise ValueError(f"stored models with missing parts: {broken}")
    return spark.createDataFrame(rows, out.schema).drop("_malformed", "_reached", "_num_trees")


def save_stored_models(spark: SparkSession, tables_dir: str, base: str, overwrite: bool = False) -> list[str]:
    """Write each stored model with its scaler and parameters to ``base/model_<id>``.

    A location that already exists fails unless ``overwrite``; saving again
    with ``overwrite`` leaves the same content.
    """
    reg = read_table(spark, tables_dir, MODEL_REGISTRY)
    ids = [r["model_id"] for r in collect_bounded(reg.select("model_id"), 10_000, "model_registry")]
    coef = read_table(spark, tables_dir, LOGIT_COEFFICIENTS).dropDuplicates(["model_id", "class_index"])
    nodes = read_table(spark, tables_dir, TREE_NODES)
    written = []
    for mid in sorted(ids):
        loc = f"{base.rstrip('/')}/model_{mid}"
        if not overwrite and try_read(spark, f"{loc}/registry") is not None:
            raise FileExistsError(f"{loc} already holds a saved model")
        write_table(reg.where(F.col("model_id") == mid), f"{loc}/registry", overwrite=overwrite)
        write_table(coef.where(F.col("model_id") == mid), f"{loc}/coefficients", overwrite=overwrite)
        write_table(nodes.where(F.col("model_id") == mid), f"{loc}/nodes", overwrite=overwrite)
        written.append(loc)
    return written


def read_saved_logistic(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Logistic parameters and scaler read back from saved model locations."""
    out = None
    for loc in locations:
        reg = spark.read.parquet(f"{loc}/registry").where(F.col("kind") == "logistic")
        coef = spark.read.parquet(f"{loc}/coefficients")
        one = coef.join(reg.select("model_id", "feature_std"), "model_id").select(
            "model_id", "class_index", "intercept", "coefficients", "feature_std"
        )
        out = one if out is None else out.unionByName(one)
    return out


def model_save(spark: SparkSession, tables_dir: str, base: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save every stored model and return the logistic parameters read back."""
    target = base or work_dir(spark, "model_save")
    return read_saved_logistic(spark, save_stored_models(spark, tables_dir, target, overwrite))


MODEL_SAVE_SQL = """
SELECT c.model_id, c.class_index, c.intercept, c.coefficients, r.feature_std
FROM (SELECT DISTINCT * FROM logit_coefficients) c JOIN model_registry r USING (model_id)
WHERE r.kind = 'logistic'
"""


# ----------------------------------------------------------------- drift


def scaler_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's fitted feature scales against the spread of later samples.

    One pass over current samples computes, for every model at once, the
    standard deviation of each feature over samples measured since the model
    was trained.
    """
    models = sc.registry_rows(spark, tables_dir)
    cur = complete_features(latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES)))
    aggs = []
    for m in models:
        recent = F.col("measured_at") >= F.lit(m["trained_at"])
        aggs.append(F.count_if(recent).alias(f"n_{m['model_id']}"))
        for j, name in enumerate(m["feature_names"]):
            aggs.append(F.stddev_samp(F.when(recent, F.col(name).cast("double"))).alias(f"s_{m['model_id']}_{j}"))
    wide = cur.agg(*aggs)
    rows = []
    for m in models:
        for j, name in enumerate(m["feature_names"]):
            stored = float(m["feature_std"][j])
            cur_sd = F.col(f"s_{m['model_id']}_{j}")
            rows.append(
                F.struct(
                    F.lit(m["model_id"]).cast("bigint").alias("model_id"),
                    F.lit(name).alias("feature"),
                    F.col(f"n_{m['model_id']}").alias("n_rows"),
                    F.lit(stored).alias("stored_std"),
                    cur_sd.alias("current_std"),
                    (cur_sd / F.lit(stored)).alias("ratio"),
                )
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _scaler_drift_sql() -> str:
    cond = " AND ".join(
        f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
        for c in FEATURES
    )
    feats = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
    return f"""
WITH cur AS (SELECT *, [{feats}] AS xs FROM wine_samples
             QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1),
k AS (SELECT * FROM cur WHERE {cond}),
mj AS (SELECT model_id, trained_at, feature_names, feature_std, unnest(range(1, 12)) AS j FROM model_registry)
SELECT mj.model_id, mj.feature_names[j] AS feature, count(k.xs) AS n_rows, mj.feature_std[j] AS stored_std,
       stddev_samp(k.xs[j]) AS current_std, stddev_samp(k.xs[j]) / mj.feature_std[j] AS ratio
FROM mj LEFT JOIN k ON k.measured_at >= mj.trained_at
GROUP BY mj.model_id, mj.feature_names, mj.feature_std, j
"""


SCALER_DRIFT_SQL = _scaler_drift_sql()


# ------------------------------------------------------- scoring jobs


def score_and_write_monthly(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_BATCH_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Score the current version of every complete sample and write by month.

    The write uses dynamic partition overwrite, so a rerun replaces exactly
    the months it covers and leaves other months alone.
    """
    out = out_dir or work_dir(spark, "score_and_write_monthly")
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    cur = complete_features(latest_per_sample(read_table(spark, tables_dir, WINE_SAMPLES)))
    cur = cur.withColumn("measured_month", utc_month("measured_at"))
    scored = sc.score_logistic(cur, params, ["sample_id", "measured_month", "quality"])
    (
        by_folder(scored, ["measured_month"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("measured_month")
        .parquet(out)
    )
    back = spark.read.schema(scored.schema).parquet(out)
    return back.select("sample_id", "measured_month", "quality", "prediction", "probability")


def _monthly_sql() -> str:
    cond = " AND ".join(
        f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
        for c in FEATURES
    )
    current = (
        "(SELECT *, CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS measured_month "
        "FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)"
    )
    src = f"(SELECT * FROM {current} WHERE {cond})"
    return f"WITH {_margin_sql(9002, src, 'sample_id, measured_month, quality')}\nSELECT * FROM s"


SCORE_AND_WRITE_MONTHLY_SQL = _monthly_sql()


def score_new_exports(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_BATCH_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Score the good lines of the unlabelled scoring exports with a stored model.

    Lines are parsed and quarantined as in ingestion; predictions are written
    one folder per input file (partitioned by ``file_path``).
    """
    out = out_dir or work_dir(spark, "score_new_exports")
    parsed = xp.ingest_exports(read_table(spark, tables_dir, CSV_LINES), f"{out}/parsed", role="scoring")
    good = xp.read_ingested(spark, parsed, "good")
    (params,) = sc.logistic_params(spark, tables_dir, [model_id])
    scored = sc.score_logistic(good, params, ["file_path", "line_no"])
    write_table(scored, f"{out}/predictions", partition_by=["file_path"])
    back = spark.read.schema(scored.schema).parquet(f"{out}/predictions")
    return back.select("file_path", F.col("line_no").cast("int"), "prediction", "probability")


def _new_exports_sql() -> str:
    src = f"(SELECT * FROM ({xp.INGEST_LAB_EXPORTS_SQL.strip()}) WHERE role = 'scoring')"
    return f"WITH {_margin_sql(9002, src, 'file_path, line_no')}\nSELECT * FROM s"


SCORE_NEW_EXPORTS_SQL = _new_exports_sql()
