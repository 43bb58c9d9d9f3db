"""Grade classifiers and what can be read out of them once fitted.

Classes are the raw grade indices (no re-indexing), so ``prediction`` is the
grade itself and ``probability[k]`` belongs to grade ``k``; grades 3 to 8
give nine classes, 0 to 8.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.features import SCALED_VECTOR

LABEL = "label"


def logistic(max_iter: int = 100, reg_param: float = 0.0, elastic_net: float = 0.0, tol: float = 1e-6) -> LogisticRegression:
    """Multinomial logistic regression, unregularised by default."""
    return LogisticRegression(
        featuresCol=SCALED_VECTOR,
        labelCol=LABEL,
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=SCALED_VECTOR, labelCol=LABEL, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed
    )


def random_forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=SCALED_VECTOR,
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


CLASSIFIERS = {"logistic": logistic, "tree": decision_tree, "forest": random_forest}


def logistic_coefficients(spark: SparkSession, lr_model) -> DataFrame:
    """One row per class index: intercept and coefficients on scaled features."""
    matrix = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    rows = [(k, float(intercepts[k]), [float(x) for x in matrix[k]]) for k in range(matrix.shape[0])]
    return spark.createDataFrame(rows, "class_index int, intercept double, coefficients array<double>")


def tree_nodes(spark: SparkSession, tree_model, path: str) -> DataFrame:
    """Nodes of a fitted tree or forest, read from the model's saved form.

    Spark numbers nodes in pre-order from 0 at the root.  Leaves carry the
    per-class training weights that reached them; continuous splits send
    ``value <= threshold`` left.  Returns ``tree_id`` (0 for a single tree),
    ``node_id``, ``feature_index``, ``threshold``, ``left_child``,
    ``right_child`` and ``class_weights``.
    """
    tree_model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        data = data.withColumn("tree_id", F.lit(0))
    leaf = F.col("leftChild") < 0
    return data.select(
        F.col("tree_id").cast("int"),
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(leaf, F.col("impurityStats")).alias("class_weights"),
    )
