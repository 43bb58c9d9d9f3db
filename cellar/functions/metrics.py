"""Classification metrics as DataFrame aggregations.

Everything starts from the confusion counts ``(keys, label, prediction) ->
n_rows``.  That first aggregation is the only pass over the scored rows; it is
partially aggregated on the map side, so a hot model or winery never moves
more than one row per (task, key, label, prediction) through the shuffle.
Per-class and weighted figures are then computed from the small confusion
table.

Weighted F1 follows the project's definition: for class ``c`` with ``n_c``
rows labelled ``c``, ``m_c`` rows predicted ``c`` and ``tp_c`` rows both,
``F1_c = 2 tp_c / (n_c + m_c)`` and the weighted F1 is
``sum_c n_c F1_c / N`` over classes with ``n_c > 0``.  A class that is only
predicted has no weight; one that is never predicted scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    df: DataFrame,
    keys: list[str],
    label: str = "label",
    prediction: str = "prediction",
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Rows counted by (keys, label, prediction) as INT classes.

    Unlabelled rows are left out unless ``keep_unlabelled``, in which case
    they form cells with a NULL label (``class_counts`` ignores those).
    """
    rows = df if keep_unlabelled else df.where(F.col(label).isNotNull())
    return (
        rows.groupBy(
            *keys,
            F.col(label).cast("int").alias("label"),
            F.col(prediction).cast("int").alias("prediction"),
        )
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def class_counts(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, class): support n_c, predicted m_c and true positives tp_c.

    Every confusion cell contributes to its label's support and to its
    prediction's predicted count, so one explode and one aggregation suffice.
    """
    n = F.col("n_rows")
    both = F.array(
        F.struct(
            F.col("label").alias("class"),
            n.alias("support"),
            F.lit(0).cast("bigint").alias("predicted"),
            F.when(F.col("label") == F.col("prediction"), n).otherwise(F.lit(0).cast("bigint")).alias("tp"),
        ),
        F.struct(
            F.col("prediction").alias("class"),
            F.lit(0).cast("bigint").alias("support"),
            n.alias("predicted"),
            F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    labelled = confusion.where(F.col("label").isNotNull())
    cells = labelled.select(*keys, F.explode(both).alias("c")).select(*keys, "c.*")
    return cells.groupBy(*keys, "class").agg(
        F.sum("support").alias("support"),
        F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("true_positives"),
    )


def _f1(tp: Column, n: Column, m: Column) -> Column:
    return F.lit(2.0) * tp / (n + m)


def per_class_metrics(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Precision, recall and F1 per class (0 where undefined)."""
    cc = class_counts(confusion, keys)
    tp, n, m = F.col("true_positives"), F.col("support"), F.col("predicted")
    return cc.select(
        *keys,
        "class",
        "support",
        "predicted",
        "true_positives",
        F.when(m > 0, tp / m).otherwise(F.lit(0.0)).alias("precision"),
        F.when(n > 0, tp / n).otherwise(F.lit(0.0)).alias("recall"),
        _f1(tp, n, m).alias("f1"),
    )


def weighted_summary(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n_rows, n_correct, accuracy and weighted precision/recall/F1."""
    cc = class_counts(confusion, keys)
    tp, n, m = F.col("true_positives"), F.col("support"), F.col("predicted")
    weighted = cc.groupBy(*keys).agg(
        F.sum(n).alias("n_rows"),
        F.sum(tp).alias("n_correct"),
        F.sum(F.when(n > 0, n * _f1(tp, n, m))).alias("_f1_mass"),
        F.sum(F.when(n > 0, n * F.when(m > 0, tp / m).otherwise(F.lit(0.0)))).alias("_precision_mass"),
    )
    total = F.col("n_rows")
    return weighted.select(
        *keys,
        "n_rows",
        "n_correct",
        (F.col("n_correct") / total).alias("accuracy"),
        (F.col("_precision_mass") / total).alias("weighted_precision"),
        (F.col("n_correct") / total).alias("weighted_recall"),
        (F.col("_f1_mass") / total).alias("weighted_f1"),
    ).where(total > 0)


def weighted_f1_by(
    df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Shortcut: weighted summary straight from scored rows."""
    return weighted_summary(confusion_counts(df, keys, label, prediction), keys)


def weighted_f1_value(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Weighted F1 of a whole scored table as a Python float (one small job)."""
    row = weighted_f1_by(df, [], label, prediction).select("weighted_f1").first()
    if row is None:
        raise ValueError("cannot score an empty table")
    return float(row[0])


def majority_f1_value(df: DataFrame, label: str = "label") -> float:
    """Weighted F1 of always predicting the most common label."""
    counts = df.groupBy(label).count()
    top = counts.orderBy(F.col("count").desc(), F.col(label)).first()
    if top is None:
        raise ValueError("cannot score an empty table")
    total = counts.agg(F.sum("count")).first()[0]
    n_top = top["count"]
    # Only the majority class has tp > 0: F1 = 2 n / (n + N), weight n / N.
    return float((n_top / total) * (2.0 * n_top / (n_top + total)))
