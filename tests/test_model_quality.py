import pytest


def test_hand_made_f1(spark):
    from cellar.functions import metrics

    # Class 7 is never predicted and class 8 is only predicted.
    df = spark.createDataFrame(
        [(5, 5.0), (5, 5.0), (5, 6.0), (6, 6.0), (6, 5.0), (7, 6.0), (7, 8.0), (6, 6.0)], "label int, prediction double"
    )
    assert abs(metrics.weighted_f1_value(df) - 13 / 28) < 1e-12
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    ev = MulticlassClassificationEvaluator(metricName="f1")
    assert abs(ev.evaluate(df.selectExpr("cast(label as double) label", "prediction")) - 13 / 28) < 1e-12


def _f1_brute(cells):
    """Weighted F1 from (label, prediction, weight) triples, by the definition."""
    n, m, tp = {}, {}, {}
    total = 0
    for lab, pred, w in cells:
        n[lab] = n.get(lab, 0) + w
        m[pred] = m.get(pred, 0) + w
        if lab == pred:
            tp[lab] = tp.get(lab, 0) + w
        total += w
    return sum(n[c] * 2 * tp.get(c, 0) / (n[c] + m.get(c, 0)) for c in n) / total
