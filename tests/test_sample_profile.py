import datetime as dt
import re

import numpy as np
import pytest

from cellar.functions.samples import FEATURES
from cellar.plans import sample_profile as sp
from oracle import assert_matches

CASES = [
    (sp.load_check, sp.LOAD_CHECK_SQL),
    (sp.missing_profile, sp.MISSING_PROFILE_SQL),
    (sp.missing_filter, sp.MISSING_FILTER_SQL),
    (sp.missing_profile_by_lab, sp.MISSING_PROFILE_BY_LAB_SQL),
    (sp.label_distribution, sp.LABEL_DISTRIBUTION_SQL),
    (sp.feature_summary, sp.FEATURE_SUMMARY_SQL),
    (sp.feature_summary_by_grade, sp.FEATURE_SUMMARY_BY_GRADE_SQL),
    (sp.feature_correlation, sp.FEATURE_CORRELATION_SQL),
    (sp.duplicate_measurements, sp.DUPLICATE_MEASUREMENTS_SQL),
    (sp.correction_audit, sp.CORRECTION_AUDIT_SQL),
    (sp.late_arrival_report, sp.LATE_ARRIVAL_REPORT_SQL),
    (sp.samples_by_winery, sp.SAMPLES_BY_WINERY_SQL),
    (sp.wine_type_counts, sp.WINE_TYPE_COUNTS_SQL),
    (sp.feature_drift_by_month, sp.FEATURE_DRIFT_BY_MONTH_SQL),
    (sp.holdout_training_overlap, sp.HOLDOUT_TRAINING_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql, tol=1e-7)
    assert_matches(job(spark, odd), odd, sql, tol=1e-7)


def test_holdout_overlap_found(spark, sf001, scratch):
    """Holdout rows copied from training measurements are all found."""
    import os

    from pyspark.sql import functions as F

    from cellar.functions.samples import FEATURES
    from cellar.sources.tables import read_table

    samples = read_table(spark, sf001, "wine_samples")
    holdout = read_table(spark, sf001, "holdout_samples")
    copied = (
        sp.current_samples(spark, sf001)
        .where(F.col("quality").isNotNull())
        .orderBy("sample_id")
        .limit(25)
        .select(
            (F.col("sample_id") + 10_000_000).alias("holdout_id"),
            F.lit("2025-Q1").alias("holdout_set"),
            *[F.col(c).cast("double").alias(c) for c in FEATURES],
            ((F.col("quality") + F.col("sample_id") % 2)).cast("int").alias("quality"),
        )
        .where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES))
    )
    tables = os.path.join(scratch, "tables")
    samples.write.parquet(os.path.join(tables, "wine_samples.parquet"))
    holdout.unionByName(copied).write.parquet(os.path.join(tables, "holdout_samples.parquet"))
    n = assert_matches(sp.holdout_training_overlap(spark, tables), tables, sp.HOLDOUT_TRAINING_OVERLAP_SQL)
    assert n >= copied.count()
    rows = sp.holdout_training_overlap(spark, tables).collect()
    assert any(r.n_same_grade > 0 for r in rows) and any(r.n_other_grade > 0 for r in rows)


@pytest.mark.parametrize("n", [0, 1, 30])
def test_correlation_of_few_and_no_samples(spark, scratch, n):
    values = np.random.default_rng(3).normal(10, 1, (n, 12))
    values[:, 11] = np.arange(n) % 5 + 3
    loaded = dt.datetime(2025, 1, 1)
    rows = [(i, loaded, *map(float, v[:11]), int(v[11])) for i, v in enumerate(values)]
    rows += [(100, loaded, None, *[1.0] * 10, 5), (101, loaded, float("nan"), *[1.0] * 10, 5), (102, loaded, *[1.0] * 11, None)]
    schema = "sample_id long, loaded_at timestamp, " + ", ".join(f"{c} double" for c in FEATURES) + ", quality int"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{scratch}/wine_samples.parquet")
    cols = [*FEATURES, "quality"]
    found = {(r.column_a, r.column_b): r for r in sp.feature_correlation(spark, scratch).collect()}
    assert list(found) == [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    for (a, b), r in found.items():
        i, j = cols.index(a), cols.index(b)
        assert r.n_rows == n
        if n < 2:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(values[:, i], values[:, j])[0, 1], rel=1e-9)


def test_correlation_is_compiled(spark, sf001, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is not known before the query runs
    try:
        sp.feature_correlation(spark, sf001).select("correlation").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)]
    assert sizes and 0 < min(sizes) and max(sizes) < 8000  # Java leaves longer methods uncompiled
