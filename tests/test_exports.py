import os

import pytest

from cellar.plans import exports as xp
from oracle import assert_matches

CASES = [
    (xp.csv_scan, xp.CSV_SCAN_SQL),
    (xp.header_variants, xp.HEADER_VARIANTS_SQL),
    (xp.normalize_headers, xp.NORMALIZE_HEADERS_SQL),
    (xp.rename_columns, xp.RENAME_COLUMNS_SQL),
    (xp.malformed_line_report, xp.MALFORMED_LINE_REPORT_SQL),
    (xp.schema_drift_report, xp.SCHEMA_DRIFT_REPORT_SQL),
    (xp.ingest_lab_exports, xp.INGEST_LAB_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def test_load_train_validation(spark, sf001, sf0001, odd, scratch):
    for tables in (sf0001, sf001, os.path.join(os.path.dirname(sf001), "sf0.1"), odd):
        assert assert_matches(xp.load_train_validation(spark, tables), tables, xp.LOAD_TRAIN_VALIDATION_SQL) == 2
    # A role without files still has its row.
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    lines.where("file_path LIKE '%training_%'").write.parquet(f"{scratch}/csv_lines.parquet")
    rows = {r.role: r for r in xp.load_train_validation(spark, scratch).collect()}
    assert tuple(rows["validation"]) == ("validation", 0, 0, 0, None, None, False)
    assert rows["training"].non_empty and rows["training"].n_files > 0


def test_ingest_counts_add_up(spark, sf001, scratch):
    from cellar.sources.tables import read_table

    out = xp.ingest_exports(read_table(spark, sf001, "csv_lines"), f"{scratch}/ingest")
    counts = xp.ingest_counts(spark, out).collect()
    lines = read_table(spark, sf001, "csv_lines")
    n_files = lines.select("file_path").distinct().count()
    assert sum(r.n_good + r.n_bad + r.n_skipped for r in counts) == lines.count() - n_files
    bad = spark.read.parquet(out).where("outcome = 'bad'")
    assert bad.where("reason IS NULL OR text IS NULL").count() == 0
