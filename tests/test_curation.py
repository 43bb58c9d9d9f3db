import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES
from cellar.plans import curation as cu
from cellar.sources.tables import read_table
from oracle import assert_matches


@pytest.mark.parametrize(
    "job,sql",
    [
        (cu.validate_samples, cu.VALIDATE_SAMPLES_SQL),
        (cu.upsert_sample_corrections, cu.UPSERT_SAMPLE_CORRECTIONS_SQL),
        (cu.uri_io, cu.URI_IO_SQL),
        (cu.assemble_features, cu.ASSEMBLE_FEATURES_SQL),
        (cu.scale_features, cu.SCALE_FEATURES_SQL),
        (cu.feature_chain, cu.FEATURE_CHAIN_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql, tol=1e-7)
    assert_matches(job(spark, odd), odd, sql, tol=1e-7)


def test_upsert_batches_and_rerun(spark, sf001, scratch):
    log = read_table(spark, sf001, "wine_samples")
    cut = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    one = f"{scratch}/one"
    batched = f"{scratch}/batched"
    whole = cu.merge_deliveries(spark, one, log)
    cu.merge_deliveries(spark, batched, log.where(F.col("loaded_at") < F.lit(cut)))
    cu.merge_deliveries(spark, batched, log.where(F.col("loaded_at") >= F.lit(cut)))
    again = cu.merge_deliveries(spark, batched, log)
    a = sorted(map(tuple, whole.fillna(-1).collect()), key=repr)
    b = sorted(map(tuple, again.fillna(-1).collect()), key=repr)
    assert len(a) == log.select("sample_id").distinct().count()
    assert a == b
    assert cu.completed_merges(spark, batched).count() == 2


def test_uri_io_refuses_existing(spark, sf0001, scratch):
    uri = f"file://{scratch}/samples"
    cu.uri_io(spark, sf0001, uri)
    with pytest.raises(Exception):
        cu.uri_io(spark, sf0001, uri)
    assert cu.uri_io(spark, sf0001, uri, overwrite=True).count() == read_table(spark, sf0001, "wine_samples").count()


def test_assemble_error_mode_fails(spark, sf0001):
    from cellar.operators.features import assemble

    df = read_table(spark, sf0001, "wine_samples")
    with pytest.raises(ValueError):
        assemble(df, handle_invalid="error")
    out, n_invalid = assemble(df, handle_invalid="skip", keep=["sample_id"])
    assert n_invalid > 0 and out.count() + n_invalid == df.count()


def test_scaler_constant_feature(spark):
    from cellar.operators.features import fit_scaling, scaled_array

    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "id int, a double, b double")
    rows = scaled_array(fit_scaling(df, ["a", "b"]), df, ["id"]).orderBy("id").collect()
    assert [r.features for r in rows] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_upsert_keeps_late_and_simultaneous_deliveries(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "wine_samples").where("sample_id % 10 = 3")
    first = log.agg(F.min("loaded_at")).first()[0]
    log = log.withColumn("loaded_at", F.when(F.col("sample_id") % 20 == 3, F.lit(first)).otherwise(F.col("loaded_at")))
    whole = cu.merge_deliveries(spark, f"{scratch}/whole", log)
    cu.merge_deliveries(spark, f"{scratch}/parts", log.where("sample_id % 3 = 1"))
    parts = cu.merge_deliveries(spark, f"{scratch}/parts", log.where("sample_id % 3 <> 1"))
    columns = ["sample_id", "loaded_at", "n_deliveries", "first_loaded_at"]
    assert whole.count() > 20
    assert sorted(map(tuple, parts.select(columns).collect())) == sorted(map(tuple, whole.select(columns).collect()))


def as_rows(table):
    return sorted(map(tuple, table.fillna(-1).collect()), key=repr)


def test_copies_split_over_batches_are_added(spark, odd, scratch):
    log = read_table(spark, odd, "wine_samples")
    whole = as_rows(cu.merge_deliveries(spark, f"{scratch}/whole", log))
    # Copies of one delivery fall into different batches, which are ordered by load time otherwise.
    order = Window.orderBy("loaded_at", "sample_id")
    parts = log.withColumn("part", F.ntile(3).over(order)).cache()
    twice = parts.where("part = 1").orderBy(F.desc("loaded_at")).limit(5).withColumn("part", F.lit(2))
    extended = parts.unionByName(twice)
    expected = as_rows(cu.merge_deliveries(spark, f"{scratch}/extended", extended.drop("part")))
    assert expected != whole
    for part in (1, 2, 2, 3, 1):
        found = cu.merge_deliveries(spark, f"{scratch}/parts", extended.where(F.col("part") == part).drop("part"), batch_id=f"part {part}")
    assert as_rows(found) == expected
    assert cu.completed_merges(spark, f"{scratch}/parts").count() == 3


def test_only_touched_buckets_are_written(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "wine_samples")
    cu.merge_deliveries(spark, scratch, log)
    one = log.limit(1).withColumn("loaded_at", F.lit(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))).withColumn("quality", F.lit(0))
    found = cu.merge_deliveries(spark, scratch, one)
    assert len([name for name in os.listdir(f"{scratch}/rows/version=2") if name.startswith("bucket=")]) == 1
    assert found.count() == log.select("sample_id").distinct().count() and found.where("quality = 0").count() == 1


def test_merge_that_stopped_halfway_does_not_count(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "wine_samples")
    first, second = log.where("sample_id % 2 = 0"), log.where("sample_id % 2 = 1")
    before = as_rows(cu.merge_deliveries(spark, scratch, first))
    # Rows of a second version without its record, as a lost driver leaves them.
    spark.read.parquet(f"{scratch}/rows/version=1").withColumn("quality", F.lit(0)).write.partitionBy("bucket").parquet(f"{scratch}/rows/version=2")
    assert as_rows(cu.merge_deliveries(spark, scratch, first)) == before
    assert as_rows(cu.merge_deliveries(spark, scratch, second)) == as_rows(cu.merge_deliveries(spark, f"{scratch}/whole", log))


def first_reason(r, holdout):
    """Why a sample cannot be trained on, written out."""
    values = [r[f] for f in FEATURES]
    if r.quality is None or any(v is None or v != v for v in values):
        return "incomplete"
    plausible = min(values) >= 0 and r.pH <= 14 and 0.9 <= r.density <= 1.1 and 0 < r.alcohol <= 25
    if not plausible or r.free_sulfur_dioxide > r.total_sulfur_dioxide:
        return "implausible"
    return "in_holdout" if tuple(values) in holdout else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_training_table(spark, request, scratch, tables):
    tables = request.getfixturevalue(tables)
    newest = {}
    for r in read_table(spark, tables, "wine_samples").collect():
        if r.sample_id not in newest or newest[r.sample_id].loaded_at < r.loaded_at:
            newest[r.sample_id] = r
    holdout = {tuple(r[f] for f in FEATURES) for r in read_table(spark, tables, "holdout_samples").collect()}
    reasons = {i: first_reason(r, holdout) for i, r in newest.items()}
    same = defaultdict(list)
    for i, r in newest.items():
        if reasons[i] is None:
            same[tuple(r[f] for f in FEATURES)].append(r)
    expected = {}
    for values, rows in same.items():
        grades = Counter(r.quality for r in rows)
        label = max(grades, key=lambda g: (grades[g], -g))
        expected[min(r.sample_id for r in rows)] = (*values, label, len(rows), grades[label])
    found = cu.build_training_table(spark, tables, report_path=f"{scratch}/report").collect()
    assert {r.sample_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    left_out = {r.reason: r.n_samples for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert left_out == Counter(reason for reason in reasons.values() if reason)
