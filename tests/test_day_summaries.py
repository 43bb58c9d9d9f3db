"""Day summaries against exact figures of the same samples."""

import datetime as dt
import os
from collections import defaultdict
from math import isnan

import pytest
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES
from cellar.plans import day_summaries as ds


def values_by(rows, period):
    found = defaultdict(list)
    for r in {(r.sample_id, r.loaded_at): r for r in rows}.values():
        for name in FEATURES:
            value = r[name]
            found[name, period(r.loaded_at)].append(None if value is None or isnan(value) else float(value))
    return found


def check(found, expected):
    assert set(found) == set(expected)
    for key, row in found.items():
        values = [v for v in expected[key] if v is not None]
        n = len(values)
        assert (row.n_deliveries, row.n_missing) == (len(expected[key]), len(expected[key]) - n)
        assert abs(row.approx_distinct - len(set(values))) <= max(3, 0.1 * len(set(values)))
        if not values:
            assert row.min_value is row.max_value is row.median is row.p95 is None and row.approx_distinct == 0
            continue
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for p, at in ((0.5, row.median), (0.95, row.p95)):
            assert at in values
            assert sum(v <= at for v in values) >= (p - 0.02) * n and sum(v >= at for v in values) >= (0.98 - p) * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quarters_match_exact_figures(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{tables}/wine_samples.parquet").collect()
    expected = values_by(rows, lambda at: dt.date(at.year, at.month - (at.month - 1) % 3, 1))
    check({(r.feature, r.quarter): r for r in ds.merged_feature_profile(spark, tables).collect()}, expected)


def test_new_day_leaves_others_alone(spark, sf0001, scratch):
    samples = spark.read.parquet(f"{sf0001}/wine_samples.parquet")
    day = samples.orderBy(F.desc("loaded_at")).first().loaded_at.date()
    target = f"{scratch}/summaries"
    ds.store_summaries(samples, target, last_day=day - dt.timedelta(days=1))
    written = {path: os.stat(os.path.join(target, path)).st_mtime_ns for path in os.listdir(target) if path.startswith("load_day")}
    ds.store_summaries(samples, target, first_day=day, last_day=day)
    now = {path: os.stat(os.path.join(target, path)).st_mtime_ns for path in os.listdir(target) if path.startswith("load_day")}
    assert set(now) - set(written) == {f"load_day={day}"} and written.items() <= now.items()
    # A range that is no calendar period, over old and new days.
    first = day - dt.timedelta(days=40)
    found = ds.profile(ds.read_summaries(spark, target).where(F.col("load_day") >= first), F.lit(0).alias("all")).collect()
    rows = [r for r in samples.collect() if r.loaded_at.date() >= first]
    check({(r.feature, 0): r for r in found}, values_by(rows, lambda _: 0))


def test_period_without_values(spark, sf0001, scratch):
    samples = spark.read.parquet(f"{sf0001}/wine_samples.parquet").withColumn("pH", F.lit(float("nan")))
    ds.store_summaries(samples, f"{scratch}/s")
    row = ds.profile(ds.read_summaries(spark, f"{scratch}/s"), F.lit(0).alias("all")).where("feature = 'pH'").first()
    assert row.n_missing == row.n_deliveries > 0 and row.median is None and row.approx_distinct == 0
