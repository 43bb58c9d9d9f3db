import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellar.plans import sample_profile as sp
from cellar.streaming import jobs as st
from cellar.sources.tables import read_table
from oracle import assert_matches


def test_incremental_ingest(spark, sf001):
    assert_matches(st.incremental_sample_ingest(spark, sf001), sf001, st.INCREMENTAL_SAMPLE_INGEST_SQL)


def test_score_samples(spark, sf001, scratch):
    out = st.streaming_score_samples(spark, sf001, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert_matches(out, sf001, st.STREAMING_SCORE_SAMPLES_SQL, tol=1e-7)
    assert st.unscored_count(spark, f"{scratch}/t") > 0


def test_scoring_reads_only_what_it_needs(spark, sf0001, scratch, monkeypatch):
    read, new_deliveries = [], st.new_deliveries

    def noted(batch, *args):
        read.append(set(batch.columns))
        return new_deliveries(batch, *args)

    monkeypatch.setattr(st, "new_deliveries", noted)
    st.streaming_score_samples(spark, sf0001, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert read and all(columns == {*st.DELIVERY_KEY, *st.FEATURES} for columns in read)


def test_missing_profile_matches_batch(spark, sf001):
    assert_matches(st.streaming_missing_profile(spark, sf001), sf001, sp.MISSING_PROFILE_SQL)


def test_windowed_f1(spark, sf001):
    assert_matches(st.streaming_windowed_f1(spark, sf001), sf001, st.STREAMING_WINDOWED_F1_SQL)


def test_grade_counts(spark, sf001):
    assert_matches(st.streaming_grade_counts(spark, sf001), sf001, st.STREAMING_GRADE_COUNTS_SQL)


def bounds_per_day(spark, tables):
    """Per measurement day: the distinct deliveries, and those on time beyond doubt by load time."""
    rows = read_table(spark, tables, "wine_samples").select("sample_id", "loaded_at", "measured_at").distinct().collect()
    distinct, on_time = Counter(), Counter()
    newest, waiting = None, []
    for r in sorted(rows, key=lambda r: r.loaded_at):
        if waiting and waiting[-1].loaded_at < r.loaded_at:
            newest = max([w.measured_at for w in waiting] + ([newest] if newest else []))
            waiting = []
        waiting.append(r)
        distinct[r.measured_at.date()] += 1
        on_time[r.measured_at.date()] += newest is None or r.measured_at >= newest - dt.timedelta(days=7)
    return distinct, on_time


def check_late(rows, distinct, on_time):
    assert {r.day for r in rows} >= {day for day, n in on_time.items() if n}
    for r in rows:
        assert max(1, on_time[r.day]) <= r.n_counted <= distinct[r.day] == r.n_counted + r.n_dropped


def test_late_measurements_laws(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = st.streaming_late_measurements(spark, tables).collect()
        check_late(rows, *bounds_per_day(spark, tables))
    assert sum(r.n_dropped for r in st.streaming_late_measurements(spark, sf001).collect()) > 0


def test_order_of_files_changes_nothing(spark, sf001, scratch):
    """Files come newest first, overlap, and the job stops after each."""
    whole = sorted(st.streaming_late_measurements(spark, sf001).collect())
    src = read_table(spark, sf001, "wine_samples")
    folder = f"{scratch}/samples"
    tables = _tables_with({"wine_samples": folder})
    late = dict(target=f"{scratch}/lt", checkpoint=f"{scratch}/lt_ckpt", max_files_per_trigger=1)
    ingest = dict(target=f"{scratch}/in", checkpoint=f"{scratch}/in_ckpt", max_files_per_trigger=1)
    for low, high in (("2025-06-01", "2027-01-01"), ("2024-09-01", "2025-07-01"), ("2024-01-01", "2024-10-01")):
        src.where(f"loaded_at >= '{low}' AND loaded_at < '{high}'").repartition(2).write.mode("append").parquet(folder)
        rows = st.streaming_late_measurements(spark, tables, **late).collect()
        ingested = st.incremental_sample_ingest(spark, tables, **ingest)
    assert sorted(rows) == whole
    check_late(rows, *bounds_per_day(spark, sf001))
    assert_matches(ingested, sf001, st.INCREMENTAL_SAMPLE_INGEST_SQL)


@pytest.fixture()
def split_deliveries(spark, sf001, scratch):
    """The delivery table written as two loads into one folder, by load time."""
    src = read_table(spark, sf001, "wine_samples")
    cut = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
    folder = f"{scratch}/deliveries"
    first = src.where(F.col("loaded_at") < F.lit(cut))
    second = src.where(F.col("loaded_at") >= F.lit(cut))
    return folder, first, second


def _table_dir(folder):
    """A tables folder whose wine_samples is the streamed folder."""
    import os

    base = os.path.dirname(folder)
    os.symlink(folder, os.path.join(base, "wine_samples.parquet"))
    return base


def test_restart_resumes_without_loss_or_doubling(spark, sf001, split_deliveries, scratch):
    folder, first, second = split_deliveries
    first.write.parquet(folder)
    tables = _table_dir(folder)
    kw = dict(target=f"{scratch}/ingest", checkpoint=f"{scratch}/ingest_ckpt")
    st.incremental_sample_ingest(spark, tables, **kw)
    st.incremental_sample_ingest(spark, tables, **kw)  # nothing new: no change
    second.write.mode("append").parquet(folder)
    out = st.incremental_sample_ingest(spark, tables, **kw)
    assert_matches(out, sf001, st.INCREMENTAL_SAMPLE_INGEST_SQL)


def test_grade_counts_restart(spark, sf001, split_deliveries, scratch):
    folder, first, second = split_deliveries
    first.write.parquet(folder)
    tables = _table_dir(folder)
    kw = dict(target=f"{scratch}/grades", checkpoint=f"{scratch}/grades_ckpt")
    st.streaming_grade_counts(spark, tables, **kw)
    second.write.mode("append").parquet(folder)
    out = st.streaming_grade_counts(spark, tables, **kw)
    assert_matches(out, sf001, st.STREAMING_GRADE_COUNTS_SQL)


def _two_loads(spark, tables_dir, name, time_col, cut, folder):
    src = read_table(spark, tables_dir, name)
    first = src.where(F.col(time_col) < F.lit(cut))
    second = src.where(F.col(time_col) >= F.lit(cut))
    return first, second


def _tables_with(folder_by_name):
    """A tables folder whose named tables are symlinks to the given folders."""
    import os
    import tempfile

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, folder in folder_by_name.items():
        os.symlink(folder, os.path.join(base, f"{name}.parquet"))
    return base


def test_windowed_f1_and_missing_profile_restart(spark, sf001, scratch):
    cut = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    scored_dir, samples_dir = f"{scratch}/scored", f"{scratch}/samples"
    s1, s2 = _two_loads(spark, sf001, "scored_samples", "scored_at", cut, scored_dir)
    w1, w2 = _two_loads(spark, sf001, "wine_samples", "loaded_at", cut, samples_dir)
    s1.write.parquet(scored_dir)
    w1.write.parquet(samples_dir)
    tables = _tables_with({"scored_samples": scored_dir, "wine_samples": samples_dir})
    f1 = dict(target=f"{scratch}/f1", checkpoint=f"{scratch}/f1_ckpt")
    mp = dict(target=f"{scratch}/mp", checkpoint=f"{scratch}/mp_ckpt")
    st.streaming_windowed_f1(spark, tables, **f1)
    st.streaming_missing_profile(spark, tables, **mp)
    s2.write.mode("append").parquet(scored_dir)
    w2.write.mode("append").parquet(samples_dir)
    assert_matches(st.streaming_windowed_f1(spark, tables, **f1), sf001, st.STREAMING_WINDOWED_F1_SQL)
    assert_matches(st.streaming_missing_profile(spark, tables, **mp), sf001, sp.MISSING_PROFILE_SQL)


def test_score_samples_restart_is_exactly_once(spark, sf001, scratch):
    cut = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    samples_dir = f"{scratch}/samples"
    w1, w2 = _two_loads(spark, sf001, "wine_samples", "loaded_at", cut, samples_dir)
    w1.write.parquet(samples_dir)
    # The stored model tables stay where they are; only the deliveries stream.
    import os

    tables = _tables_with({"wine_samples": samples_dir})
    for t in ("model_registry", "logit_coefficients"):
        os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(tables, f"{t}.parquet"))
    kw = dict(target=f"{scratch}/sc", checkpoint=f"{scratch}/sc_ckpt")
    st.streaming_score_samples(spark, tables, **kw)
    w2.write.mode("append").parquet(samples_dir)
    out = st.streaming_score_samples(spark, tables, **kw)
    assert_matches(out, sf001, st.STREAMING_SCORE_SAMPLES_SQL, tol=1e-7)
