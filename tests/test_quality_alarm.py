"""Alarms about stored models against a plain day-by-day sum."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cellar.streaming import quality_alarm as qa

SCHEMA = "score_id long, model_id long, label int, prediction double, scored_at timestamp"
START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def expected(rows):
    days = defaultdict(lambda: [0, 0])
    for model, label, prediction, when in rows:
        if label is not None:
            days[model, when.date()][0] += 1
            days[model, when.date()][1] += label != prediction
    found = {}
    for model in {m for m, _ in days}:
        mine = sorted((day, *counts) for (m, day), counts in days.items() if m == model)
        end = mine[0][0] + dt.timedelta(days=90)
        base = sum(w for day, _, w in mine if day < end) / sum(n for day, n, _ in mine if day < end)
        score, armed = 0.0, True
        for day, n, wrong in mine:
            if day >= end:
                score = max(0.0, score + wrong - n * (base + 0.05))
                armed |= score == 0
                found[model, day] = (n, wrong, pytest.approx(score, abs=1e-6), armed and score > 30)
                armed &= score <= 30
    return found


def as_found(df):
    return {(r.model_id, r.day): (r.n_rows, r.n_wrong, r.drop_score, r.is_alarm) for r in df.collect()}


def test_matches_daily_sums(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/scored_samples.parquet").collect()
    assert as_found(qa.model_quality_alarm(spark, sf001)) == expected((r.model_id, r.label, r.prediction, r.scored_at) for r in rows)


def test_planted_drops_are_reported_once(spark, scratch):
    random = np.random.default_rng(2)
    rows = []
    for day in range(400):
        for model, bad in ((1, 150 <= day < 157 or 300 <= day < 330), (2, False)):
            for _ in range(20):
                wrong = random.uniform() < (0.6 if bad else 0.1)
                rows.append((len(rows), model, None if random.uniform() < 0.05 else 5 + wrong, 5.0, START + dt.timedelta(days=day)))
    whole = expected((r[1], r[2], r[3], r[4]) for r in rows)
    assert sum(alarm for *_, alarm in whole.values()) == 2
    # Files arrive in any order, a tenth of each month only with the last file, and the job stops after each.
    parts = [[r for r in rows if r[0] % 10 and r[0] * 6 // len(rows) == part] for part in (2, 0, 1, 3, 5, 4)] + [[r for r in rows if r[0] % 10 == 0]]
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/scored_samples.parquet")
        found = as_found(qa.model_quality_alarm(spark, scratch, f"{scratch}/target", f"{scratch}/checkpoint"))
    assert found == whole
    assert as_found(qa.model_quality_alarm(spark, scratch, f"{scratch}/target", f"{scratch}/checkpoint")) == whole
    alarms = [(r.model_id, r.day) for r in spark.read.parquet(f"{scratch}/target/alarms").collect()]
    told = {(model, day.month if day.year == 2024 else 13) for model, day in alarms}
    assert len(alarms) == len(told) == 2 and {model for model, _ in told} == {1}


def test_days_are_not_written_by_a_single_task(spark, scratch):
    """Made-up scores of 40 models: their days are spread over several files."""
    rows = [(k, k % 40, 5, 5.0, START + dt.timedelta(days=k // 40)) for k in range(400)]
    stream = f"{scratch}/tables/scored_samples.parquet"
    spark.createDataFrame(rows, SCHEMA).write.parquet(stream)
    qa.model_quality_alarm(spark, f"{scratch}/tables", f"{scratch}/target", f"{scratch}/checkpoint")
    days = spark.read.parquet(f"{scratch}/target/days")
    assert days.count() == 400 and len(days.inputFiles()) > 1
