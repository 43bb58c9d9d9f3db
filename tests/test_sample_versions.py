"""Versions, late grades, stale scores and explanations, against plain recomputation."""

import numpy as np

from cellar.functions import scoring as sc
from cellar.plans import model_insight, sample_versions
from cellar.sources.tables import read_table


def test_history_rebuilds_any_moment(spark, sf0001):
    rows = sample_versions.sample_history(spark, sf0001).select("sample_id", "loaded_at", "version_no", "valid_to", "is_current").collect()
    loads = {}
    for r in read_table(spark, sf0001, "wine_samples").select("sample_id", "loaded_at").distinct().collect():
        loads.setdefault(r.sample_id, []).append(r.loaded_at)
    expected = set()
    for sample, times in loads.items():
        times.sort()
        for i, (start, end) in enumerate(zip(times, [*times[1:], None], strict=True)):
            expected.add((sample, start, i + 1, end, end is None))
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_late_grades_only_add(spark, sf0001, scratch):
    found = sample_versions.backfill_late_grades(spark, sf0001, f"{scratch}/filled").collect()
    newest = {}
    for r in read_table(spark, sf0001, "wine_samples").select("sample_id", "loaded_at", "quality").collect():
        if r.sample_id not in newest or r.loaded_at > newest[r.sample_id][0]:
            newest[r.sample_id] = (r.loaded_at, r.quality)
    counts = {}
    for r in read_table(spark, sf0001, "scored_samples").select("model_id", "sample_id", "label").collect():
        now = newest.get(r.sample_id, (None, None))[1]
        now = r.label if now is None else now
        n = counts.setdefault(r.model_id, [0, 0, 0, 0])
        for k, holds in enumerate((True, r.label is not None, r.label is None and now is not None, None not in (r.label, now) and r.label != now)):
            n[k] += holds
    assert {r.model_id: [r.n_rows, r.n_labelled, r.n_filled, r.n_changed] for r in found} == counts


def test_second_rescoring_finds_nothing(spark, sf0001, scratch):
    uri = f"{scratch}/scores"
    first = sample_versions.rescore_stale_samples(spark, sf0001, scores_uri=uri)
    assert first.where("last_scored_at >= loaded_at").isEmpty() and not first.isEmpty()
    assert sample_versions.rescore_stale_samples(spark, sf0001, scores_uri=uri).isEmpty()


def test_contributions_add_up_to_the_margin(spark, sf0001):
    (params,) = sc.logistic_params(spark, sf0001, [9002])
    rows = {r.holdout_id: r for r in read_table(spark, sf0001, "holdout_samples").collect()}
    x = np.array([[float(r[f]) for f in params.feature_names] for r in rows.values()]) / np.array(params.feature_std)
    weights = np.array(params.coefficients)
    margins = dict(zip(rows, x @ weights.T + np.array(params.intercepts), strict=True))
    average = x.mean(axis=0) @ weights.T + np.array(params.intercepts)
    for r in model_insight.explain_predictions(spark, sf0001).collect():
        best, second = np.argsort(-margins[r.holdout_id], kind="stable")[:2]
        assert (r.prediction, r.runner_up) == (best, second)
        gap = margins[r.holdout_id][best] - margins[r.holdout_id][second] - (average[best] - average[second])
        assert abs(sum(r.contributions) - gap) < 1e-8
        assert r.top_feature == params.feature_names[int(np.argmax(r.contributions))]


def test_incomplete_samples_keep_their_values(spark, sf0001):
    found = {r.sample_id: r.filled_features for r in model_insight.score_incomplete_samples(spark, sf0001).collect()}
    names = sc.logistic_params(spark, sf0001, [9002])[0].feature_names
    newest = {}
    for r in read_table(spark, sf0001, "wine_samples").collect():
        if r.sample_id not in newest or r.loaded_at > newest[r.sample_id].loaded_at:
            newest[r.sample_id] = r
    gaps = {i: [f for f in names if r[f] is None or r[f] != r[f]] for i, r in newest.items()}
    assert found == {i: g for i, g in gaps.items() if g}
