"""Physical-plan properties the jobs rely on to scale."""

import pytest

from cellar.plans import sample_profile, stored_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_latest_version_is_limited_before_the_shuffle(spark, sf001):
    df = sample_profile.current_samples(spark, sf001).select("sample_id", "quality")
    plan = _plan(df)
    # A partial group limit on the map side, below the exchange, and a final one after it.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_stored_model_scoring_has_no_python_or_join(spark, sf001):
    for job in (stored_models.batch_score, stored_models.score_with_random_forest):
        plan = _plan(job(spark, sf001))
        assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan
