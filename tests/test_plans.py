"""The physical plans have the shape the design relies on."""

import pytest

from cinerank.plans import factor_model, ingest, statistics
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_top_k_is_limited_before_the_shuffle(spark, data):
    p = plan(statistics.genre_top_by_score(spark, data))
    assert "WindowGroupLimit" in p


def test_statistics_stay_in_the_jvm(spark, data):
    for df in (statistics.rating_counts(spark, data), statistics.genre_top_by_name(spark, data),
               ingest.validate_rating_records(spark, data)):
        p = plan(df)
        assert "PythonEval" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_genre_matching_needs_no_join(spark, data):
    p = plan(statistics.genre_matches(spark, data))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_scans_read_only_needed_columns(spark, data):
    p = plan(factor_model.predict_from_factors(spark, data))
    assert "ReadSchema: struct<uid:bigint,mid:bigint,score:double>" in p
    assert "rated_at" not in p


def test_statistics_aggregate_before_the_title_join(spark, data):
    o = optimized(statistics.rating_counts(spark, data))
    # the join's left input is the per-movie aggregate, not the ratings
    join_at = o.find("Join LeftOuter")
    assert join_at >= 0 and "Aggregate" in o[join_at:]


def test_mean_lookup_limits_before_joining_requests(spark, data):
    from cinerank.plans import serving

    p = plan(serving.lookup_movies_at_avg(spark, data))
    assert "WindowGroupLimit" in p
    # the only window is keyed by the requested mean, not by the request id
    assert "Window [" not in p or "req_id" not in p.split("Window [", 1)[1].split("\n", 1)[0]


def test_factor_top_k_scores_block_pairs_without_products(spark, data):
    p = plan(factor_model.user_top_k_from_factors(spark, data))
    assert "FlatMapCoGroupsInPandas" in p
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_answering_requests_scans_the_ratings_at_most_three_times(spark, data):
    from cinerank.plans import serving

    p = plan(serving.answer_api_requests(spark, data))
    assert p.count("rating_log.parquet") <= 2  # and once for the per-movie aggregate
