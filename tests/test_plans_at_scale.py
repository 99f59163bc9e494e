"""Test the physical plan properties that jobs need in order to scale to large, skewed inputs."""

import re

import pytest

from stallwatch.queries.catalog import QUERIES
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import extract
from stallwatch.reviews.cleaning import review_texts
from stallwatch.reviews.topics import rank_topics
from stallwatch.sources.scratch import materialize
from tests.comparing import (
    assert_results_equal,
    get_physical_plan,
    session_settings,
    values,
)


@pytest.fixture
def inputs(spark, rough):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield QueryInputs(spark, rough)


def get_operator_details(plan: str, operator: str) -> list[str]:
    """Return the description of each occurrence of an operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "table",
    [extract.current_places, extract.current_reviews, extract.current_reviewers],
)
def test_map_side_deduplication_precedes_single_shuffle(inputs, table):
    plan = get_physical_plan(table(inputs.documents()))
    [shuffle] = get_operator_details(plan, "Exchange")
    [map_side_limit] = [
        limit
        for limit in get_operator_details(plan, "WindowGroupLimit")
        if limit.endswith("Partial")
    ]
    assert plan.index(map_side_limit) < plan.index(shuffle)


def test_places_scan_prunes_reviews_column(inputs):
    assert "reviews:" not in get_physical_plan(inputs.places())


def test_ratings_scan_prunes_review_text(inputs):
    assert "text:" not in get_physical_plan(
        QUERIES["place_rolling_rating"](inputs.spark, inputs.folder)
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_evidence",
        "multi_dish_match",
        "review_boolean_search",
        "translation_audit",
    ],
)
def test_text_used_only_in_predicates_is_not_shuffled(inputs, name):
    shuffles = get_operator_details(
        get_physical_plan(QUERIES[name](inputs.spark, inputs.folder)), "Exchange"
    )
    assert shuffles and not any(
        re.search(r"\b(text|processed)#", shuffle) for shuffle in shuffles
    )


def test_keyword_extraction_on_materialized_texts_avoids_shuffle(inputs):
    plan = get_physical_plan(
        inputs.extractor()(review_texts(materialize(inputs.cleaned_reviews("stars"))))
    )
    [scan] = get_operator_details(plan, "Scan parquet")
    assert not get_operator_details(plan, "Exchange")
    assert (
        "Not(EqualTo(processed,None))" in scan
        and "struct<review_id:string,processed:string>" in scan
    )


def test_topic_ranking_on_materialized_texts_shuffles_only_if_lexicon_exceeds_broadcast_limit(
    inputs, monkeypatch
):
    texts_df = materialize(inputs.texts(null_id=True))
    map_side_df = rank_topics(texts_df, inputs.scorer())
    monkeypatch.setattr("stallwatch.operators.joins.MAX_BROADCAST_BYTES", 0)
    sort_merge_df = rank_topics(texts_df, inputs.scorer())
    assert not get_operator_details(
        get_physical_plan(map_side_df), "Exchange"
    ) and get_operator_details(get_physical_plan(sort_merge_df), "SortMergeJoin")
    assert_results_equal(map_side_df, sort_merge_df)


@pytest.mark.parametrize(
    "name",
    [
        "topic_keyword_cloud",
        "keyword_event_shift",
        "place_topic_profile",
        "place_event_impact",
    ],
)
def test_only_reviews_of_matched_places_are_scored(inputs, name, monkeypatch):
    scored_places = set()

    def make_spy(model):
        def spy_model(texts_df, *labels):
            scored_places.update(values(texts_df, "place_id"))
            return model(texts_df, *labels)

        return lambda _: spy_model

    monkeypatch.setattr(QueryInputs, "scorer", make_spy(inputs.scorer()))
    monkeypatch.setattr(QueryInputs, "extractor", make_spy(inputs.extractor()))
    QUERIES[name](inputs.spark, inputs.folder)
    match_flags = dict(values(inputs.flagged_places(), "place_id", "matched"))
    assert {match_flags[place] for (place,) in scored_places} == {True} and not all(
        match_flags.values()
    )


@pytest.mark.parametrize(
    "name",
    """
    place_scorecard reviewer_profile keyword_pairs place_distinctive_keywords nearby_competitors outlet_weekly_share
    interest_news_lag_correlation trend_revisions feed_health_daily article_order
    """.split(),
)
def test_reports_use_no_cross_join_row_udf_or_global_window(inputs, name):
    plan = get_physical_plan(QUERIES[name](inputs.spark, inputs.folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    # Totals are computed in subqueries, which shuffle only partial sums to a single partition.
    assert "SinglePartition" not in plan.partition("===== Subqueries =====")[0]
