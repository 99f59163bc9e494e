"""Tests for the place and review table transformations, using small synthetic documents."""

from datetime import datetime

import pytest

from stallwatch.reviews import extract, matching, merge
from stallwatch.reviews.cleaning import process_reviews, review_texts
from stallwatch.sources.archive import Archive
from tests.builders import make_document, make_dataframe, review
from tests.comparing import assert_results_equal, collect_sorted_rows, values


def test_current_places_uses_latest_document_including_nulls(spark):
    documents = [
        make_document(9, "P1", day=1, title="landed late", phone="1"),
        make_document(1, "P1", day=2, title="tied", phone="2"),
        make_document(2, "P1", day=2, title="newest", postal_code="069184"),
        make_document(3, None, title="no id", phone="+65 6000"),
        make_document(4, "p1", title="another place"),
    ]
    places_df = extract.current_places(
        make_dataframe(spark, "place_docs", documents * 2)
    )
    assert values(places_df, "place_id", "title", "phone", "postal_code") == [
        (None, "no id", "+656000", None),
        ("P1", "newest", None, 69184),
        ("p1", "another place", None, None),
    ]


def test_deduplicates_reviews_by_highest_count_then_latest_crawl_then_first_position(
    spark,
):
    documents = [
        make_document(
            1,
            "P1",
            review("R1", "highest", 12),
            review("R2", "older", 3),
            None,
            review(None, "first", 1),
        ),
        make_document(
            2,
            "P2",
            review("R1", "no count"),
            review("R2", "newer", 3),
            review("R2", "later in list", 3),
            day=2,
        ),
        make_document(3, "P3", review(None, "second", 0)),
    ]
    reviews_df = extract.current_reviews(make_dataframe(spark, "place_docs", documents))
    assert values(reviews_df, "review_id", "place_id", "text") == [
        (None, "P1", "first"),
        ("R1", "P1", "highest"),
        ("R2", "P2", "newer"),
    ]


def test_includes_reviewers_from_dropped_duplicates(spark):
    reviews = [
        review("R1", count=9, reviewer_id="U1", is_local_guide=None),
        review("R1", count=3, reviewer_id="U2", is_local_guide=True),
        review("R2", count=None, reviewer_id="U1", is_local_guide=True),
    ]
    reviewers_df = extract.current_reviewers(
        make_dataframe(spark, "place_docs", [make_document(1, "P1", *reviews)])
    )
    assert collect_sorted_rows(reviewers_df) == [("U1", None, 9), ("U2", True, 3)]


def test_matches_places_by_title_or_current_review(spark):
    translated_text = "(Translated by Engine) tasty\n\n(Original) chicken rice"
    documents = [
        make_document(1, "title", title="Chicken Price Club"),
        make_document(
            2, "review", review("R1", "meh"), review("R2", "best Chicken Rice")
        ),
        make_document(3, "original", review("R3", translated_text)),
        make_document(
            4,
            "near miss",
            review("R4", "rice with chicken, chicken-rice"),
            title="Chicken",
        ),
        make_document(
            5, "edited", review("R5", "chicken rice", 1), review("R5", "duck rice", 2)
        ),
        make_document(6, "nothing"),
        make_document(7, None, title="Chicken Rice"),
    ]
    documents = make_dataframe(spark, "place_docs", documents)
    mentions_df = matching.mark_mentions(extract.current_reviews(documents))
    flags = dict(
        values(
            matching.flag_places(extract.current_places(documents), mentions_df),
            "place_id",
            "matched",
        )
    )
    assert flags == {
        **dict.fromkeys(["title", "review", "original"], True),
        **dict.fromkeys(["near miss", "edited", "nothing"], False),
    }


def test_cleaning_keeps_all_reviews_and_review_texts_drops_missing_text(spark):
    noon = datetime(2022, 6, 1, 12)
    reviews_df = make_dataframe(
        spark,
        "review_id string, text string, published_date timestamp_ntz",
        [
            ("R1", "", noon),
            ("R2", "None", None),
            ("R3", None, None),
            ("R4", "(Translated by Engine) None!", None),
        ],
    )
    assert values(process_reviews(reviews_df), "published_date") == [(None,)] * 3 + [
        (datetime(2022, 6, 1, 4),)
    ]
    assert values(process_reviews(reviews_df, "UTC"), "published_date")[-1] == (noon,)
    assert collect_sorted_rows(review_texts(process_reviews(reviews_df))) == [
        ("R1", "")
    ]


def test_upsert_prefers_incoming_row_unless_existing_count_is_higher(spark):
    schema = "review_id string, text string, reviewer_number_of_reviews bigint"
    existing_rows = [
        ("higher", "old", 5),
        ("tie", "old", 5),
        ("nulls", "old", None),
        ("same", None, 1),
        ("lost", "old", 0),
    ]
    incoming_rows = [
        ("higher", "new", 4),
        ("tie", "new", 5),
        ("nulls", None, None),
        ("same", None, 2),
        ("lost", "new", None),
        ("unseen", "new", None),
        (None, "no id", 9),
    ]
    upserts_df = merge.select_upsert_rows(
        make_dataframe(spark, schema, existing_rows),
        make_dataframe(spark, schema, incoming_rows),
        "review_id",
    )
    assert dict(values(upserts_df, "review_id", "action")) == {
        "tie": "updated",
        "nulls": "updated",
        "same": "kept",
        "unseen": "inserted",
    }


def test_changed_texts_detects_inserts_updates_and_deletes(spark):
    schema = "review_id string, processed string"
    before = [
        ("same", "a"),
        ("edited", "a"),
        ("filled", None),
        ("cleared", ""),
        ("blank", None),
        ("gone", "a"),
    ]
    after = [
        ("same", "a"),
        ("edited", "A"),
        ("filled", ""),
        ("cleared", None),
        ("blank", None),
        ("new", None),
    ]
    changed_df = merge.changed_texts(
        make_dataframe(spark, schema, before), make_dataframe(spark, schema, after)
    )
    assert collect_sorted_rows(changed_df) == [
        ("cleared",),
        ("edited",),
        ("filled",),
        ("gone",),
        ("new",),
    ]


@pytest.mark.parametrize(
    "table",
    [extract.current_places, extract.current_reviews, extract.current_reviewers],
)
def test_output_is_unaffected_by_duplicates_and_partitioning(spark, rough, table):
    documents_df = Archive(spark, rough).documents()
    assert_results_equal(
        table(documents_df.union(documents_df).repartition(7)), table(documents_df)
    )
