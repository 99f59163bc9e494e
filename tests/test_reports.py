"""Tests for analytics reports, using small synthetic inputs and hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from stallwatch.analytics import (
    audience,
    impact,
    interest,
    media,
    network,
    places,
    quality,
    upkeep,
)
from stallwatch.feeds.news import article_copies
from tests.builders import (
    article,
    make_document,
    make_dataframe,
    july_datetime,
    news_poll,
    review,
    trend_poll,
)
from tests.comparing import collect_sorted_rows, values

BEFORE = datetime(2022, 5, 31, 23, 59)
AFTER = datetime(2022, 6, 1)
PLACES_SCHEMA = "place_id string, matched boolean, title string, country_code string, city string, neighborhood string"
REVIEWS_SCHEMA = (
    "place_id string, reviewer_id string, stars bigint, published_date timestamp_ntz"
)


@pytest.fixture
def flagged(spark):
    """Two places that serve the dish and two that don't, all in one neighborhood."""
    flags = {"A": True, "B": True, "X": False, "Y": False}
    return make_dataframe(
        spark,
        PLACES_SCHEMA,
        [
            (place_id, matched, place_id, "SG", "Singapore", "Central")
            for place_id, matched in flags.items()
        ],
    )


def test_single_five_star_review_does_not_rank_first_in_neighborhood(spark, flagged):
    ratings = [
        ("A", None, 5, None),
        *[("B", None, 5, None)] * 9,
        ("B", None, 4, None),
        ("X", None, 1, None),
    ]
    no_neighborhood_df = make_dataframe(
        spark, PLACES_SCHEMA, [("C", True, "C", "SG", "Singapore", None)]
    )
    reviews_df = make_dataframe(
        spark, REVIEWS_SCHEMA, [*ratings, *[("C", None, 2, None)] * 5]
    )
    ranked_df = places.rank_places_by_neighborhood(
        flagged.union(no_neighborhood_df), reviews_df
    )
    assert values(ranked_df, "rank", "place_id", "score") == [
        (1, "B", 89 / 20),
        (2, "A", 45 / 11),
    ]


def test_rolling_rating_window_covers_ninety_calendar_days(spark):
    ratings = [
        ("A", None, stars, AFTER + timedelta(days))
        for days, stars in ((0, 1), (0, 1), (89, 4), (90, 2))
    ]
    rolling_df = places.compute_rolling_rating(
        make_dataframe(spark, REVIEWS_SCHEMA, ratings)
    )
    assert [row[2:] for row in collect_sorted_rows(rolling_df)] == [
        (2, 2, 1.0, 1.0),
        (1, 3, 2.0, 2.0),
        (1, 2, 3.0, 2.0),
    ]


def test_rating_effect_uses_difference_in_differences(spark, flagged):
    stars_by_place = {"A": (5, 2), "B": (4, 3), "X": (3, 3), "Y": (4, 3)}
    ratings = [
        (place_id, None, *rating)
        for place_id, stars in stars_by_place.items()
        for rating in zip(stars, (BEFORE, AFTER))
    ]
    invalid_ratings = [
        ("A", None, 10, AFTER),
        ("A", None, 1, None),
        (None, None, 1, AFTER),
    ]
    effect_df = impact.estimate_rating_effect(
        flagged,
        make_dataframe(
            spark, REVIEWS_SCHEMA, ratings + invalid_ratings + [ratings[0]] * 50
        ),
    )
    assert collect_sorted_rows(effect_df) == [
        ("SG", 2, 2, -2.0, -0.5, -1.5, pytest.approx((2 / 2 + 0.5 / 2) ** 0.5))
    ]


def test_price_change_requires_quotes_in_both_periods(spark, flagged):
    texts = [
        ("A", BEFORE, "$3 or $5, not $99"),
        ("A", AFTER, "$5"),
        ("B", AFTER, "$6"),
        ("X", BEFORE, "$1 $2"),
    ]
    prices_df = places.mark_prices(
        make_dataframe(
            spark,
            "place_id string, published_date timestamp_ntz, processed string",
            texts,
        )
    )
    assert collect_sorted_rows(impact.compute_price_changes(flagged, prices_df)) == [
        ("A", "A", 2, 1, 4.0, 5.0, 0.25)
    ]


def test_reviewer_profile_compares_with_other_reviewers_of_same_places(spark, flagged):
    ratings = [
        ("A", "U1", 1, None),
        ("A", "U2", 5, None),
        ("A", None, 4, None),
        ("X", "U1", 3, None),
    ]
    reviewers_df = make_dataframe(
        spark,
        "reviewer_id string, is_local_guide boolean",
        [("U1", True), ("U3", None)],
    )
    profiles_df = audience.build_reviewer_profiles(
        flagged, make_dataframe(spark, REVIEWS_SCHEMA, ratings), reviewers_df
    )
    assert values(
        profiles_df,
        "reviewer_id",
        "places",
        "matched_places",
        "mean_stars",
        "others_mean_stars",
    ) == [
        ("U1", 2, 1, 2.0, 4.5),
        ("U3", 0, 0, None, None),
    ]


def test_adjusted_rating_corrects_for_reviewer_bias(spark):
    ratings = [
        ("A", "harsh", 3, None),
        ("B", "kind", 3, None),
        ("X", "harsh", 1, None),
        ("X", "kind", 5, None),
    ]
    adjusted_df = network.compute_adjusted_ratings(
        make_dataframe(spark, REVIEWS_SCHEMA, ratings), iterations=2, damping=0
    )
    assert values(adjusted_df, "place_id", "adjusted_stars") == [
        ("A", 4.0),
        ("B", 2.0),
        ("X", 3.0),
    ]


def test_groups_listings_transitively_by_phone_and_name(spark):
    listings = [
        ("P1", "First", 1, "+65-6000001"),
        ("P2", " second ", 2, "656000001"),
        ("P3", "SECOND", 2, "6000002"),
        ("P4", "", 3, "6000002"),
        ("P5", "", 3, "123456"),
        ("P6", "Second", None, "123456"),
    ]
    listings_df = make_dataframe(
        spark,
        "place_id string, title string, postal_code bigint, phone string",
        listings,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(network.group_places_by_business(listings_df))
    ] == [("P1", 4)] * 4 + [("P5", 1), ("P6", 1)]


def test_rule_violations_identify_document_and_review_position(spark):
    valid_review = review(
        "R1", reviewer_id="U1", stars=5, published_at_date="2022-07-01T00:00:00Z"
    )
    invalid_review = {
        **valid_review,
        "stars": 10,
        "published_at_date": "2022-07-01T00:00:00.001Z",
    }
    document = make_document(
        7,
        "P1",
        valid_review,
        None,
        invalid_review,
        title=" ",
        location={"lat": 1.3, "lng": 103.8},
    )
    assert collect_sorted_rows(
        quality.find_rule_violations(make_dataframe(spark, "place_docs", [document]))
    ) == [
        (7, None, "title_missing"),
        (7, 2, "date_after_crawl"),
        (7, 2, "stars_bad"),
    ]


def test_reverted_title_creates_new_version(spark):
    documents = [
        make_document(day, "P1", day=day, title=title)
        for day, title in enumerate(["old", "old", None, "old"], 1)
    ]
    history_df = quality.build_change_history(
        make_dataframe(spark, "place_docs", documents * 2)
    )
    assert values(
        history_df, "version", "title", "valid_from", "valid_to", "documents"
    ) == [
        (1, "old", july_datetime(1), july_datetime(3), 2),
        (2, None, july_datetime(3), july_datetime(4), 1),
        (3, "old", july_datetime(4), None, 1),
    ]


def test_feed_gap_spans_failed_polls_and_day_boundaries(spark):
    polls = [
        ("news", 1, july_datetime(1), 3),
        ("news", 2, july_datetime(2), None),
        ("news", 3, july_datetime(3), 0),
    ]
    health_df = quality.compute_feed_health(
        make_dataframe(
            spark,
            "feed string, poll_id bigint, polled_at timestamp_ntz, size int",
            polls,
        )
    )
    assert [row[2:] for row in collect_sorted_rows(health_df)] == [
        (1, 0, 0, 3, None),
        (1, 1, 0, 0, None),
        (1, 0, 1, 0, 2 * 86_400),
    ]


def test_spike_requires_twice_the_baseline_and_sufficient_history(spark):
    levels = [10] * 14 + [20, 21]
    points = [
        ("laksa", "SG", date(2022, 6, day), level)
        for day, level in enumerate(levels, 1)
    ]
    points += [("laksa", "MY", day, level) for _, _, day, level in points[1:15]]
    spikes_df = interest.detect_spikes(
        make_dataframe(
            spark, "keyword string, geo string, trend_date date, interest int", points
        )
    )
    assert collect_sorted_rows(spikes_df) == [
        ("laksa", "SG", date(2022, 6, 15), 20, 14, 10.0, 2.0)
    ]


def test_revisions_are_ordered_by_poll_time(spark):
    polls = [
        trend_poll(9 - day, level, 70, day=day)
        for day, level in enumerate([50, 40, 40, 50, 45], 1)
    ]
    revisions_df = interest.find_revisions(
        make_dataframe(spark, "trend_polls", polls * 2)
    )
    assert collect_sorted_rows(revisions_df) == [
        ("chicken rice", "SG", date(2022, 6, 1), 5, 50, 45, 40, 50, 3)
    ]


def test_article_arrival_delay_uses_earliest_poll(spark):
    delayed_article = article("A", "a/1", published_at="2022-06-29T00:00:00Z")
    postdated_article = article("A", "a/2", published_at="2023-01-01T00:00:00Z")
    polls = [
        news_poll(1, delayed_article, day=9),
        news_poll(
            2,
            delayed_article,
            postdated_article,
            article("B", "b/1", published_at="soon"),
        ),
    ]
    delays_df = media.compute_arrival_delays(
        article_copies(make_dataframe(spark, "news_polls", polls))
    )
    assert collect_sorted_rows(delays_df) == [("A", 2, 1, 86_400.0, 2 * 86_400)]


def test_inter_rater_agreement_uses_only_shared_reviews(spark):
    labels = [
        ("R1", "A", "price"),
        ("R1", "B", "price"),
        ("R1", "C", "taste"),
        ("R2", "D", "taste"),
    ]
    labels_df = make_dataframe(
        spark,
        "review_id string, rater string, hand_topic string",
        [*labels, ("R2", None, "taste")],
    )
    assert values(
        upkeep.compute_inter_rater_agreement(labels_df), "rater", "agreement"
    ) == [
        ("A", 0.5),
        ("B", 0.5),
        ("C", 0.0),
        ("D", None),
    ]
