"""Tests for dashboard reports, using hand-computed values and a synthetic archive with ties, nulls and boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import e, log, sqrt

import pytest

from stallwatch.queries.catalog import QUERIES
from tests.builders import (
    make_document,
    july_datetime,
    review,
    trend_poll,
    make_video,
    video_poll,
    write_archive,
)
from tests.comparing import collect_sorted_rows

# Local guide flag and review count per reviewer. The counts test the experience level boundaries.
AUTHORS = {
    "U1": (True, 100),
    "U2": (False, 10),
    "U3": (False, 9),
    "U4": (None, None),
    None: (True, 500),
}
MAY = date(2022, 5, 1)
JUNE = date(2022, 6, 1)
AUGUST = date(2022, 8, 1)
JUST_BEFORE_THE_BAN = datetime(2022, 5, 31, 23, 59, 59, 999000)


def make_review(review_id, text, stars, published_at, likes, reviewer_id) -> dict:
    is_local_guide, review_count = AUTHORS[reviewer_id]
    fields = {
        "stars": stars,
        "likes_count": likes,
        "reviewer_id": reviewer_id,
        "is_local_guide": is_local_guide,
    }
    return review(
        review_id,
        text,
        review_count,
        published_at_date=published_at and f"2022-{published_at}Z",
        **fields,
    )


def place(crawl_id, place_id, title, area, reviews_count, *reviews, day=2) -> dict:
    area_fields = dict(zip(("country_code", "city", "neighborhood"), area))
    return make_document(
        crawl_id,
        place_id,
        *reviews,
        day=day,
        title=title,
        reviews_count=reviews_count,
        **area_fields,
    )


HUT_REVIEWS = [
    make_review("R1", "cheap cheap tasty $1 $50", 5, "05-31T23:59:59.999", 3, "U1"),
    make_review("R2", "cheap tasty $50.01 $0.99", 1, "06-01T00:00:00", -2, "U1"),
    make_review("R3", "cheap tasty tasty $4.5", 2, "06-01T12:00:00", None, "U2"),
    make_review("R4", "cheap tasty $3 $3", 10, "06-02T00:00:00", 1, None),
    make_review("R5", "cheap tasty slow slow", 3, "08-15T00:00:00", 0, "U2"),
    make_review("R6", "None", 4, None, None, "U3"),
    make_review(None, "cheap tasty $9", 5, "06-01T00:00:00", 7, "U1"),
]
NOODLE_REVIEWS = [
    make_review("R7", "slow", 4, "06-10T00:00:00", 0, "U1"),
    make_review("R8", "", None, "06-11T00:00:00", 0, "U4"),
]
# Deduplication drops both: one has a lower crawl ID on the same day, the other is newer but has a lower review count.
SUPERSEDED_REVIEWS = [{**HUT_REVIEWS[5], "stars": None}], [
    review("R1", "edited", 1, stars=5)
]
PLACES = [
    *[place(0, "P1", "Hut", (), 3, *SUPERSEDED_REVIEWS[0])] * 2,
    place(1, "P1", "Chicken Rice Hut", ("SG", "Singapore", "Bedok"), 10, *HUT_REVIEWS),
    place(2, "P2", "Rice & Chicken", ("SG", "Singapore"), 0),
    place(3, "P3", "Noodles", ("MY", "Ipoh", "Old Town"), 1, *NOODLE_REVIEWS),
    place(4, "P4", "Tea", (), None, *SUPERSEDED_REVIEWS[1], day=3),
]
LABELS = [
    ("R1", "taste", 1),
    ("R1", " Price ", 2),
    ("R2", "taste", 1),
    ("R2", "portion", 1),
    ("R3", "taste", 1),
    ("R3", None, 2),
    *((review_id, "price", 1) for review_id in ("R4", "R4", "R6", "R8", "unknown")),
]
ARTICLES = [
    ("B", "Ban", "2022-06-01T00:00:00Z"),
    ("A", " ban ", "2022-06-01T00:00:00Z"),
    ("A", "BAN", "2022-06-05T23:59:59.999Z"),
    ("A", "Eggs", "2022-06-06T00:00:00Z"),
    ("C", "Ducks", "2022-06-06T08:00:00Z"),
    (None, "Eggs", "2022-06-06T09:00:00Z"),
    ("", "Eggs", "2022-05-31T23:59:59Z"),
    ("D", "Eggs", "yesterday"),
]
BODIES = [
    '{"placeId": "1", "location": {"lat": 1}, "reviews": [{"stars": 5}, {"stars": "5"}, 7]} {"placeId": null}',
    '[{"placeId": "2", "PlaceId": true, "location": []}, "no object"]',
]
TABLES = {
    "place_docs": PLACES,
    "topic_labels": [
        {"review_id": review_id, "topic": topic, "labelled_at": july_datetime(day)}
        for review_id, topic, day in LABELS
    ],
    "topic_lexicon": [
        {"topic": topic, "term": term, "weight": 1.0}
        for topic, term in (("price", "cheap"), ("taste", "tasty"), ("service", "slow"))
    ],
    "term_vectors": [
        {"term": term, "embedding": [1.0, n]}
        for n, term in enumerate(("cheap", "tasty", "slow"))
    ],
    "news_sheet": [
        {"row_no": n, "source": source, "title": title, "published_at": published_at}
        for n, (source, title, published_at) in enumerate(ARTICLES)
    ],
    # Singapore interest is 10x the article count with a two-day lag. Malaysia has one data point fewer than the required 14.
    "trend_polls": [
        trend_poll(1, 0, 10, 20, 0, 0, 0, 10, 30, *[0] * 6),
        trend_poll(2, None, *[7] * 13, geo="MY"),
    ],
    "video_polls": [video_poll(1, make_video("V1"))],
    "crawl_files": [
        {
            "file_id": n,
            "file_name": "a.json",
            "landed_at": july_datetime(1),
            "body": body,
        }
        for n, body in enumerate(BODIES)
    ],
}

# Softmax denominators: Z1 for R1 and R3, Z2 for R2 and R4, Z3 for R5.
Z1 = e**2 + e + 2
Z2 = 2 * e + 2
Z3 = e**2 + 2 * e + 1
PRICE_OR_TASTE_SCORE = ((e**2 + e) / Z1 + 2 * e / Z2 + e / Z3) / 5
# With a score of x, P1 receives 1/4 + 7x/12 per iteration, so its score converges geometrically.
DECAY = 0.85 * 7 / 12
AFFINITY_LIMIT = (0.15 + 0.85 / 4) / (1 - DECAY)
HUT_AFFINITY = AFFINITY_LIMIT + (1 - AFFINITY_LIMIT) * DECAY**10

EXPECTED_REPORTS = {
    "place_scorecard": [
        (
            "P1",
            "Chicken Rice Hut",
            6,
            5,
            3,
            0.2,
            4,
            3,
            2,
            JUST_BEFORE_THE_BAN,
            datetime(2022, 8, 15),
        ),
        ("P2", "Rice & Chicken", 0, 0, None, None, 0, 0, 0, None, None),
    ],
    "area_rollup": [
        (0, None, None, None, 4, 2, 5, 3, 3),
        (1, None, None, None, 1, 0, 0, 0, None),
        (1, "MY", None, None, 1, 0, 0, 0, None),
        (1, "SG", None, None, 2, 2, 5, 3, 3),
        (2, None, None, None, 1, 0, 0, 0, None),
        (2, "MY", "Ipoh", None, 1, 0, 0, 0, None),
        (2, "SG", "Singapore", None, 2, 2, 5, 3, 3),
        (3, None, None, None, 1, 0, 0, 0, None),
        (3, "MY", "Ipoh", "Old Town", 1, 0, 0, 0, None),
        (3, "SG", "Singapore", None, 1, 1, 0, 0, None),
        (3, "SG", "Singapore", "Bedok", 1, 1, 5, 3, 3),
    ],
    "quoted_price_monthly": [("SG", MAY, 2, 1, 25.5, 25.5), ("SG", JUNE, 3, 2, 3.5, 3)],
    "dish_affinity_rank": [
        ("P1", True, 3, HUT_AFFINITY),
        ("P3", False, 2, 1 - HUT_AFFINITY),
    ],
    "local_guide_comparison": [
        (None, "unknown", 1, 1, None, 0, None, 0),
        (False, "low", 1, 1, 4, 0, None, 0),
        (False, "medium", 2, 1, 2.5, 1, 21.5, 0),
        (True, "high", 3, 1, 10 / 3, 1, 52 / 3, 1 / 3),
    ],
    "keyword_pairs": [("cheap", "tasty", 5, 5, 5, 1.2)],
    "keyword_event_shift": [("cheap", 1, 4, 1.25), ("tasty", 1, 4, 1.25)],
    "place_distinctive_keywords": [
        ("P1", 1, "cheap", 5, 1, 5 * log(3)),
        ("P1", 2, "tasty", 5, 1, 5 * log(3)),
        ("P1", 3, "slow", 1, 2, log(2)),
        ("P3", 1, "slow", 1, 2, log(2)),
    ],
    "topic_keyword_cloud": [
        ("price", "negative", 1, "cheap", 1),
        ("price", "negative", 2, "tasty", 1),
        ("price", "positive", 1, "cheap", 1),
        ("price", "positive", 2, "tasty", 1),
        ("service", "neutral", 1, "cheap", 1),
        ("service", "neutral", 2, "slow", 1),
        ("service", "neutral", 3, "tasty", 1),
        ("taste", "negative", 1, "cheap", 1),
        ("taste", "negative", 2, "tasty", 1),
    ],
    "topic_label_agreement": [
        ("portion", "price", 1, 1, 1 / 3),
        ("price", "none", 1, 1 / 3, 1),
        ("price", "price", 2, 2 / 3, 2 / 3),
        ("taste", "taste", 1, 1, 1),
    ],
    "place_event_impact": [
        ("P1", 1, 4, 5, 2, 1, 0.5),
        ("P2", 0, 0, None, None, None, None),
    ],
    "place_topic_profile": [
        ("P1", "portion", 0, (2 / Z1 + 2 / Z2 + 1 / Z3) / 5, None, 0),
        ("P1", "price", 3, PRICE_OR_TASTE_SCORE, 3, 1),
        ("P1", "service", 1, (2 / Z1 + 2 / Z2 + e**2 / Z3) / 5, 3, 0),
        ("P1", "taste", 1, PRICE_OR_TASTE_SCORE, 2, 1),
    ],
    "outlet_weekly_share": [
        ("news", date(2022, 5, 30), "A", 2, 2 / 3, 1, 0),
        ("news", date(2022, 5, 30), "B", 1, 1 / 3, 2, 0),
        ("news", date(2022, 6, 6), "A", 1, 0.5, 1, 2),
        ("news", date(2022, 6, 6), "C", 1, 0.5, 1, 0),
        ("video", date(2022, 5, 30), "watch-1", 1, 1, 1, 0),
    ],
    "news_syndication": [("ban", 3, 2, "A", datetime(2022, 6, 1), 5 * 86_400 - 1)],
    "review_copy_conflicts": [("R1", 2, 2, 1, 2, False), ("R6", 2, 1, 2, 1, True)],
    "raw_schema_profile": [
        ("location", "lat", "number", 1, 1, 1),
        ("place", "PlaceId", "boolean", 1, 1, 1 / 3),
        ("place", "location", "array", 1, 1, 1 / 3),
        ("place", "location", "object", 1, 1, 1 / 3),
        ("place", "placeId", "null", 1, 1, 1 / 3),
        ("place", "placeId", "string", 2, 2, 2 / 3),
        ("place", "reviews", "array", 1, 1, 1 / 3),
        ("review", "stars", "number", 1, 1, 0.5),
        ("review", "stars", "string", 1, 1, 0.5),
    ],
    "crawl_coverage": [
        ("P1", 2, july_datetime(2), 10, 6, 4, 0.6),
        ("P2", 1, july_datetime(2), 0, 0, 0, None),
        ("P3", 1, july_datetime(2), 1, 2, 0, 2),
        ("P4", 1, july_datetime(3), None, 0, None, None),
    ],
}
# For longer reports, check only the row count and a representative subset of rows.
EXPECTED_EXCERPTS = {
    ("topic_monthly_share", 20): [
        (MAY, True, "price", 1, 1, None, 5),
        (JUNE, True, "price", 2, 2 / 3, 1, 1),
        (JUNE, True, "taste", 1, 1 / 3, 0, 2),
        (JUNE, True, "portion", 0, 0, 0, None),
        (JUNE, False, "none", 1, 0.5, None, None),
        (JUNE, False, "service", 1, 0.5, None, 4),
        (AUGUST, True, "service", 1, 1, None, 3),
    ],
    ("interest_news_lag_correlation", 15): [
        ("chicken rice", "SG", -7, 14, None),
        (
            "chicken rice",
            "SG",
            0,
            14,
            -70 * 6 / sqrt((14 * 1500 - 70**2) * (14 * 14 - 6**2)),
        ),
        ("chicken rice", "SG", 2, 14, 1),
    ],
    ("daily_attention_timeline", 31): [
        (JUNE, 0, None, 2, 0, 2, 1.5, 2),
        (date(2022, 6, 2), 10, 7, 0, 1, 1, None, 3),
        (date(2022, 7, 1), None, None, 0, 0, 0, None, 7),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Return a future for each report's rows. Reports run concurrently because each leaves most cores idle."""
    archive = write_archive(tmp_path_factory.mktemp("by_hand"), **TABLES)
    with ThreadPoolExecutor(4) as pool:
        report_names = [*EXPECTED_REPORTS, *(name for name, _ in EXPECTED_EXCERPTS)]
        return {
            name: pool.submit(
                lambda name: round_floats(
                    collect_sorted_rows(QUERIES[name](spark, archive))
                ),
                name,
            )
            for name in report_names
        }


def round_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(reports, name):
    assert reports[name].result() == round_floats(EXPECTED_REPORTS[name])


@pytest.mark.parametrize(("name", "count"), EXPECTED_EXCERPTS)
def test_long_report_matches_row_count_and_contains_expected_rows(reports, name, count):
    actual_rows = reports[name].result()
    assert len(actual_rows) == count and set(
        round_floats(EXPECTED_EXCERPTS[name, count])
    ) <= set(actual_rows)
