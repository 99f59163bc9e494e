"""DDL schemas for all inputs. Timestamps are UTC values stored as `timestamp_ntz`."""

from collections.abc import Iterable

REVIEW_FIELDS = {
    "review_id": "string",
    "published_at_date": "string",
    "stars": "bigint",
    "text": "string",
    "likes_count": "bigint",
    "reviewer_id": "string",
    "is_local_guide": "boolean",
    "reviewer_number_of_reviews": "bigint",
}


def place_documents_schema(review_fields: Iterable[str] = REVIEW_FIELDS) -> str:
    """Return the schema of a place document: one crawl of a place, with one page of its reviews.

    Spark does not prune the fields of an exploded array of structs once two or more are used. Passing
    `review_fields` limits the read to those fields, which matters most for jobs that do not need review text.
    """
    review_ddl = ", ".join(f"{name}: {REVIEW_FIELDS[name]}" for name in review_fields)
    return f"""
        crawl_id bigint, crawled_at timestamp_ntz, place_id string, title string, category_name string,
        city string, country_code string, address string, located_in string, neighborhood string,
        street string, postal_code string, location struct<lat: double, lng: double>, phone string,
        reviews_count bigint, url string, reviews array<struct<{review_ddl}>>
    """


TREND_POLLS_SCHEMA = """
    poll_id bigint, polled_at timestamp_ntz, keyword string, geo string,
    points array<struct<trend_date: date, interest: int, is_partial: boolean>>
"""

NEWS_POLLS_SCHEMA = """
    poll_id bigint, polled_at timestamp_ntz, status string,
    articles array<struct<
        source: struct<id: string, name: string>, author: string, title: string, description: string,
        url: string, published_at: string, content: string>>
"""

VIDEO_POLLS_SCHEMA = """
    poll_id bigint, polled_at timestamp_ntz, channel_id string,
    result_items array<struct<
        id: struct<kind: string, video_id: string>,
        snippet: struct<
            published_at: string, channel_id: string, title: string, description: string,
            thumbnails: struct<low: struct<url: string>, high: struct<url: string>>, channel_title: string>>>
"""

NEWS_SHEET_SCHEMA = """
    row_no bigint, source string, author string, title string, description string, url string,
    published_at string, note string
"""

ARCHIVED_TABLES = {
    "place_docs": place_documents_schema(),
    "crawl_files": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "topic_labels": "review_id string, topic string, rater string, labelled_at timestamp_ntz",
    "trend_polls": TREND_POLLS_SCHEMA,
    "news_polls": NEWS_POLLS_SCHEMA,
    "video_polls": VIDEO_POLLS_SCHEMA,
    "news_sheet": NEWS_SHEET_SCHEMA,
    "topic_lexicon": "topic string, term string, weight double",
    "stop_words": "term string",
    "lemma_forms": "form string, lemma string",
    "term_vectors": "term string, embedding array<double>",
}
