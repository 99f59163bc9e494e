"""Extract and deduplicate places, reviewers and reviews from documents that repeat them across crawls.

Deduplication keeps one entire record per key using a total ordering, so results are independent of
partitioning and of duplicate documents. Null ids are treated as a single group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    trim,
    when,
)

from stallwatch.functions.text import digits_as_integer, remove_spaces
from stallwatch.functions.times import parse_reading
from stallwatch.operators.ranking import first_per_key
from stallwatch.sources.scratch import materialize

PLACE_COLUMNS = (
    "place_id",
    "title",
    "category_name",
    "city",
    "country_code",
    "address",
    "located_in",
    "neighborhood",
    "street",
    "postal_code",
    "latitude",
    "longitude",
    "phone",
    "reviews_count",
    "url",
)
REVIEWER_COLUMNS = ("reviewer_id", "is_local_guide", "reviewer_number_of_reviews")
REVIEW_COLUMNS = (
    "place_id",
    "review_id",
    "published_date",
    "stars",
    "text",
    "likes_count",
    "reviewer_id",
)

# Review entry fields required for deduplication.
RANKING_FIELDS = ("review_id", "reviewer_number_of_reviews")


def latest_document_order() -> list[Column]:
    """Return the latest-first sort order. `crawl_id` is only a tiebreaker, since documents can arrive late."""
    return [desc("crawled_at"), desc("crawl_id")]


def entry_precedence_order(null_count_wins: bool = False) -> list[Column]:
    """Return the sort order used to deduplicate reviews and reviewers.

    The reviewer's review count only increases, so it is the primary sort key. Null counts sort last, or
    first if `null_count_wins` is set, matching databases that treat null as the highest value.
    """
    sort_desc = desc_nulls_first if null_count_wins else desc_nulls_last
    return [
        sort_desc("reviewer_number_of_reviews"),
        *latest_document_order(),
        asc("position"),
    ]


def place_visits(documents: DataFrame, postal_code_as_text: bool = False) -> DataFrame:
    """Convert each document to a typed place row, with its `crawl_id` and `crawled_at`.

    Postal codes are cast to integers unless `postal_code_as_text` is set, which keeps leading zeros and letters.
    """
    conversions = {
        "postal_code": (
            trim("postal_code")
            if postal_code_as_text
            else digits_as_integer("postal_code")
        ),
        "latitude": col("location.lat"),
        "longitude": col("location.lng"),
        "phone": remove_spaces("phone"),
    }
    return documents.withColumns(conversions).select(
        "crawl_id", "crawled_at", *PLACE_COLUMNS
    )


def current_places(
    documents: DataFrame, postal_code_as_text: bool = False
) -> DataFrame:
    """Return one row per place, taken from its latest document."""
    visits = place_visits(documents, postal_code_as_text)
    return first_per_key(visits, ["place_id"], latest_document_order()).select(
        *PLACE_COLUMNS
    )


def place_versions(documents: DataFrame) -> DataFrame:
    """Return every distinct version of each place as a typed row."""
    return place_visits(documents).select(*PLACE_COLUMNS).distinct()


def review_entries(documents: DataFrame, *document_columns: str) -> DataFrame:
    """Explode `reviews` into one row per non-null entry, with its `position`, crawl metadata and place id.

    If the entries have `published_at_date`, its wall-clock value is parsed into `published_date`.
    """
    parent_columns = ["crawl_id", "crawled_at", "place_id", *document_columns]
    exploded = documents.select(
        *parent_columns, posexplode("reviews").alias("position", "entry")
    )
    entries = exploded.filter(isnotnull("entry")).select(
        *parent_columns, "position", "entry.*"
    )
    if "published_at_date" in entries.columns:
        entries = entries.withColumn(
            "published_date", parse_reading("published_at_date")
        )
    return entries


def deduplicate_reviews(entries: DataFrame, null_count_wins: bool = False) -> DataFrame:
    """Deduplicate entries by `review_id` across all places and crawls, keeping all columns."""
    return first_per_key(
        entries, ["review_id"], entry_precedence_order(null_count_wins)
    )


def current_reviews(documents: DataFrame, null_count_wins: bool = False) -> DataFrame:
    """Return one row per review. The reviewer's review count is retained because later upserts compare on it."""
    deduplicated = deduplicate_reviews(review_entries(documents), null_count_wins)
    return deduplicated.select(*REVIEW_COLUMNS, "reviewer_number_of_reviews")


def current_reviewers(documents: DataFrame, null_count_wins: bool = False) -> DataFrame:
    """Return each reviewer's record with the highest review count, even if it is on a discarded duplicate review."""
    return deduplicate_reviewers(review_entries(documents), null_count_wins)


def deduplicate_reviewers(
    entries: DataFrame, null_count_wins: bool = False
) -> DataFrame:
    """Deduplicate review entries by `reviewer_id`, using the same rule as `current_reviewers`."""
    return first_per_key(
        entries, ["reviewer_id"], entry_precedence_order(null_count_wins)
    ).select(*REVIEWER_COLUMNS)


def materialize_visits_and_entries(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents without `reviews`, and their `review_entries`, both materialized in a single pass."""
    exploded = documents.select(
        "*", posexplode_outer("reviews").alias("position", "entry")
    )
    visit = when(
        coalesce("position", lit(0)) == 0, struct(*documents.drop("reviews").columns)
    ).alias("visit")
    is_entry = isnotnull("entry").alias("is_entry")
    staged = materialize(
        exploded.select(
            visit, is_entry, "crawl_id", "crawled_at", "place_id", "position", "entry.*"
        )
    )
    entries = staged.filter("is_entry").withColumn(
        "published_date", parse_reading("published_at_date")
    )
    return staged.filter(isnotnull("visit")).select("visit.*"), entries.drop(
        "visit", "is_entry"
    )
