"""News history, deduplicated to the latest version of each article."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    posexplode,
    struct,
)

from stallwatch.functions.text import concat_texts, matches_search
from stallwatch.operators.ordering import add_row_numbers
from stallwatch.operators.ranking import first_per_key
from stallwatch.settings import FeedSettings, Search

ARTICLE_KEY = ("source", "title", "description")
ORIGIN_COLUMNS = ("poll_id", "polled_at", "position")
# When combined with sheet rows, origin columns are nested in a struct to avoid colliding with manually added columns.
ORIGIN_STRUCT_COLUMN = "_stallwatch_origin"
# Maps news API field names that may appear as sheet headers to internal column names.
API_COLUMN_MAPPING = {"publishedAt": "published_at"}


def article_copies(polls: DataFrame) -> DataFrame:
    """Explode each response into one row per article, replacing the `source` struct with its name."""
    exploded = polls.select(
        "poll_id", "polled_at", posexplode("articles").alias("position", "article")
    )
    articles = exploded.filter(isnotnull("article")).select(
        "article.*", *ORIGIN_COLUMNS
    )
    return articles.withColumn("source", col("source.name"))


def filter_by_search(
    copies: DataFrame, search: Search = FeedSettings.news_search
) -> DataFrame:
    """Return the articles whose concatenated title and description match `search`."""
    return copies.filter(matches_search(concat_texts("title", "description"), search))


def extract_matching_articles(
    polls: DataFrame, search: Search = FeedSettings.news_search
) -> DataFrame:
    """Extract the articles that match `search` from poll responses, without deduplicating."""
    return filter_by_search(article_copies(polls), search)


def with_origin(copies: DataFrame) -> DataFrame:
    """Nest `ORIGIN_COLUMNS` in the `ORIGIN_STRUCT_COLUMN` struct."""
    origin = struct(
        "poll_id", "polled_at", col("position").cast("bigint").alias("position")
    )
    return copies.withColumn(ORIGIN_STRUCT_COLUMN, origin).drop(*ORIGIN_COLUMNS)


def union_with_history(updates: DataFrame, history: DataFrame | None) -> DataFrame:
    """Union incoming articles with the history sheet and add the origin struct, keeping columns from both sides.

    The sheet's row order is read from `row_no`, or from `sheet_row` if it was produced by `to_sheet_rows`.
    """
    if history is None:
        return with_origin(updates)
    order_column = "sheet_row" if "sheet_row" in history.columns else "row_no"
    column_mapping = {
        header: name
        for header, name in API_COLUMN_MAPPING.items()
        if name not in history.columns
    }
    origin = struct(col(order_column).try_cast("bigint").alias("position"))
    history_rows = (
        history.withColumnsRenamed(column_mapping)
        .withColumn(ORIGIN_STRUCT_COLUMN, origin)
        .drop("sheet_row", "row_no")
    )
    return with_origin(updates).unionByName(history_rows, allowMissingColumns=True)


def newest_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate articles, keeping the most recently polled row and falling back to the sheet row."""
    origin = col(ORIGIN_STRUCT_COLUMN)
    order_by = [
        origin["polled_at"].desc_nulls_last(),
        origin["poll_id"].desc(),
        origin["position"],
    ]
    return first_per_key(copies, ARTICLE_KEY, order_by)


def merge_into_history(updates: DataFrame, history: DataFrame | None) -> DataFrame:
    """Upsert incoming articles into the history. Articles are never deleted."""
    return newest_copies(union_with_history(updates, history)).drop(
        ORIGIN_STRUCT_COLUMN
    )


def merge_polls_into_history(
    polls: DataFrame,
    history: DataFrame | None,
    search: Search = FeedSettings.news_search,
) -> DataFrame:
    """Upsert the polled articles that match `search` into the history."""
    return merge_into_history(extract_matching_articles(polls, search), history)


def to_sheet_rows(articles: DataFrame) -> DataFrame:
    """Add a `sheet_row` number, ordering articles newest first by the unparsed `published_at` string."""
    order_by = [desc_nulls_last("published_at"), *map(asc_nulls_last, ARTICLE_KEY)]
    return add_row_numbers(articles, order_by, "sheet_row")
