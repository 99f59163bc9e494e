"""Incrementally merge a batch into the stored tables instead of rebuilding them from every crawl.

A batch is small relative to the target table, so changes are computed first, using only the target rows
whose keys appear in the batch. Rows with a null key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from stallwatch.functions.text import digest
from stallwatch.operators.lookups import semi_join_keys
from stallwatch.reviews.extract import PLACE_COLUMNS

REVIEW_COUNT = "reviewer_number_of_reviews"


def select_upsert_rows(
    target: DataFrame, source: DataFrame, key: str, null_count_wins: bool = False
) -> DataFrame:
    """Return the source reviews or reviewers to upsert into the target, each with its `action`.

    The record with the higher review count takes precedence, and ties go to the source. Null counts rank
    lowest, or highest if `null_count_wins` is set. The action is 'inserted', 'updated', or 'kept' if no
    column other than the review count differs.
    """
    compare_columns = [name for name in target.columns if name != REVIEW_COUNT]
    source = source.filter(isnotnull(key))
    matched = semi_join_keys(target, source.select(key))
    existing = matched.select(
        key, struct(*compare_columns).alias("old"), col(REVIEW_COUNT).alias("old_count")
    )
    should_replace = isnull(REVIEW_COUNT if null_count_wins else "old_count") | (
        col(REVIEW_COUNT) >= col("old_count")
    )
    return (
        source.join(existing, key, "left")
        .filter(isnull("old") | should_replace)
        .select(*target.columns, _merge_action(compare_columns))
    )


def classify_place_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the places `after` a merge, with their previous flag as `was_matched` and the merge `action`."""
    compare_columns = [*PLACE_COLUMNS, "matched"]
    joined = after.join(
        before.select("place_id", struct(*compare_columns).alias("old")),
        "place_id",
        "left",
    )
    return joined.select(
        *compare_columns,
        col("old.matched").alias("was_matched"),
        _merge_action(compare_columns)
    )


def changed_texts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids of reviews that were inserted or deleted, or whose `processed` text changed."""

    def hash_texts(reviews: DataFrame, hash_column: str) -> DataFrame:
        text_hash = coalesce(digest("processed"), lit(b""))
        return reviews.filter(isnotnull("review_id")).select(
            "review_id", text_hash.alias(hash_column)
        )

    joined = hash_texts(before, "old").join(
        hash_texts(after, "new"), "review_id", "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select("review_id")


def _merge_action(compare_columns: Sequence[str]) -> Column:
    is_unchanged = struct(*compare_columns) == col("old")
    return (
        when(isnull("old"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
        .alias("action")
    )
