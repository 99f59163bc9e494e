"""Merge a new delivery of crawl files into stored tables.

Each step publishes one complete table and is idempotent, so an interrupted merge can be rerun from
the start. For tables keyed by review or reviewer, only the buckets containing the incoming ids are
read and rewritten.
"""

from pyspark.sql import DataFrame

from stallwatch.operators.joins import salted_join
from stallwatch.operators.lookups import replace_rows_by_key, semi_join_keys
from stallwatch.plans.review_tables import ReviewTables, report_skipped_files
from stallwatch.reviews import extract, merge
from stallwatch.reviews.cleaning import process_reviews, review_texts
from stallwatch.reviews.documents import parse_raw_documents
from stallwatch.reviews.keywords import Extractor, explode_keywords
from stallwatch.reviews.topics import Scorer, rank_topics
from stallwatch.session import preferred_settings
from stallwatch.sources import crawl
from stallwatch.sources.files import small_file_settings
from stallwatch.sources.keyed_tables import KeyedTable
from stallwatch.sources.scratch import materialize, scratch_scope


def merge_delivery(
    tables: ReviewTables,
    crawl_dir: str,
    scorer: Scorer,
    extractor: Extractor,
    json_lines: bool = False,
) -> None:
    """Update every table from the files in `crawl_dir`, which are read as in `ReviewTables.load`."""
    spark = tables.spark
    read = crawl.read_json_lines if json_lines else crawl.read_folder
    with scratch_scope(spark):
        with preferred_settings(spark, small_file_settings(spark)):
            documents = stage_delivery(tables, read(spark, crawl_dir))
        merge_raw(tables)
        merge_reviewers(tables, documents)
        merge_reviews(tables, documents)
        merge_places(tables, documents)
        refresh_keywords_and_topics(tables, extractor, scorer)


def stage_delivery(tables: ReviewTables, loaded_files: DataFrame) -> DataFrame:
    """Stage a delivery's documents and load record in raw_delivery, and return its parsed documents."""
    tables.raw_delivery.replace(loaded_files)
    report_skipped_files(tables.raw_delivery)
    return materialize(parse_raw_documents(crawl.documents(tables.raw_delivery.read())))


def merge_raw(tables: ReviewTables) -> None:
    """Append staged files missing from the raw table, so that a later `normalize` does not undo the merge."""
    existing_files = tables.raw.read().select(*crawl.FILE_COLUMNS).distinct()
    staged_df = tables.raw_delivery.read()
    new_df = salted_join(staged_df, existing_files, crawl.FILE_COLUMNS, "anti").select(
        *staged_df.columns
    )
    if not new_df.isEmpty():
        tables.raw.append(new_df)


def merge_reviewers(tables: ReviewTables, documents: DataFrame) -> None:
    """Upsert the incoming reviewers."""
    null_count_wins = tables.settings.null_count_wins
    changes = _winners(
        tables.reviewer,
        extract.current_reviewers(documents, null_count_wins),
        null_count_wins,
    )
    _upsert_rows(tables.reviewer, changes, changes)


def merge_reviews(tables: ReviewTables, documents: DataFrame) -> DataFrame:
    """Upsert the incoming reviews, and return the updated table with the `action` taken on each row."""
    null_count_wins = tables.settings.null_count_wins
    changes = _winners(
        tables.review,
        extract.current_reviews(documents, null_count_wins),
        null_count_wins,
    )
    tables.pending.append(changes)
    _upsert_rows(tables.review, changes, changes)
    merged = tables.review.read().join(
        changes.select("review_id", "action"), "review_id", "left"
    )
    return merged.fillna({"action": "kept"}).select(*extract.REVIEW_COLUMNS, "action")


def merge_places(tables: ReviewTables, documents: DataFrame) -> DataFrame:
    """Upsert the incoming places, and return the updated table with the `action` taken on each row.

    All flags are recomputed from the review table, since a merged review may have moved from another place.
    """
    existing_df = tables.place.read()
    incoming_df = extract.current_places(documents, tables.settings.postal_code_as_text)
    tables.match(
        replace_rows_by_key(
            existing_df.drop("matched"),
            documents.select("place_id").distinct(),
            incoming_df,
        )
    )
    return merge.classify_place_changes(existing_df, tables.place.read())


def refresh_keywords_and_topics(
    tables: ReviewTables, extractor: Extractor, scorer: Scorer | None = None
) -> DataFrame:
    """Recompute keywords, and topics if a `scorer` is given, only for reviews whose text is new or edited.

    Returns the ids of those reviews. Only reviews that a merge has queued in pending_reviews are
    compared. That table and review_processed track the outstanding work, so they are written last.
    """
    pending_ids = materialize(tables.pending.read().distinct())
    reviews = semi_join_keys(tables.review.read_buckets(pending_ids), pending_ids)
    processed_df = materialize(
        process_reviews(reviews, tables.settings.zone, tables.settings.keep_tail)
    )
    changed_ids = materialize(
        merge.changed_texts(
            semi_join_keys(tables.processed.read_buckets(pending_ids), pending_ids),
            processed_df,
        )
    )
    texts = semi_join_keys(review_texts(processed_df), changed_ids)
    _upsert_rows(tables.keywords, changed_ids, explode_keywords(extractor(texts)))
    if scorer:
        _upsert_rows(
            tables.topics,
            changed_ids,
            rank_topics(texts, scorer, tables.settings.labels),
        )
    _upsert_rows(tables.processed, pending_ids, processed_df)
    tables.pending.replace(pending_ids.limit(0))
    return changed_ids


def _winners(
    table: KeyedTable, incoming_df: DataFrame, null_count_wins: bool
) -> DataFrame:
    """Return the incoming rows that are new or supersede stored rows, with their `action`."""
    incoming_df = materialize(incoming_df)
    return materialize(
        merge.select_upsert_rows(
            table.read_buckets(incoming_df), incoming_df, *table.keys, null_count_wins
        )
    )


def _upsert_rows(table: KeyedTable, keys_df: DataFrame, updates_df: DataFrame) -> None:
    """Replace the rows for the given keys. Null-key rows are also deleted, since no delivery could update them."""
    table.put(
        keys_df.select(*table.keys).union(table.spark.sql("SELECT NULL")), updates_df
    )
