"""Streaming state helpers for updating stored aggregates incrementally instead of recomputing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, lit, row_number

from stallwatch.operators.lookups import semi_join_keys
from stallwatch.reviews.extract import entry_precedence_order
from stallwatch.sources.keyed_tables import KeyedTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines
    them map-side, and its state holds the timestamps of the row's first and latest micro-batch.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return distinct_rows.filter("_is_new").drop("_is_new")


def lookup_stored_reviews(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Look up materialized `incoming` reviews in a table keyed by `review_id`; empty before its first write."""
    if not table.exists():
        return incoming.limit(0)
    return semi_join_keys(table.read_buckets(incoming), incoming.select("review_id"))


def compute_review_deltas(
    stored: DataFrame, incoming: DataFrame, null_count_wins: bool = False
) -> DataFrame:
    """Return the signed deltas from merging deduplicated `incoming` reviews into `stored`.

    A new or higher-ranked incoming version has `sign` 1, and the stored version it supersedes has -1.
    """
    candidates = incoming.withColumn("sign", lit(1)).unionByName(
        stored.withColumn("sign", lit(-1)), True
    )
    # On a tie the stored version ranks first, so a redelivered duplicate produces no delta.
    precedence_window = Window.partitionBy("review_id").orderBy(
        *entry_precedence_order(null_count_wins), "sign"
    )
    ranked = candidates.withColumns(
        {
            "_rank": row_number().over(precedence_window),
            "_leader": first("sign").over(precedence_window),
        }
    )
    return ranked.filter("_rank <= 2 AND _leader = 1").drop("_rank", "_leader")
