"""Streaming jobs over crawled place documents, which arrive as Parquet files."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from stallwatch.functions.scores import is_negative_rating, is_rated, valid_rating
from stallwatch.functions.text import has_text
from stallwatch.functions.times import day_of, time_bucket
from stallwatch.operators.lookups import semi_join_keys
from stallwatch.plans.review_tables import ReviewTables
from stallwatch.reviews.cleaning import clean_text, process_reviews
from stallwatch.reviews.extract import (
    RANKING_FIELDS,
    REVIEW_COLUMNS,
    review_entries,
    deduplicate_reviews,
)
from stallwatch.reviews.matching import mark_mentions, serves_dish
from stallwatch.reviews.topics import Scorer, main_topics
from stallwatch.settings import ReviewSettings
from stallwatch.sources import schemas
from stallwatch.sources.files import file_stream
from stallwatch.sources.scratch import materialize
from stallwatch.sources.tables import MicroBatch
from stallwatch.streaming.job import StreamJob, merge_batch_once
from stallwatch.streaming.state import (
    deduplicate_stream,
    lookup_stored_reviews,
    compute_review_deltas,
)

# Columns stored with each review so that it can be ranked against later versions.
PRECEDENCE_COLUMNS = (
    "reviewer_number_of_reviews",
    "crawled_at",
    "crawl_id",
    "position",
)


class DocumentJob(StreamJob):
    """Base class for jobs that read place documents. The review schema is pruned to `REVIEW_FIELDS`."""

    REVIEW_FIELDS: Iterable[str] = schemas.REVIEW_FIELDS

    def documents(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Stream place documents from the landing directory."""
        return file_stream(
            self.spark,
            schemas.place_documents_schema(self.REVIEW_FIELDS),
            files_per_batch,
        ).parquet(landing_dir)


class DeduplicatedReviewJob(DocumentJob):
    """Base class for jobs that deduplicate reviews with the same precedence as the batch jobs, given `settings`."""

    def __init__(self, spark: SparkSession, root: str, settings: ReviewSettings):
        super().__init__(spark, root)
        self.settings = settings

    def _winners(self, reviews: DataFrame) -> DataFrame:
        return deduplicate_reviews(reviews, self.settings.null_count_wins)

    def _changes(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return compute_review_deltas(stored, incoming, self.settings.null_count_wins)


class ReviewUpsert(DeduplicatedReviewJob):
    """Upsert into the review and review_processed tables shared with `ReviewTables` under the same root.

    An incoming version replaces the stored one only if it ranks higher. Those tables do not record a row's
    source document, so the job tracks lineage in `origins`. Rows written by a batch job have no lineage and
    are replaced by an incoming version with the same review count, as they would be in a merge.
    """

    name = "review_upsert"
    VERSION_COLUMNS = ("review_id", "reviewer_number_of_reviews")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ReviewSettings = ReviewSettings(),
    ):
        super().__init__(spark, root, settings)
        self.tables = ReviewTables(spark, root, settings)
        self.origins = self.table("origins", "review_id")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        return review_entries(self.documents(landing_dir, files_per_batch)).select(
            *REVIEW_COLUMNS, *PRECEDENCE_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert reviews. `origins` is committed last, so replaying a partial batch repeats the same upserts."""
        if self.origins.has_batch(batch):
            return
        incoming = materialize(self._winners(batch_df))
        versions = lookup_stored_reviews(self.tables.review, incoming).select(
            *self.VERSION_COLUMNS
        )
        stored = semi_join_keys(
            lookup_stored_reviews(self.origins, incoming), versions
        ).unionByName(versions, True)
        upserts = materialize(self._changes(stored, incoming).filter("sign = 1"))
        self.tables.processed.put(
            upserts,
            process_reviews(upserts, self.settings.zone, self.settings.keep_tail),
        )
        self.tables.review.put(upserts, upserts)
        self.origins.put(
            upserts, upserts.select("review_id", *PRECEDENCE_COLUMNS), batch
        )

    def result(self) -> DataFrame:
        """Return one row per review, with the `crawl_id` this job last upserted it from (null if it never did)."""
        processed = self.tables.processed.read()
        if not self.origins.exists():
            return processed.withColumn("crawl_id", lit(None).cast("bigint"))
        origins = self.origins.read().select(
            col("review_id").alias("origin_of"), "crawl_id"
        )
        return processed.join(
            origins, col("review_id").eqNullSafe(col("origin_of")), "left"
        ).drop("origin_of")


class PlaceMatch(DeduplicatedReviewJob):
    """Maintain each place's dish flag, retracting it when its mentions are edited out or move to another place."""

    name = "place_match"
    REVIEW_FIELDS = (*RANKING_FIELDS, "text")
    VISIT_COLUMNS = ("place_id", "crawled_at", "crawl_id", "title")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ReviewSettings = ReviewSettings(),
    ):
        super().__init__(spark, root, settings)
        self.dish = settings.dish
        self.evidence = self.table("evidence", "review_id")
        self.flags = self.table("flags", "place_id")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Stream one narrow row per review entry, plus one with a null `position` per place document."""
        documents = self.documents(landing_dir, files_per_batch)
        entries = mark_mentions(review_entries(documents), self.dish)
        evidence = entries.select(
            "review_id", "place_id", "mentions_dish", *PRECEDENCE_COLUMNS
        )
        return evidence.unionByName(
            documents.select(*self.VISIT_COLUMNS), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Update the flags. `evidence` is committed last because the deltas are computed against it."""
        batch_df = materialize(batch_df)
        incoming = materialize(
            self._winners(batch_df.filter(isnotnull("position")).drop("title"))
        )
        deltas = self._changes(
            lookup_stored_reviews(self.evidence, incoming), incoming
        ).filter("mentions_dish")
        hit_deltas = deltas.select("place_id", col("sign").alias("review_hits"))
        updates = (
            batch_df.filter(isnull("position"))
            .select(*self.VISIT_COLUMNS)
            .unionByName(hit_deltas, True)
        )
        merge_batch_once(
            self.flags, updates.filter(isnotnull("place_id")), self._fold_flags, batch
        )
        merge_batch_once(self.evidence, incoming, self._winners, batch)

    def result(self) -> DataFrame:
        """Return one row per place, with its flag and the number of reviews that mention the dish."""
        last_crawled_at = col("crawled_at").alias("last_crawled_at")
        return self.flags.read().select(
            "place_id", "title", "matched", "review_hits", last_crawled_at
        )

    def _fold_flags(self, updates: DataFrame) -> DataFrame:
        places = updates.groupBy("place_id").agg(
            F.max(struct("crawled_at", "crawl_id", "title")).alias("newest"),
            coalesce(F.sum("review_hits"), lit(0)).alias("review_hits"),
        )
        latest_places = places.select("place_id", "newest.*", "review_hits")
        return latest_places.withColumn(
            "matched", serves_dish(col("review_hits"), self.dish)
        )


class TopicDaily(DeduplicatedReviewJob):
    """Maintain daily review and complaint counts per main topic, retracting superseded review versions."""

    name = "topic_daily"
    REVIEW_FIELDS = (*RANKING_FIELDS, "published_at_date", "stars", "text")
    SUMS = ("reviews", "complaints", "ratings", "star_sum")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scorer: Scorer,
        settings: ReviewSettings = ReviewSettings(),
    ):
        super().__init__(spark, root, settings)
        self.scorer = scorer
        self.scored = self.table("scored", "review_id")
        self.counts = self.table("counts", "review_date")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        entries = review_entries(self.documents(landing_dir, files_per_batch)).filter(
            isnotnull("review_id")
        )
        # A version missing its text or date is not counted, but is kept because it can supersede one that is.
        is_countable = has_text("processed") & isnotnull("published_date")
        return clean_text(entries, self.settings.keep_tail).select(
            "review_id",
            when(is_countable, day_of("published_date")).alias("review_date"),
            "stars",
            when(is_countable, col("processed")).otherwise("").alias("processed"),
            *PRECEDENCE_COLUMNS,
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Update the counts. `scored` is committed last because the deltas are computed against it."""
        scored = main_topics(self._winners(batch_df), self.scorer, self.settings.labels)
        incoming = materialize(scored.drop("logits", "scores"))
        sign = col("sign")
        deltas = self._changes(
            lookup_stored_reviews(self.scored, incoming), incoming
        ).filter(isnotnull("review_date"))
        metric_deltas = deltas.select(
            "review_date",
            "topic",
            sign.alias("reviews"),
            when(is_negative_rating(), sign).alias("complaints"),
            when(is_rated(), sign).alias("ratings"),
            (sign * valid_rating()).alias("star_sum"),
        )
        merge_batch_once(self.counts, metric_deltas.fillna(0), self._sum_counts, batch)
        merge_batch_once(self.scored, incoming, self._winners, batch)

    def result(self) -> DataFrame:
        """Return one row per day and main topic with at least one review."""
        mean_stars = try_divide("star_sum", "ratings").alias("mean_stars")
        return self.counts.read().select(
            "review_date", "topic", "reviews", "complaints", mean_stars
        )

    def _sum_counts(self, counts: DataFrame) -> DataFrame:
        sums = counts.groupBy("review_date", "topic").agg(
            *(F.sum(name).alias(name) for name in self.SUMS)
        )
        return sums.filter(greatest(*map(F.abs, self.SUMS)) > 0)


class ReviewBursts(DocumentJob):
    """Detect bursts by sessionizing each reviewer's posts, with at most `gap` between consecutive posts.

    Sessions of every size are stored, because a late-arriving post can extend one or merge two.
    """

    name = "review_bursts"
    REVIEW_FIELDS = ("review_id", "reviewer_id", "published_at_date")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        min_posts: int = 3,
    ):
        super().__init__(spark, root)
        self.gap = gap
        self.min_posts = min_posts
        self.sittings = self.table("sittings", "reviewer_id")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        entries = review_entries(self.documents(landing_dir, files_per_batch))
        return deduplicate_stream(
            entries.select("reviewer_id", "review_id", "published_date").dropna()
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        single_post_sessions = batch_df.selectExpr(
            "reviewer_id",
            "published_date AS first_post",
            "published_date AS last_post",
            "1 AS posts",
        )
        merge_batch_once(
            self.sittings, single_post_sessions, self._merge_sittings, batch
        )

    def result(self) -> DataFrame:
        """Return one row per session with at least `min_posts` posts."""
        return self.sittings.read().filter(col("posts") >= self.min_posts)

    def _merge_sittings(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most `gap` apart.

        Sessions starting in the same `gap`-sized time bucket always merge. Pre-aggregating them limits
        skew: the window function sees at most one row per time bucket, however active the reviewer is.
        """
        session_aggs = [
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.sum("posts").alias("posts"),
        ]
        pre_aggregated = sessions.groupBy(
            "reviewer_id", time_bucket("first_post", int(self.gap.total_seconds()))
        ).agg(*session_aggs)
        reviewer_window = Window.partitionBy("reviewer_id").orderBy("first_post")
        previous_end = F.max("last_post").over(
            reviewer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            pre_aggregated.withColumn(
                "opens", col("first_post") - previous_end > self.gap
            )
            .withColumn("sitting", count_if("opens").over(reviewer_window))
            .groupBy("reviewer_id", "sitting")
            .agg(*session_aggs)
            .drop("sitting")
        )
