"""Input DataFrames and directories shared by most queries."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from stallwatch.analytics import media
from stallwatch.feeds import news, trends, videos
from stallwatch.operators.joins import salted_join
from stallwatch.plans import text_models
from stallwatch.plans.dashboard import Dashboard
from stallwatch.plans.review_tables import ReviewTables
from stallwatch.reviews import extract
from stallwatch.reviews.cleaning import clean_text, process_reviews, review_texts
from stallwatch.reviews.keywords import Extractor
from stallwatch.reviews.matching import flag_places, mark_mentions
from stallwatch.reviews.topics import Scorer
from stallwatch.reviews.vocabulary import Vocabulary
from stallwatch.sources import crawl, replay
from stallwatch.sources.archive import Archive
from stallwatch.sources.polls import FEEDS, Feed
from stallwatch.sources.scratch import materialize, new_scratch_path

Annotator = Callable[[DataFrame], DataFrame]


class QueryInputs(Archive):
    """An archive with lazy views of its current places, reviews and feed items."""

    def reviews(
        self, *fields: str, mark: Annotator | None = None, null_id: bool = False
    ) -> DataFrame:
        """Return the deduplicated reviews, reading only the given `fields` of each entry.

        `mark` adds columns to the entries, which include `processed` if `text` is read. It runs before
        deduplication, so a query that needs only the added columns never shuffles the text. Entries with
        a null id collapse into a single review, which is excluded unless `null_id` is set.
        """
        entries = extract.review_entries(
            self.documents([*extract.RANKING_FIELDS, *fields])
        )
        if not null_id:
            entries = entries.filter(isnotnull("review_id"))
        return extract.deduplicate_reviews(
            mark(clean_text(entries)) if mark else entries
        )

    def cleaned_reviews(self, *fields: str, null_id: bool = False) -> DataFrame:
        """Return the current reviews with their cleaned text in `processed`."""
        return clean_text(self.reviews("text", *fields, null_id=null_id))

    def texts(self, *columns: str, null_id: bool = False) -> DataFrame:
        """Return `review_id`, the given columns and `processed` for current reviews that have text."""
        fields = [
            "published_at_date" if name == "published_date" else name
            for name in columns
            if name != "place_id"
        ]
        return review_texts(self.cleaned_reviews(*fields, null_id=null_id), *columns)

    def reviewers(self) -> DataFrame:
        """Return the current reviewers."""
        return extract.current_reviewers(self.documents(extract.REVIEWER_COLUMNS))

    def places(self) -> DataFrame:
        """Return the current places."""
        return extract.current_places(self.documents())

    def flagged_places(self) -> DataFrame:
        """Return the current places with the `matched` flag."""
        return flag_places(
            self.places(), self.reviews("text", mark=mark_mentions, null_id=True)
        )

    def places_with_reviews(self, *fields: str) -> tuple[DataFrame, DataFrame]:
        """Return materialized `flagged_places` and `reviews`, deduplicating the reviews only once."""

        def add_mention_flags(entries: DataFrame) -> DataFrame:
            return mark_mentions(entries).drop(
                "processed", *{"text"}.difference(fields)
            )

        reviews = materialize(
            self.reviews(
                *dict.fromkeys(["text", *fields]), mark=add_mention_flags, null_id=True
            )
        )
        reviews_with_id = reviews.filter(isnotnull("review_id")).drop(
            "mentions_dish", "cleaned_mentions_dish"
        )
        return materialize(flag_places(self.places(), reviews)), reviews_with_id

    def matched_reviews(self, *fields: str) -> tuple[DataFrame, DataFrame]:
        """Return `flagged_places` and the `cleaned_reviews` of matched places only, to avoid scoring the rest."""
        places, reviews = self.places_with_reviews("text", *fields)
        matched_place_ids = places.filter("matched").select("place_id")
        return places, clean_text(
            salted_join(reviews, matched_place_ids, ["place_id"], "semi")
        )

    def delivery(self) -> DataFrame:
        """Build the crawl delivery's raw table rows directly from the archived file contents."""
        return crawl.load_bodies(self.table("crawl_files"))

    def raw_documents(self) -> DataFrame:
        """Return the documents from the valid crawl files."""
        return crawl.documents(self.delivery())

    def vocabulary(self, lemmas: bool = False) -> Vocabulary:
        """Return the word vectors, excluding stop words."""
        lemma_forms = self.table("lemma_forms") if lemmas else None
        return Vocabulary(
            self.table("term_vectors"), self.table("stop_words"), lemma_forms
        )

    def scorer(self) -> Scorer:
        """Build the topic scorer from the lexicon."""
        return text_models.build_topic_scorer(self)

    def extractor(self) -> Extractor:
        """Build the keyword extractor from the vocabulary tables."""
        return text_models.build_keyword_extractor(self)

    def settled_points(self) -> DataFrame:
        """Return the finalized data points of the current series for each keyword and region."""
        return trends.filter_finalized_points(
            trends.build_daily_series(
                trends.newest_responses(self.table("trend_polls"))
            )
        )

    def news_mentions(self) -> DataFrame:
        """Return the dated articles from the news history."""
        return media.news_mentions(
            news.merge_polls_into_history(
                self.table("news_polls"), self.table("news_sheet")
            )
        )

    def mentions(self) -> DataFrame:
        """Union the dated articles with the dated videos that match the search, across all channels."""
        relevant_videos = videos.filter_by_search(
            videos.get_latest_videos(self.table("video_polls"))
        )
        return self.news_mentions().unionByName(
            media.videos_to_mentions(relevant_videos)
        )

    def poll_log(self) -> DataFrame:
        """Return the polls of all feeds, including duplicates."""
        return reduce(
            DataFrame.union, (feed.poll_log(self.table(feed.table)) for feed in FEEDS)
        )

    def last_poll_time(self) -> datetime | None:
        """Return the latest `polled_at` across all feeds, or None if there are no polls."""
        return self.poll_log().agg(F.max("polled_at")).first()[0]

    def land_crawl(self) -> str:
        """Write the crawl files to a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        replay.replay_crawl(self, landing_dir)
        return landing_dir

    def land_polls(self, *feeds: Feed) -> str:
        """Write the given feeds' responses to a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        replay.replay_polls(self, landing_dir, feeds)
        return landing_dir

    def land_documents(self, review_fields: Iterable[str]) -> str:
        """Write the place documents to a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        replay.replay_documents(self, landing_dir, review_fields)
        return landing_dir

    def new_tables(self) -> ReviewTables:
        """Create empty review tables in the shared scratch directory."""
        return ReviewTables(self.spark, new_scratch_path(self.spark, "tables"))

    def cleaned_tables(self) -> ReviewTables:
        """Create review tables and populate only review_processed, the input to the text stages."""
        tables = self.new_tables()
        tables.processed.replace(
            process_reviews(extract.current_reviews(self.documents()))
        )
        return tables

    def new_dashboard(self) -> Dashboard:
        """Create an empty dashboard in the shared scratch directory."""
        return Dashboard(self.spark, new_scratch_path(self.spark, "dashboard"))
