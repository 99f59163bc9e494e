"""Pipeline stages that build the place and review tables.

    crawl files -> raw_table -+-> reviewer
                              +-> place --+-> place, with matched
                              +-> review -+
                                     +-> review_processed -+-> review_topics
                                                           +-> review_keywords

Every stage reads stored tables and fully overwrites its output, so it can also be run independently.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.operators.columns import header_name
from stallwatch.reviews import extract
from stallwatch.reviews.cleaning import process_reviews, review_texts
from stallwatch.reviews.documents import parse_raw_documents
from stallwatch.reviews.keywords import Extractor, explode_keywords
from stallwatch.reviews.matching import flag_places, mark_mentions
from stallwatch.reviews.topics import Scorer, rank_topics
from stallwatch.session import preferred_settings
from stallwatch.settings import ReviewSettings
from stallwatch.sources import crawl
from stallwatch.sources.files import small_file_settings
from stallwatch.sources.keyed_tables import KeyedTable
from stallwatch.sources.scratch import scratch_scope
from stallwatch.sources.tables import Table

log = logging.getLogger(__name__)

PLACE_SCHEMA = """
    place_id string, title string, category_name string, city string, country_code string, address string,
    located_in string, neighborhood string, street string, postal_code {postal_code}, latitude double,
    longitude double, phone string, reviews_count bigint, url string
"""
REVIEWER_SCHEMA = (
    "reviewer_id string, is_local_guide boolean, reviewer_number_of_reviews bigint"
)
REVIEW_SCHEMA = """
    place_id string, review_id string, published_date timestamp_ntz, stars bigint, text string,
    likes_count bigint, reviewer_id string, reviewer_number_of_reviews bigint
"""
PROCESSED_SCHEMA = """
    place_id string, review_id string, published_date timestamp_ltz, stars bigint, text string,
    likes_count bigint, reviewer_id string, processed string
"""
TOPICS_SCHEMA = "review_id string, label string, score double, rank int"
KEYWORDS_SCHEMA = "review_id string, keyword string"

# The column names that the dashboards expect in the three derived tables.
PROCESSED_HEADERS = tuple(map(header_name, (*extract.REVIEW_COLUMNS, "processed")))
TOPICS_HEADERS = ("REVIEWID", "LABELS", "SCORES", "RANK")
KEYWORDS_HEADERS = ("REVIEWID", "KEYWORDS")


class ReviewTables:
    """The tables under one folder, and the stages that write them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ReviewSettings = ReviewSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self.raw = Table(spark, f"{root}/raw_table")
        self.raw_delivery = Table(spark, f"{root}/raw_delivery")
        place_schema = PLACE_SCHEMA.format(
            postal_code="string" if settings.postal_code_as_text else "bigint"
        )
        self.place = Table(spark, f"{root}/place", place_schema)
        self.reviewer = KeyedTable(
            spark, f"{root}/reviewer", ["reviewer_id"], REVIEWER_SCHEMA
        )
        review_key = ["review_id"]
        self.review = KeyedTable(spark, f"{root}/review", review_key, REVIEW_SCHEMA)
        self.processed = KeyedTable(
            spark,
            f"{root}/review_processed",
            review_key,
            PROCESSED_SCHEMA,
            PROCESSED_HEADERS,
        )
        self.topics = KeyedTable(
            spark, f"{root}/review_topics", review_key, TOPICS_SCHEMA, TOPICS_HEADERS
        )
        self.keywords = KeyedTable(
            spark,
            f"{root}/review_keywords",
            review_key,
            KEYWORDS_SCHEMA,
            KEYWORDS_HEADERS,
        )
        self.pending = Table(spark, f"{root}/pending_reviews", "review_id string")
        self._flagged_place = Table(
            spark, self.place.path, f"{place_schema}, matched boolean"
        )

    def rebuild(
        self,
        crawl_dir: str,
        scorer: Scorer,
        extractor: Extractor,
        json_lines: bool = False,
    ) -> None:
        """Run every stage, starting from the crawl files."""
        self.load(crawl_dir, json_lines=json_lines)
        self.normalize()
        self.match()
        self.clean()
        self.score_topics(scorer)
        self.extract_keywords(extractor)

    def load(
        self, crawl_dir: str, reset: bool = True, json_lines: bool = False
    ) -> None:
        """Load a folder of crawl files into the raw table, overwriting if `reset` is set and appending otherwise.

        `json_lines` requires that no value spans lines, and allows a large file to be split across tasks.
        """
        read = crawl.read_json_lines if json_lines else crawl.read_folder
        write = self.raw.replace if reset else self.raw.append
        with scratch_scope(self.spark), preferred_settings(
            self.spark, small_file_settings(self.spark)
        ):
            write(read(self.spark, crawl_dir))
        report_skipped_files(self.raw)

    def normalize(self) -> None:
        """Rebuild the place, reviewer and review tables from the raw table, parsing it only once."""
        with scratch_scope(self.spark):
            visits, review_entries = extract.materialize_visits_and_entries(
                parse_raw_documents(crawl.documents(self.raw.read()))
            )
            self.extract_places(visits)
            self.reviewer.replace(
                extract.deduplicate_reviewers(
                    review_entries, self.settings.null_count_wins
                )
            )
            self.review.replace(
                extract.deduplicate_reviews(
                    review_entries, self.settings.null_count_wins
                )
            )

    def extract_places(self, documents: DataFrame) -> None:
        """Overwrite the place table with the current places from parsed documents."""
        self.place.replace(
            extract.current_places(documents, self.settings.postal_code_as_text)
        )

    def extract_reviewers(self, documents: DataFrame) -> None:
        """Overwrite the reviewer table with the current reviewers from parsed documents."""
        self.reviewer.replace(
            extract.current_reviewers(documents, self.settings.null_count_wins)
        )

    def extract_reviews(self, documents: DataFrame) -> None:
        """Overwrite the review table with the current reviews from parsed documents."""
        self.review.replace(
            extract.current_reviews(documents, self.settings.null_count_wins)
        )

    def match(self, places: DataFrame | None = None) -> None:
        """Rewrite the place table with the `matched` flag, using `places` if given or else its existing rows."""
        dish = self.settings.dish
        places = self.place.read() if places is None else places
        self._flagged_place.replace(
            flag_places(places, mark_mentions(self.review.read(), dish), dish)
        )

    def clean(self) -> None:
        """Overwrite review_processed with the cleaned reviews."""
        self.processed.replace(
            process_reviews(
                self.review.read(), self.settings.zone, self.settings.keep_tail
            )
        )

    def score_topics(self, scorer: Scorer) -> None:
        """Overwrite review_topics with the ranked labels of every cleaned text."""
        with scratch_scope(self.spark):
            self.topics.replace(
                rank_topics(
                    review_texts(self.processed.read()), scorer, self.settings.labels
                )
            )

    def extract_keywords(self, extractor: Extractor) -> None:
        """Overwrite review_keywords with the keywords of every cleaned text."""
        with scratch_scope(self.spark):
            self.keywords.replace(
                explode_keywords(extractor(review_texts(self.processed.read())))
            )

    def create_views(self, database: str) -> None:
        """Create a same-named view in `database` for each typed and derived table. Views reflect later writes."""
        for table in (
            self.place,
            self.reviewer,
            self.review,
            self.processed,
            self.topics,
            self.keywords,
        ):
            if table.exists():
                table.create_view(f"{database}.{table.path.rpartition('/')[2]}")


def report_skipped_files(raw_table: Table) -> int:
    """Log a warning if the raw table records malformed files, and return their count."""
    skipped_count = (
        crawl.build_load_report(raw_table.read())
        .filter(col("status") == "skipped")
        .count()
    )
    if skipped_count:
        log.warning(
            "%d broken files were skipped; the load record in %s names them and says why",
            skipped_count,
            raw_table.path,
        )
    return skipped_count
