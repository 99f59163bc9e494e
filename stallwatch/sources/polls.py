"""Feed responses that a fetcher has landed as JSON Lines files, one response per line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, inline, lit

from stallwatch.sources import schemas
from stallwatch.sources.files import file_stream

# Failed requests are still written as responses. A malformed line indicates a fetcher bug
# and must fail the job before it publishes a sheet with missing rows.
JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class Feed:
    """A polled feed, defined by its landing subfolder, its archived table and its array column of records."""

    name: str
    table: str
    records: str

    @property
    def schema(self) -> str:
        """The response schema as a DDL string."""
        return schemas.ARCHIVED_TABLES[self.table]

    def folder(self, landing_folder: str) -> str:
        """Return the path to this feed's responses within the landing folder."""
        return f"{landing_folder}/{self.name}"

    def read(self, spark: SparkSession, landing_folder: str) -> DataFrame:
        """Read all of this feed's responses currently in the landing folder."""
        return (
            spark.read.schema(self.schema)
            .options(**JSON_OPTIONS)
            .json(self.folder(landing_folder))
        )

    def no_responses(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the response schema."""
        return (
            spark.range(0)
            .limit(0)
            .select(inline(array().cast(f"array<struct<{self.schema}>>")))
        )

    def stream(
        self,
        spark: SparkSession,
        landing_folder: str,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Return a streaming DataFrame of responses from the landing folder."""
        return (
            file_stream(spark, self.schema, files_per_batch)
            .options(**JSON_OPTIONS)
            .json(self.folder(landing_folder))
        )

    def land(self, responses_df: DataFrame, landing_folder: str) -> None:
        """Append responses to the landing folder in the fetcher's format."""
        responses_df.write.mode("append").options(**JSON_OPTIONS).json(
            self.folder(landing_folder)
        )

    def poll_log(self, responses_df: DataFrame) -> DataFrame:
        """Return `feed`, `poll_id`, `polled_at` and the record count (`size`, null on failure) for each response."""
        record_count = array_size(self.records).alias("size")
        return responses_df.select(
            lit(self.name).alias("feed"), "poll_id", "polled_at", record_count
        )


TRENDS = Feed("trends", "trend_polls", "points")
NEWS = Feed("news", "news_polls", "articles")
VIDEOS = Feed("videos", "video_polls", "result_items")
FEEDS = (TRENDS, NEWS, VIDEOS)
