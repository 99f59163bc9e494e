"""Read the archive, a folder of Parquet tables containing all crawl deliveries, feed polls and word lists."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stallwatch.sources import schemas


class Archive:
    """Reader for the `<name>.parquet` tables in a folder, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a full archived table by name."""
        return self.spark.read.schema(schemas.ARCHIVED_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def documents(
        self, review_fields: Iterable[str] = schemas.REVIEW_FIELDS
    ) -> DataFrame:
        """Read the crawled place documents, pruning their nested reviews to `review_fields`."""
        schema = schemas.place_documents_schema(review_fields)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/place_docs.parquet"
        )
