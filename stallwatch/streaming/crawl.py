"""Ingest crawled files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.sources import crawl
from stallwatch.sources.listing import list_files
from stallwatch.sources.scratch import materialize
from stallwatch.sources.tables import MicroBatch, Table
from stallwatch.streaming.job import StreamJob


class CrawlLoad(StreamJob):
    """Append each incoming file to the raw table exactly once and record its load status.

    The raw table is shared with `ReviewTables` under the same root. Spark's file source skips empty
    files and names starting with a dot or an underscore, and keeps every file name it has seen in
    memory. The stream therefore acts only as a trigger: each micro-batch lists the landing directory and
    loads the files missing from the load report. Files must arrive atomically, by rename or upload.
    """

    name = "crawl_load"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.raw = Table(spark, f"{root}/raw_table")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        self._landing, self._files_per_append = landing_dir, files_per_batch
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        landed_files = crawl.add_file_metadata(list_files(self.spark, self._landing))
        if not self.raw.exists():
            self.raw.append(crawl.read_files(landed_files.limit(0)))
        while True:
            new_files = landed_files.join(
                crawl.build_load_report(self.raw.read()), "file_id", "anti"
            )
            if self._files_per_append:
                new_files = new_files.orderBy("landed_at", "file_id").limit(
                    self._files_per_append
                )
            new_files = materialize(new_files)
            if new_files.isEmpty():
                return
            self.raw.append(crawl.read_files(new_files))

    def result(self) -> DataFrame:
        """Return the load report, with one row per file."""
        return crawl.build_load_report(self.raw.read())
