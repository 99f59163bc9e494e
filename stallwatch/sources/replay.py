"""Replay archived rows into a landing folder in their original file formats for backfills.

Jobs that read landed files can then reprocess historical data. Values are not modified.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch.functions.times import micros_since_epoch
from stallwatch.sources import files, schemas
from stallwatch.sources.archive import Archive
from stallwatch.sources.polls import FEEDS, Feed

COMPRESSION_THRESHOLD_BYTES = 64 * 1024

# File systems limit names to about 255 bytes, so leave room for the IDs and suffix.
MAX_PATH_SEGMENT_LENGTH = 200


def replay_documents(
    archive: Archive, folder: str, review_fields: Iterable[str] = schemas.REVIEW_FIELDS
) -> None:
    """Write archived place documents to the landing folder as Parquet files, in no particular order."""
    _repartition_if_few_files(archive.documents(review_fields)).write.mode(
        "append"
    ).parquet(folder)


def replay_polls(archive: Archive, folder: str, feeds: Iterable[Feed] = FEEDS) -> None:
    """Write archived feed responses to the landing folder as JSON files, in no particular order."""
    for feed in feeds:
        feed.land(_repartition_if_few_files(archive.table(feed.table)), folder)


def replay_crawl(
    archive: Archive,
    folder: str,
    compress_from_bytes: int = COMPRESSION_THRESHOLD_BYTES,
) -> None:
    """Write one landing file per archived crawl row, gzipping files of at least `compress_from_bytes`.

    Each file name encodes the archived file ID and arrival time, which the loader parses.
    """
    crawl_files_df = _repartition_if_few_files(archive.table("crawl_files")).withColumn(
        "landed_at", micros_since_epoch("landed_at")
    )
    write_partition = partial(
        _write_files, files.make_folder(archive.spark, folder), compress_from_bytes
    )
    crawl_files_df.mapInArrow(write_partition, "file_id bigint").write.format(
        "noop"
    ).mode("append").save()


def _repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores; otherwise avoid the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def _write_files(
    folder_uri: str, compress_from_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per row. Names and contents depend only on the row, so task retries are idempotent."""
    filesystem, root = files.open_store(folder_uri)
    for batch in batches:
        for file_id, landed_at, file_name, body in zip(
            *batch.select(["file_id", "landed_at", "file_name", "body"])
        ):
            content = body.as_buffer()
            relative_path = f"{file_id}~{landed_at}~{_escape_name(file_name.as_py())}"
            if len(content) >= compress_from_bytes:
                content = gzip.compress(content, compresslevel=1, mtime=0)
                relative_path = f"{relative_path}.gz"
            if "/" in relative_path:
                filesystem.create_dir(f"{root}/{relative_path.rpartition('/')[0]}")
            with filesystem.open_output_stream(
                f"{root}/{relative_path}", compression=None
            ) as stream:
                stream.write(content)
        yield batch.select(["file_id"])


def _escape_name(name: str) -> str:
    """Escape a file name so it is valid on any file system, splitting long names into subfolders."""
    escaped = re.sub(
        rb"[^A-Za-z0-9.-]|\.(?=gz\Z)",
        lambda match: b"@%02X" % match[0][0],
        name.encode(),
    ).decode()
    segments = (
        escaped[start : start + MAX_PATH_SEGMENT_LENGTH]
        for start in range(0, len(escaped), MAX_PATH_SEGMENT_LENGTH)
    )
    return "/~".join(segments)
