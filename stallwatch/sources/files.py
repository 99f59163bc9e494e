"""Utilities for folders and small metadata files on any file system configured in the Spark session."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader. By default, each micro-batch reads all new files."""
    # By default Spark would ignore a late-arriving file whose modification time is a week behind the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for reading a landing folder with many small files, often just a few kilobytes each.

    By default Spark estimates the cost of opening a file at 4 MB and lists each path in a separate task.
    Tasks would then read only 32 files each and write equally small output files.
    """
    return {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder and its subfolders."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getFileCount()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder and its subfolders."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every session."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI for `open_store`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def open_store(full_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI. Used on executors, which have no Spark session."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", full_uri))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return to_uri(spark, folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already published {path}")
