"""List files recursively into a DataFrame using a distributed breadth-first traversal.

Spark's built-in listing collects all names on the driver, and omits empty files and names that begin
with a dot or an underscore.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, timestamp_millis

from stallwatch.sources import files
from stallwatch.sources.scratch import materialize

ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its full `path`, `size`, `modified` time, and the `store` and `key` to open it.

    Raises FileNotFoundError if the path does not exist. If the path is a file, only that file is listed.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is nothing at {folder}")
    store_uri = files.to_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.open_store(store_uri)
        for batch in batches:
            for key in batch["key"].to_pylist():
                path_info = filesystem.get_file_info(key or root)
                entries = (
                    [path_info]
                    if path_info.is_file
                    else filesystem.get_file_info(fs.FileSelector(path_info.path))
                )
                for infos in batched(
                    (info for info in entries if info.type != fs.FileType.NotFound),
                    ENTRIES_PER_BATCH,
                ):
                    yield pa.record_batch(
                        {
                            "path": [
                                unquote(store_uri).rstrip("/")
                                + info.path[len(root.rstrip("/")) :]
                                for info in infos
                            ],
                            "key": [info.path for info in infos],
                            "size": pa.array([info.size for info in infos], pa.int64()),
                            "modified": pa.array(
                                [(info.mtime_ns or 0) // 10**6 for info in infos],
                                pa.int64(),
                            ),
                        }
                    )

    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("key"))
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(
                folders_df.mapInArrow(
                    list_entries, "path string, key string, size long, modified long"
                )
            )
        )
        folders_df = level_dfs[-1].filter(isnull("size")).select("key")
        if folders_df.isEmpty():
            break
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
    files_df = reduce(DataFrame.union, level_dfs).filter(isnotnull("size"))
    return files_df.withColumns(
        {"modified": timestamp_millis("modified"), "store": lit(store_uri)}
    )
