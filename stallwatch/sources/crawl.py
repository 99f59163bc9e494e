"""Ingest crawled JSON files into the raw table: one row per document, or one for a file with no documents.

Files named *.json or *.json.gz are loaded, or skipped entirely if any part is not standard JSON; all
other files are ignored. Every row includes its file's load status, so a single write stores the data
for both `documents` and `build_load_report` and keeps them consistent.
"""

import gzip
import io
import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    translate,
    try_parse_json,
    try_url_decode,
    try_variant_get,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.functions.times import timestamp_ntz_from_micros
from stallwatch.functions.variants import as_text, json_type
from stallwatch.sources.files import open_store
from stallwatch.sources.json_text import Document, read_documents
from stallwatch.sources.listing import list_files
from stallwatch.sources.scratch import materialize

FILE_COLUMNS = ("file_id", "file_name", "landed_at")
PARSE_RESULT_SCHEMA = (
    "reason string, documents bigint, doc_index int, document string, stand_in string"
)
READ_ERRORS = (ValueError, RecursionError, gzip.BadGzipFile, EOFError, zlib.error)
# Approximate text buffer limit per task. Larger files are read twice: once to validate and once to load.
HELD_CHARS, ROW_OVERHEAD_CHARS = 16 * 2**20, 200
BYTES_PER_TASK = 128 * 2**20
FILE_OPENING_BYTES = 64 * 2**10

# A file replayed from the archive is named <file id>~<arrival in microseconds>~<escaped name>.
REPLAYED_PATH_PATTERN = r"/(-?\d+)~(-?\d+)~((?:[A-Za-z0-9.@-]++|/~)*+)\z"

Opener = Callable[[], BinaryIO]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files of any name, size and layout into raw rows. Each file is read by a single task."""
    return read_files(add_file_metadata(list_files(spark, folder)))


def add_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add `FILE_COLUMNS` to the output of `list_files`."""
    return files_df.select(*_file_metadata_columns(col("path"), col("modified")), "*")


def read_files(files_df: DataFrame) -> DataFrame:
    """Read the listed files into raw rows. `files_df` must be materialized output of `add_file_metadata`."""

    def iter_openers(batch: pa.RecordBatch) -> Iterator[Opener]:
        cached_open_store = cache(open_store)
        for store_uri, key in zip(batch["store"].to_pylist(), batch["key"].to_pylist()):
            yield partial(
                cached_open_store(store_uri)[0].open_input_stream, key, compression=None
            )

    read_cost_bytes = (
        files_df.agg(F.sum(col("size") + FILE_OPENING_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(read_cost_bytes / BYTES_PER_TASK),
    )
    repartitioned_df = files_df.repartition(num_partitions, "key").withColumn(
        "gzipped", col("key").endswith(".gz")
    )
    return _add_file_status(_read_bodies(repartitioned_df, FILE_COLUMNS, iter_openers))


def load_bodies(files_df: DataFrame) -> DataFrame:
    """Like `read_folder`, but for files stored as rows of (`file_id`, `file_name`, `landed_at`, `body`)."""
    return _add_file_status(_read_column(files_df, FILE_COLUMNS, "body"))


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_folder`, but splits large files across tasks. No JSON value may span multiple lines.

    Spark splits each file into blocks, and tasks validate and index the documents in each block. Per-block
    aggregates then determine the file's load status and each block's index offset. Files that Spark's
    reader omits are read without splitting.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    position_columns = col("_metadata.file_block_start").alias(
        "block"
    ), monotonically_increasing_id().alias("line")
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    text_df = text_df.select(
        *_file_metadata_columns(path, col("_metadata.file_modification_time")),
        *position_columns,
        "value",
    )
    parsed_df = materialize(
        _read_column(text_df, [*FILE_COLUMNS, "block", "line"], "value")
    )

    file_window = Window.partitionBy("file_id")
    block_stats_df = (
        parsed_df.groupBy(*FILE_COLUMNS, "block")
        .agg(count("doc_index").alias("found"), F.min("reason").alias("reason"))
        .select(
            *FILE_COLUMNS,
            "block",
            F.min("reason").over(file_window).alias("reason"),
            F.sum("found").over(file_window).alias("documents"),
            (F.sum("found").over(file_window.orderBy("block")) - col("found")).alias(
                "before_block"
            ),
        )
        .withColumn("documents", when(isnull("reason"), col("documents")).otherwise(0))
    )
    documents_df = parsed_df.where(isnotnull("doc_index")).drop(
        "file_name", "landed_at", "reason", "documents"
    )
    index_in_block = (
        row_number().over(
            Window.partitionBy("file_id", "block").orderBy("line", "doc_index")
        )
        - 1
    )
    loaded_df = documents_df.join(
        block_stats_df.where("documents > 0"), ["file_id", "block"]
    )
    loaded_df = loaded_df.withColumn(
        "doc_index", (col("before_block") + index_in_block).cast("int")
    )
    files_without_documents_df = (
        block_stats_df.where("documents = 0")
        .select(*FILE_COLUMNS, "reason", "documents")
        .distinct()
    )
    unread_files_df = materialize(
        add_file_metadata(list_files(spark, folder)).join(
            block_stats_df, "file_id", "anti"
        )
    )
    return _add_file_status(
        loaded_df.unionByName(files_without_documents_df, allowMissingColumns=True)
    ).union(read_files(unread_files_df))


def documents(raw_df: DataFrame) -> DataFrame:
    """Parse each raw document into the variant column `src`, which is null above the 128 MB variant limit.

    Documents are stored verbatim and parsed on read because Parquet's variant encoding may rescale
    numbers, and the typed tables must distinguish the postal code 17 from the number 17.0.
    """
    src = try_parse_json(coalesce("stand_in", "document")).alias("src")
    return raw_df.where(isnotnull("doc_index")).select(
        "file_id", "doc_index", "landed_at", src
    )


def summarize_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's place ID (null unless it is a JSON string) and the length of its review array."""
    place_id = try_variant_get("src", "$.placeId", "variant")
    reviews = try_variant_get("src", "$.reviews", "array<variant>")
    return documents_df.select(
        "file_id",
        "doc_index",
        when(json_type(place_id) == "string", as_text(place_id)).alias("place_id"),
        coalesce(array_size(reviews), lit(0)).alias("review_elements"),
    )


def build_load_report(raw_df: DataFrame) -> DataFrame:
    """Return one row per file in the raw table with its status: loaded, skipped (with a reason) or ignored."""
    first_rows_df = raw_df.where(coalesce("doc_index", lit(0)) == 0)
    return first_rows_df.select("file_id", "file_name", "status", "documents", "reason")


def _file_metadata_columns(path: Column, modified: Column) -> list[Column]:
    """Derive a file's ID, name and arrival time from its name if replayed, otherwise from file system metadata."""
    path_without_gz = regexp_replace(path, r"\.gz\z", "")
    file_id, arrival_micros, escaped_name = (
        regexp_extract(path_without_gz, REPLAYED_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    replayed_name = when(
        file_id != "", try_url_decode(translate(escaped_name, "@/~", "%"))
    )
    return [
        coalesce(
            file_id.try_cast("bigint"), xxhash64(regexp_replace(path, r"^\w+:/*", ""))
        ).alias("file_id"),
        coalesce(replayed_name, substring_index(path_without_gz, "/", -1)).alias(
            "file_name"
        ),
        timestamp_ntz_from_micros(
            coalesce(arrival_micros.try_cast("bigint"), unix_micros(modified))
        ).alias("landed_at"),
    ]


def _read_column(
    rows: DataFrame, passthrough_columns: Iterable[str], body_column: str
) -> DataFrame:
    def iter_openers(batch: pa.RecordBatch) -> Iterator[Opener]:
        return (partial(io.BytesIO, body.as_py() or b"") for body in batch["body"])

    bodies_df = rows.select(
        *passthrough_columns,
        col(body_column).cast("binary").alias("body"),
        lit(False).alias("gzipped"),
    )
    return _read_bodies(bodies_df, passthrough_columns, iter_openers)


def _read_bodies(
    bodies_df: DataFrame,
    passthrough_columns: Iterable[str],
    iter_openers: Callable[[pa.RecordBatch], Iterator[Opener]],
) -> DataFrame:
    """Return the passthrough and `PARSE_RESULT_SCHEMA` columns per document, or once for a body with none."""
    passthrough_columns, result_schema = list(passthrough_columns), StructType.fromDDL(
        PARSE_RESULT_SCHEMA
    )
    result_type = pa.struct(to_arrow_schema(result_schema))

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_batch = batch.select(passthrough_columns).take(
            pa.array(row_indices, pa.int64())
        )
        return pa.record_batch(
            [*passthrough_batch.columns, *pa.array(results, result_type).flatten()],
            [*passthrough_columns, *result_type.names],
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_chars = [], [], 0
            flags = zip(batch["wanted"].to_pylist(), batch["gzipped"].to_pylist())
            for row_index, (opener, (is_json, is_gzipped)) in enumerate(
                zip(iter_openers(batch), flags)
            ):
                for *parse_metadata, document in _iter_parse_results(
                    opener if is_json else io.BytesIO, is_gzipped
                ):
                    row_indices.append(row_index)
                    results.append((*parse_metadata, *(document or (None, None))))
                    buffered_chars += (
                        len(document.text) + ROW_OVERHEAD_CHARS if document else 0
                    )
                    if buffered_chars > HELD_CHARS:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_chars = [], [], 0
            yield build_output_batch(batch, row_indices, results)

    schema = StructType([*bodies_df.select(passthrough_columns).schema, *result_schema])
    return bodies_df.withColumn("wanted", _is_json_file()).mapInArrow(
        parse_batches, schema
    )


def _iter_parse_results(
    opener: Opener, is_gzipped: bool
) -> Iterator[tuple[str | None, int, int | None, Document | None]]:
    """Yield (error reason, document count, index, document) per document, or once for an empty or invalid body."""

    def iter_documents() -> Iterator[Document]:
        with opener() as stream:
            content = gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
            yield from read_documents(io.TextIOWrapper(content, "utf-8", newline=""))

    buffered_documents = []
    document_count = 0
    total_chars = 0
    try:
        for document_count, document in enumerate(iter_documents(), 1):
            total_chars += len(document.text) + ROW_OVERHEAD_CHARS
            if total_chars <= HELD_CHARS:
                buffered_documents.append(document)
    except READ_ERRORS as error:
        yield str(error), 0, None, None
        return
    if document_count == 0:
        yield None, 0, None, None
    for index, document in enumerate(
        buffered_documents
        if len(buffered_documents) == document_count
        else iter_documents()
    ):
        yield None, document_count, index, document


def _add_file_status(parsed_df: DataFrame) -> DataFrame:
    status = (
        when(~_is_json_file(), "ignored")
        .when(isnotnull("reason"), "skipped")
        .otherwise("loaded")
    )
    return parsed_df.select(
        *FILE_COLUMNS,
        status.alias("status"),
        *StructType.fromDDL(PARSE_RESULT_SCHEMA).names,
    )


def _is_json_file() -> Column:
    return col("file_name").endswith(".json")
