"""Queries for inspecting the individual ingestion and storage steps of a crawl delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    map_keys,
    sort_array,
    try_variant_get,
)

from stallwatch.functions.variants import as_double, as_integer, as_text, json_type
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import extract
from stallwatch.reviews.documents import place_fields, parse_raw_documents
from stallwatch.reviews.matching import count_mentions, mark_mentions
from stallwatch.sources import crawl
from stallwatch.sources.scratch import new_scratch_path
from stallwatch.sources.tables import Table


def raw_document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crawl files to the raw table and return each document's JSON type and top-level keys."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.load(inputs.land_crawl(), reset=False)
    keys = sort_array(map_keys(try_variant_get("src", "$", "map<string, variant>")))
    return crawl.documents(tables.raw.read()).select(
        "file_id",
        "doc_index",
        json_type(col("src")).alias("json_type"),
        concat_ws(",", keys).alias("key_names"),
    )


def documents_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each valid file and flag whether they were wrapped in a JSON array."""
    inputs = QueryInputs(spark, data_dir)
    counts = (
        inputs.raw_documents().groupBy("file_id").agg(count("*").alias("documents"))
    )
    layouts = inputs.table("crawl_files").select(
        "file_id", col("body").rlike(r"\A\s*\[").alias("in_array")
    )
    return layouts.join(counts, "file_id")


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl files and report which were loaded, skipped as malformed or ignored by file name."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.load(inputs.land_crawl())
    return crawl.build_load_report(tables.raw.read()).drop("reason")


def values_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract top-level, nested and array element values from each raw document by JSON path."""
    field_specs = {
        "place_id": (as_text, "$.placeId"),
        "latitude": (as_double, "$.location.lat"),
        "longitude": (as_double, "$.location.lng"),
        "first_stars": (as_integer, "$.reviews[0].stars"),
    }
    columns = (
        cast(try_variant_get("src", path, "variant")).alias(name)
        for name, (cast, path) in field_specs.items()
    )
    return (
        QueryInputs(spark, data_dir)
        .raw_documents()
        .select("file_id", "doc_index", *columns)
    )


def typed_place_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declared place fields of each raw document into typed columns."""
    return parse_raw_documents(QueryInputs(spark, data_dir).raw_documents()).select(
        "crawl_id.*", *place_fields()
    )


def stored_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table and read back three columns, pruning the rest."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviews(inputs.documents())
    return tables.review.read().select("place_id", "review_id", "stars")


def stored_dish_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dish mention counts per place to a table using the DataFrame's schema, and read them back."""
    table = Table(spark, new_scratch_path(spark, "mentions"))
    table.replace(
        count_mentions(
            QueryInputs(spark, data_dir).reviews(
                "text", mark=mark_mentions, null_id=True
            )
        )
    )
    return table.read()


def rewritten_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all place visits to a table, deduplicate it in place and return the result."""
    table = Table(spark, new_scratch_path(spark, "visits"))
    table.replace(extract.place_visits(QueryInputs(spark, data_dir).documents()))
    table.replace(table.read().distinct())
    return table.read()
