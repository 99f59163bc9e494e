"""Parse raw JSON documents into the schema of the archived place documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from stallwatch.functions import ColumnOrName
from stallwatch.functions.variants import as_boolean, as_double, as_integer, as_text
from stallwatch.sources.schemas import REVIEW_FIELDS

PLACE_TEXT_FIELDS = (
    "place_id",
    "title",
    "category_name",
    "city",
    "country_code",
    "address",
    "located_in",
    "neighborhood",
    "street",
    "postal_code",
)
CONVERTERS_BY_TYPE = {"string": as_text, "bigint": as_integer, "boolean": as_boolean}


def parse_raw_documents(documents: DataFrame) -> DataFrame:
    """Parse each raw document into a typed row. Missing keys and values of the wrong type become null.

    JSON keys are the camelCase column names and are case-sensitive. Non-object elements of `reviews`
    become null, so the others keep their positions. The file's arrival time is used as `crawled_at`,
    and ties are broken by `crawl_id`, which here is the struct (file_id, doc_index).
    """
    schema = (
        f"struct<{_variant_fields([*PLACE_TEXT_FIELDS, 'phone', 'reviews_count', 'url'])},"
        f" location: struct<lat: variant, lng: variant>, reviews: array<struct<{_variant_fields(REVIEW_FIELDS)}>>>"
    )
    place = col("place")
    location = place["location"]
    return documents.withColumn("place", try_variant_get("src", "$", schema)).select(
        struct("file_id", "doc_index").alias("crawl_id"),
        col("landed_at").alias("crawled_at"),
        *(as_text(place[_json_key(name)]).alias(name) for name in PLACE_TEXT_FIELDS),
        struct(
            as_double(location["lat"]).alias("lat"),
            as_double(location["lng"]).alias("lng"),
        ).alias("location"),
        as_text(place["phone"]).alias("phone"),
        as_integer(place["reviewsCount"]).alias("reviews_count"),
        as_text(place["url"]).alias("url"),
        transform(place["reviews"], _parse_review).alias("reviews"),
    )


def place_fields() -> list[ColumnOrName]:
    """Return the place-level columns of a parsed document, with the `location` struct flattened."""
    coordinates = col("location.lat").alias("latitude"), col("location.lng").alias(
        "longitude"
    )
    return [*PLACE_TEXT_FIELDS, *coordinates, "phone", "reviews_count", "url"]


def flatten_review_entries(parsed_documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per review. A document with no reviews yields a single row."""
    indexed_reviews = transform(
        "reviews", lambda entry, index: entry.withField("entry_index", index)
    )
    entries = parsed_documents.withColumn(
        "entry", explode_outer(array_compact(indexed_reviews))
    )
    review_fields = (f"entry.{name}" for name in REVIEW_FIELDS)
    return entries.select(
        "crawl_id.*", "entry.entry_index", *place_fields(), *review_fields
    )


def _parse_review(entry: Column) -> Column:
    fields = (
        CONVERTERS_BY_TYPE[dtype](entry[_json_key(name)]).alias(name)
        for name, dtype in REVIEW_FIELDS.items()
    )
    return when(entry.isNotNull(), struct(*fields))


def _variant_fields(columns: Iterable[str]) -> str:
    return ", ".join(f"{_json_key(name)}: variant" for name in columns)


def _json_key(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(word.title() for word in rest)
