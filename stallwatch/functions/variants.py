"""Type conversions for JSON values stored as variants. Values of an incompatible type become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    is_variant_null,
    lower,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

NUMERAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Integers wider than 64 bits, such as unquoted 21-digit IDs, are stored as decimals with scale 0.
MAX_DECIMAL_DIGITS = 38
TEXT_VARIANT_TYPES = (
    "STRING",
    "BIGINT",
    *(f"DECIMAL({digits},0)" for digits in range(19, MAX_DECIMAL_DIGITS + 1)),
)
# A value too long for a variant is stored as an object that maps one of these keys to an array of chunks.
LONG_STRING = "stallwatch_long_string"
LONG_INTEGER = "stallwatch_long_integer"


def as_text(value: Column) -> Column:
    """Return a JSON string unchanged, or a JSON integer as a string."""
    text = when(
        schema_of_variant(value).isin(*TEXT_VARIANT_TYPES), value.try_cast("string")
    )
    return coalesce(
        text,
        _concat_string_array(value, LONG_STRING),
        _concat_string_array(value, LONG_INTEGER),
    )


def as_integer(value: Column) -> Column:
    """Convert a JSON number or numeric string to a bigint, rounding half away from zero."""
    return when(_is_numeric(value), value.try_cast("decimal(38,0)").try_cast("bigint"))


def as_double(value: Column) -> Column:
    """Convert a JSON number or numeric string to a finite double."""
    number = when(_is_numeric(value), value.try_cast("double"))
    number = number.otherwise(
        _concat_string_array(value, LONG_INTEGER).try_cast("double")
    )
    return when(F.abs(number) < float("inf"), number)


def as_boolean(value: Column) -> Column:
    """Convert a JSON boolean, or the exact string 'true' or 'false', to a boolean."""
    text = value.try_cast("string")
    return when(text.isin("true", "false"), text == "true")


def json_type(value: Column) -> Column:
    """Return the original JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(is_variant_null(value), "null")
        .when(_concat_string_array(value, LONG_STRING).isNotNull(), "string")
        .when(_concat_string_array(value, LONG_INTEGER).isNotNull(), "number")
        .when(variant_type.isin("string", "boolean", "array", "object"), variant_type)
        .otherwise("number")
    )


def _is_numeric(value: Column) -> Column:
    return value.try_cast("string").rlike(NUMERAL_PATTERN) | (
        schema_of_variant(value) == "DOUBLE"
    )


def _concat_string_array(value: Column, key: str) -> Column:
    return array_join(try_variant_get(value, f"$.{key}", "array<string>"), "")
