"""Helpers for adding operator output to a DataFrame while preserving its other columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def row_key() -> Column:
    """Return a composite key of `doc_id` and text hash, which distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = get_unused_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, fields)
    return with_struct.withColumns(
        {
            name: col(temp_name)[name]
            for name in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join a materialized (unique key, value) table and add the struct `build_fields(value)` as columns.

    The value is null where `join_key` has no match. Unless the lookup table has a broadcast hint, both sides
    are shuffled directly from storage, which lets adaptive query execution split skewed partitions.
    """
    key_name = get_unused_column_name(df, "key")
    value_name = get_unused_column_name(df, "value")
    joined = df.join(
        lookup_df.toDF(key_name, value_name), join_key == col(key_name), "left"
    )
    return with_fields(joined, build_fields(col(value_name))).drop(key_name, value_name)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (`doc_id`, `label`) row per id, ignoring labels other than 0 and 1. Conflicts resolve to 1."""
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
