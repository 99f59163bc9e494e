"""Order-dependent operations that avoid moving a whole table, or all rows of a key, to a single task.

Rows are range-partitioned evenly by the sort order. Each partition is processed independently, and only
a few values per partition are needed to merge results across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stallwatch.functions import ColumnOrName
from stallwatch.sources.scratch import materialize_preserving_layout, materialize

RANGE_PARTITION_COLUMN = "_slice"


def add_range_partition_id(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by `order_by` and add `RANGE_PARTITION_COLUMN`, whose ids follow the sort order."""
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_COLUMN, spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort by `order_by` and add a 1-based row number as the first column."""
    helper_cols = {
        RANGE_PARTITION_COLUMN: spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize_preserving_layout(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(helper_cols)
    )
    # Collects one row per partition. Ids are consecutive within a partition, so each needs only one offset.
    partition_stats = sorted(
        sorted_df.groupBy(RANGE_PARTITION_COLUMN)
        .agg(count("*"), F.min("_id"))
        .collect()
    )
    start_rows = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offset_by_partition = {
        index: start - first_id
        for (index, _, first_id), start in zip(partition_stats, start_rows)
    }
    offsets = lit(
        [
            offset_by_partition.get(index, 0)
            for index in range(max(offset_by_partition, default=0) + 1)
        ]
    )
    return sorted_df.select(
        (col("_id") + offsets[col(RANGE_PARTITION_COLUMN)]).alias(output_col), "*"
    ).drop(*helper_cols)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into one row per run (gaps and islands).

    Keys must not be null. The result has the key and value columns, `run` (1-based within the key), the
    row count `rows`, and the first `order_by` column at the start of this run (`start`) and the next (`next_start`).
    """
    partial_runs = materialize(_runs_within_partitions(df, keys, order_by, value_cols))
    # Safe to broadcast: only keys that span partitions have boundary rows, so there are at most two per partition.
    with_boundaries = partial_runs.join(
        broadcast(_partition_boundaries(partial_runs, keys)),
        [*keys, RANGE_PARTITION_COLUMN],
        "left",
    )
    run_number = col("piece") + coalesce("runs_before", lit(0))
    runs = with_boundaries.groupBy(
        *keys, run_number.cast("int").alias("run"), "value"
    ).agg(
        F.min("start").alias("start"),
        max_by(
            coalesce("next_start", "next_slice_start"), RANGE_PARTITION_COLUMN
        ).alias("next_start"),
        F.sum("rows").alias("rows"),
    )
    return runs.select(*keys, "run", "value.*", "start", "next_start", "rows")


def _runs_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    partitioned_df = add_range_partition_id(
        df.select(*keys, *order_by, struct(*value_cols).alias("value")),
        [*keys, *order_by],
    )
    partition_window = Window.partitionBy(*keys, RANGE_PARTITION_COLUMN)
    ordered_window = partition_window.orderBy(*order_by)
    return (
        partitioned_df.withColumn(
            "changed", ~col("value").eqNullSafe(lag("value").over(ordered_window))
        )
        .withColumn(
            "piece",
            count_if("changed").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, RANGE_PARTITION_COLUMN, "piece", "value")
        .agg(F.min(order_by[0]).alias("start"), count("*").alias("rows"))
        .withColumn("next_start", lead("start").over(partition_window.orderBy("piece")))
    )


def _partition_boundaries(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For keys that span partitions, return each partition's run offset and the start of the next partition."""
    partition_stats = partial_runs.groupBy(*keys, RANGE_PARTITION_COLUMN).agg(
        count("*").alias("pieces"),
        F.min("start").alias("slice_start"),
        min_by("value", "piece").alias("first_value"),
        max_by("value", "piece").alias("last_value"),
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(RANGE_PARTITION_COLUMN)
    continues_previous_run = col("first_value").eqNullSafe(
        lag("last_value").over(ordered_window)
    )
    return (
        partition_stats.withColumn(
            "new_runs", col("pieces") - continues_previous_run.cast("int")
        )
        .select(
            *keys,
            RANGE_PARTITION_COLUMN,
            (F.sum("new_runs").over(ordered_window) - col("pieces")).alias(
                "runs_before"
            ),
            lead("slice_start").over(ordered_window).alias("next_slice_start"),
            count("*").over(key_window).alias("slices"),
        )
        .filter(col("slices") > 1)
    )
