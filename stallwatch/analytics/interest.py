"""Spike and revision detection for search interest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    row_number,
    try_divide,
    unix_date,
)

from stallwatch.feeds.trends import (
    SERIES_KEY,
    explode_response_points,
    filter_finalized_points,
)
from stallwatch.operators.ordering import RANGE_PARTITION_COLUMN, add_range_partition_id


def detect_spikes(
    points: DataFrame,
    lookback_days: int = 28,
    min_days: int = 14,
    min_interest: int = 20,
    min_ratio: int = 2,
) -> DataFrame:
    """Return finalized points that are at least `min_ratio` times their series' mean over the prior `lookback_days`.

    A series has one point per day, so each window partition is bounded by the date range.
    """
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    interest = col("interest")
    baseline_days = col("baseline_days")
    baseline_sum = col("baseline_sum")
    with_baseline = points.withColumn(
        "day_number", unix_date("trend_date")
    ).withColumns(
        {
            "baseline_days": count("*").over(baseline_window),
            "baseline_sum": F.sum(interest).over(baseline_window),
        }
    )
    spikes = with_baseline.filter(
        (baseline_days >= min_days)
        & (interest >= min_interest)
        & (interest * baseline_days >= min_ratio * baseline_sum)
    )
    baseline_mean = baseline_sum / baseline_days
    ratio = try_divide(interest, baseline_mean)
    return spikes.select(
        *SERIES_KEY,
        "trend_date",
        interest,
        baseline_days,
        baseline_mean.alias("baseline_mean"),
        ratio.alias("ratio")
    )


def find_revisions(polls: DataFrame) -> DataFrame:
    """Find days whose finalized interest changed between polls, and summarise the changes.

    Polls may be skewed towards one keyword, so they are aggregated within balanced range partitions in
    poll order. Changes across partition boundaries are detected from each partition's first and last values.
    """
    day_key = [*SERIES_KEY, "trend_date"]
    partitioned = add_range_partition_id(
        polls.dropDuplicates(["poll_id"]), [*SERIES_KEY, "polled_at", "poll_id"]
    )
    points = filter_finalized_points(explode_response_points(partitioned))

    poll_window = Window.partitionBy(*day_key, RANGE_PARTITION_COLUMN).orderBy(
        "polled_at", "poll_id"
    )
    numbered = points.withColumns(
        {
            "number": row_number().over(poll_window),
            "previous": lag("interest").over(poll_window),
        }
    )
    partition_stats = numbered.groupBy(*day_key, RANGE_PARTITION_COLUMN).agg(
        count("*").alias("reports"),
        min_by("interest", "number").alias("opening"),
        max_by("interest", "number").alias("closing"),
        F.min("interest").alias("lowest"),
        F.max("interest").alias("highest"),
        count_if(col("interest") != col("previous")).alias("changes"),
    )
    with_previous = partition_stats.withColumn(
        "previous",
        lag("closing").over(
            Window.partitionBy(*day_key).orderBy(RANGE_PARTITION_COLUMN)
        ),
    )
    daily_stats = with_previous.groupBy(*day_key).agg(
        F.sum("reports").alias("reports"),
        min_by("opening", RANGE_PARTITION_COLUMN).alias("first_interest"),
        max_by("closing", RANGE_PARTITION_COLUMN).alias("last_interest"),
        F.min("lowest").alias("min_interest"),
        F.max("highest").alias("max_interest"),
        (F.sum("changes") + count_if(col("opening") != col("previous"))).alias(
            "changes"
        ),
    )
    return daily_stats.filter(col("changes") > 0)
