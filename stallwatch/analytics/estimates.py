"""Approximate aggregations using sketches, whose memory and shuffle size do not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    call_function,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from stallwatch.functions.times import month_of
from stallwatch.operators.joins import salted_join
from stallwatch.reviews.extract import review_entries
from stallwatch.sources.scratch import materialize

# 2**14 buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000
SKETCH_MERGE_GROUPS = 256


def estimate_distinct_reviewers(documents: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per city and month (`level` 2), per city (1) and overall (0).

    One HyperLogLog sketch is built per city and month, then merged for the rollup levels. Duplicate
    reviews do not affect a sketch, so the input does not need to be deduplicated.
    """
    entries = review_entries(documents, "city").dropna(
        subset=["reviewer_id", "published_date"]
    )
    sketches = entries.groupBy("city", month_of("published_date").alias("month")).agg(
        hll_sketch_agg(xxhash64("reviewer_id"), DISTINCT_SKETCH_BITS).alias("sketch")
    )
    estimates = sketches.rollup("city", "month").agg(
        (2 - bit_count(grouping_id())).alias("level"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewers"),
    )
    return estimates.select("level", "city", "month", "reviewers")


def estimate_review_quantiles(
    places: DataFrame,
    reviews_with_length: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of review length and likes per place category. Expects the output of `mark_length`."""
    review_metrics = materialize(
        reviews_with_length.selectExpr(
            "review_id", "place_id", "length", "likes_count AS likes"
        )
    )
    with_category = salted_join(
        review_metrics, places.select("place_id", "category_name"), ["place_id"]
    )
    unpivoted = with_category.unpivot(
        "category_name", ["length", "likes"], "measure", "value"
    ).filter(isnotnull("value"))
    quantiles = unpivoted.groupBy("category_name", "measure").agg(
        count("*").alias("observations"),
        lit(list(percentiles)).alias("percent"),
        percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        ).alias("estimate"),
    )
    exploded = quantiles.withColumn("pair", explode(arrays_zip("percent", "estimate")))
    return exploded.select(
        "category_name", "measure", "pair.percent", "observations", "pair.estimate"
    )


def estimate_frequent_terms(terms: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the `term` values found in at least `min_share` of the rows, with estimated counts.

    Every such term is returned, and none below half that share. Each task builds a frequent-items
    sketch whose error is well within that margin. Sketches are merged in two stages, so no single
    task has to merge the output of all the others.
    """
    max_terms = int(2 / min_share)
    max_items_tracked = lit(20 * max_terms)
    merge_groups = terms.withColumn(
        "group", spark_partition_id() % SKETCH_MERGE_GROUPS
    ).groupBy("group")
    sketches = merge_groups.agg(
        call_function("approx_top_k_accumulate", col("term"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # A global aggregate would fail on empty input. Grouping by a constant returns no rows instead.
    merged = sketches.groupBy(lit("all").alias("group")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total"),
    )
    top_terms = merged.select(
        "total",
        inline(call_function("approx_top_k_estimate", col("sketch"), lit(max_terms))),
    )
    frequent_terms = top_terms.filter(col("count") >= 0.75 * min_share * col("total"))
    return frequent_terms.select(
        col("item").alias("term"), col("count").alias("reviews"), "total"
    )
