"""Data quality checks for crawls and feeds, and reports on data omitted from the current tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    trim,
    try_divide,
    try_variant_get,
    when,
)

from stallwatch.functions.geo import is_usable_location
from stallwatch.functions.scores import valid_rating
from stallwatch.functions.text import (
    digest,
    digits_as_integer,
    has_text,
    translation_wrapper,
)
from stallwatch.functions.times import day_of, seconds_between, time_bucket
from stallwatch.functions.variants import json_type
from stallwatch.operators.joins import salted_join
from stallwatch.operators.ordering import collapse_runs
from stallwatch.reviews.extract import place_visits, review_entries
from stallwatch.reviews.matching import mark_mentions
from stallwatch.sources.scratch import materialize

TRACKED_COLUMNS = ("title", "category_name", "address", "phone")


def build_change_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each place's tracked columns. Reverting to old values starts a new version."""
    snapshots = place_visits(documents).filter(isnotnull("place_id"))
    tracked_values = snapshots.select(
        "place_id", "crawled_at", "crawl_id", *TRACKED_COLUMNS
    ).distinct()
    versions = collapse_runs(
        tracked_values, ["place_id"], ["crawled_at", "crawl_id"], TRACKED_COLUMNS
    )
    column_mapping = {
        "run": "version",
        "start": "valid_from",
        "next_start": "valid_to",
        "rows": "documents",
    }
    return versions.withColumnsRenamed(column_mapping)


def find_conflicting_duplicates(documents: DataFrame) -> DataFrame:
    """Find reviews whose duplicates differ in place, stars or text, and flag if the retained row matches the latest.

    Conflicts are rare, so a cheap aggregation finds the affected reviews first and only their duplicates are counted.
    """
    entries = review_entries(documents).filter(isnotnull("review_id"))
    values = struct("place_id", "stars", digest("text").alias("text")).alias("values")
    recency = struct("crawled_at", "crawl_id", -col("position")).alias("recency")
    records = materialize(
        entries.select("review_id", values, recency, "reviewer_number_of_reviews")
    )
    conflicts = (
        records.groupBy("review_id")
        .agg((F.min("values") != F.max("values")).alias("differ"))
        .filter("differ")
    )
    conflicting_records = salted_join(
        records, conflicts.select("review_id"), ["review_id"], "semi"
    ).distinct()

    # Wrap each field in a struct, which is never null, so count_distinct counts null as a distinct value.
    distinct_fields = {
        "place_values": "place_id",
        "star_values": "stars",
        "text_values": "text",
    }
    retained_values = max_by("values", struct("reviewer_number_of_reviews", "recency"))
    return conflicting_records.groupBy("review_id").agg(
        count("*").alias("copies"),
        *(
            count_distinct(struct(f"values.{field}")).alias(name)
            for name, field in distinct_fields.items()
        ),
        (retained_values == max_by("values", "recency")).alias("kept_is_current"),
    )


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Return one row per `rule` violation, with the document's `crawl_id` and, for a review, its `position`."""

    def explode_violations(rules: Mapping[str, Column]) -> Column:
        return explode(
            array_compact(array(*(when(cond, name) for name, cond in rules.items())))
        ).alias("rule")

    review_violations = review_entries(documents).select(
        "crawl_id", "position", explode_violations(_review_rules())
    )
    return review_violations.unionByName(
        documents.select("crawl_id", explode_violations(_document_rules())),
        allowMissingColumns=True,
    )


def build_rule_report(documents: DataFrame, violations: DataFrame) -> DataFrame:
    """Count checked and failed documents or reviews per rule, given the output of `find_rule_violations`."""
    entry_counts = documents.select(
        array_size(array_compact("reviews")).alias("entries")
    )
    totals = entry_counts.agg(
        count("*").alias("documents"),
        coalesce(F.sum("entries"), lit(0)).alias("entries"),
    )
    scopes = {
        **dict.fromkeys(_document_rules(), "documents"),
        **dict.fromkeys(_review_rules(), "entries"),
    }
    rules = (
        struct(lit(rule).alias("rule"), col(scope).alias("checked"))
        for rule, scope in scopes.items()
    )
    violation_counts = violations.groupBy("rule").agg(count("*").alias("failed"))
    report = (
        totals.select(inline(array(*rules)))
        .join(violation_counts, "rule", "left")
        .fillna(0)
    )
    return report.withColumn("failed_share", try_divide("failed", "checked"))


def compute_review_coverage(documents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each place's collected review count with the total shown by the site in the latest crawl."""
    snapshots = documents.filter(isnotnull("place_id")).select(
        "place_id", "crawled_at", "crawl_id", "reviews_count"
    )
    crawl_stats = (
        snapshots.distinct()
        .groupBy("place_id")
        .agg(
            count("*").alias("documents"),
            F.max("crawled_at").alias("last_crawled_at"),
            max_by("reviews_count", struct("crawled_at", "crawl_id")).alias(
                "shown_reviews"
            ),
        )
    )
    review_counts = reviews.groupBy("place_id").agg(
        count("*").alias("collected_reviews")
    )
    shown = col("shown_reviews")
    collected = col("collected_reviews")
    return (
        crawl_stats.join(review_counts, "place_id", "left")
        .fillna(0, ["collected_reviews"])
        .withColumn(
            "missing_reviews", when(shown <= collected, 0).otherwise(shown - collected)
        )
        .withColumn("coverage", when(shown > 0, collected / shown))
    )


def mark_cleanup(reviews: DataFrame) -> DataFrame:
    """Add the columns that `measure_cleanup_losses` uses to compare `text` with `processed`."""
    return mark_mentions(reviews).withColumns(
        {
            "wrapper": when(has_text("text"), translation_wrapper("text")),
            "removed": length("text") - length("processed"),
            "emptied": (col("text") != "") & (col("processed") == ""),
        }
    )


def measure_cleanup_losses(annotated_reviews: DataFrame) -> DataFrame:
    """Measure the text lost in cleanup per translation `wrapper` type. Expects the output of `mark_cleanup`.

    Only 'with_original' should lose text. Losses for other types are false positives of the cleanup's simple check.
    """
    by_wrapper = annotated_reviews.filter(isnotnull("wrapper")).groupBy("wrapper")
    return by_wrapper.agg(
        count("*").alias("reviews"),
        F.sum("removed").alias("characters_removed"),
        count_if("emptied").alias("emptied"),
        count_if(col("mentions_dish") & ~col("cleaned_mentions_dish")).alias(
            "mentions_lost"
        ),
    )


def profile_schema(raw_documents: DataFrame) -> DataFrame:
    """Profile the keys and JSON types observed in raw place, location and review objects."""
    object_type = "map<string, variant>"
    objects = concat(
        array(
            try_variant_get("src", "$", object_type),
            try_variant_get("src", "$.location", object_type),
        ),
        coalesce(try_variant_get("src", "$.reviews", f"array<{object_type}>"), array()),
    )
    scope = (
        when(col("index") == 0, "place")
        .when(col("index") == 1, "location")
        .otherwise("review")
    )
    keys = (
        raw_documents.select("file_id", posexplode(objects).alias("index", "object"))
        .filter(isnotnull("object"))
        .select(
            "file_id",
            scope.alias("scope"),
            posexplode_outer("object").alias("position", "key_name", "value"),
        )
    )
    # Count each object once: by its first key, or by the null row that posexplode_outer emits if it is empty.
    key_counts = materialize(
        keys.groupBy(
            "scope", "key_name", json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("occurrences"),
            count_distinct("file_id").alias("files"),
            count_if(coalesce("position", lit(0)) == 0).alias("objects"),
        )
    )
    scope_totals = broadcast(
        key_counts.groupBy("scope").agg(F.sum("objects").alias("all_objects"))
    )
    profile = key_counts.filter(isnotnull("key_name")).join(scope_totals, "scope")
    share = (col("occurrences") / col("all_objects")).alias("share")
    return profile.select(
        "scope", "key_name", "json_type", "occurrences", "files", share
    )


def compute_feed_health(poll_log: DataFrame) -> DataFrame:
    """Compute daily feed metrics: total, failed and empty polls, records, and the longest gap between successes.

    Gaps are reported in whole seconds, so polls are pre-aggregated per second. Each window partition
    then holds at most 86,400 per-second rows, or one row per day, regardless of polling frequency.
    """
    succeeded_at = when(isnotnull("size"), col("polled_at"))
    by_second = (
        poll_log.distinct()
        .groupBy(
            "feed", day_of("polled_at").alias("poll_date"), time_bucket("polled_at", 1)
        )
        .agg(
            count("*").alias("polls"),
            count_if(isnull("size")).alias("failed_polls"),
            count_if(col("size") == 0).alias("empty_polls"),
            coalesce(F.sum("size"), lit(0)).alias("records"),
            F.min(succeeded_at).alias("first_answer"),
            F.max(succeeded_at).alias("last_answer"),
            when(count("size") > 1, 0).alias("longest_gap_seconds"),
        )
    )
    by_day = (
        _update_max_gaps(by_second, "feed", "poll_date")
        .groupBy("feed", "poll_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("polls", "failed_polls", "empty_polls", "records")
            ),
            F.min("first_answer").alias("first_answer"),
            F.max("last_answer").alias("last_answer"),
            F.max("longest_gap_seconds").alias("longest_gap_seconds"),
        )
    )
    return _update_max_gaps(by_day, "feed").drop("first_answer", "last_answer")


def _update_max_gaps(periods: DataFrame, *partition_keys: str) -> DataFrame:
    """Update each period's longest gap to account for the gap since the last successful poll before it."""
    previous_success = lag("last_answer").over(
        Window.partitionBy(*partition_keys).orderBy("first_answer")
    )
    gap_seconds = seconds_between(previous_success, "first_answer")
    return periods.withColumn(
        "longest_gap_seconds", greatest("longest_gap_seconds", gap_seconds)
    )


def _document_rules() -> dict[str, Column]:
    return {
        "place_id_missing": isnull("place_id"),
        "title_missing": coalesce(trim("title"), lit("")) == "",
        "postal_code_bad": isnotnull("postal_code")
        & digits_as_integer("postal_code").isNull(),
        "location_bad": ~is_usable_location(col("location.lat"), col("location.lng")),
    }


def _review_rules() -> dict[str, Column]:
    return {
        "review_id_missing": isnull("review_id"),
        "reviewer_id_missing": isnull("reviewer_id"),
        "date_bad": isnull("published_date"),
        "date_after_crawl": col("published_date") > col("crawled_at"),
        "stars_bad": valid_rating().isNull(),
    }
