"""Queries that build and audit the place and review tables from archived crawl documents."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.analytics import quality
from stallwatch.operators.columns import localize_timestamps
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import extract
from stallwatch.settings import LOCAL_ZONE
from stallwatch.sources.scratch import new_scratch_path
from stallwatch.sources.tables import Table


def place_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the place table with one typed row per place, taken from its latest document.

    Places are crawled repeatedly, and downstream joins rely on this table being unique by place.
    Postal codes are cast to integers and spaces are removed from phone numbers.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_places(inputs.documents())
    return tables.place.read()


def reviewer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviewer table, keeping each reviewer's record with the highest review count.

    Review counts only increase, so that record has the reviewer's latest state, including local guide status.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviewers(inputs.documents(extract.REVIEWER_COLUMNS))
    return tables.reviewer.read()


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review table, deduplicated across all places and crawls.

    A review can reappear in later crawls, possibly edited or under a different place. The entire record
    with the highest reviewer review count is kept, with ties broken by the latest crawl.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviews(inputs.documents())
    return tables.review.read().select(*extract.REVIEW_COLUMNS)


def place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the place table with a flag indicating whether each place serves chicken rice.

    Searching for the dish also returns places that don't serve it. The flag separates the study group
    from the control group in the reports.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_places(inputs.documents())
    tables.extract_reviews(inputs.documents())
    tables.match()
    return tables.place.read()


def review_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reviews with translation wrappers stripped and timestamps localized to Singapore time.

    Topic scoring and keyword extraction read the `processed` column, so they ignore both the wrapper
    boilerplate and the untranslated original.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviews(inputs.documents())
    tables.clean()
    return tables.processed.read()


def place_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct typed place row across all crawls.

    The place table holds only the latest version. This also includes superseded ones, regardless of crawl time.
    """
    return extract.place_versions(QueryInputs(spark, data_dir).documents())


def timestamps_localize(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the crawl and publication timestamps of every review entry, localized to `zone`.

    Tools that need instants cannot use timezone-naive timestamps. Wall-clock values are preserved, and the
    columns to localize are detected from the schema.
    """
    entries = extract.review_entries(
        QueryInputs(spark, data_dir).documents(["review_id", "published_at_date"])
    )
    return localize_timestamps(entries.drop("place_id", "position"), zone)


def place_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each place's name, category, address and phone, with validity intervals.

    There is one row per place and version (SCD Type 2), so a review can be joined to the listing as of its date.
    """
    return quality.build_change_history(QueryInputs(spark, data_dir).documents())


def review_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with conflicting duplicates, and flag those where the review table keeps a stale record.

    Returns one row per conflicting review, with distinct counts of places, stars and texts across its
    duplicates. This shows how often deduplication misses an edit.
    """
    return quality.find_conflicting_duplicates(
        QueryInputs(spark, data_dir).documents(
            [*extract.RANKING_FIELDS, "stars", "text"]
        )
    )


def crawl_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document and review data quality violations to a quarantine table, and count them per rule.

    The typed tables silently coerce invalid values to null. This report surfaces them.
    """
    inputs = QueryInputs(spark, data_dir)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        quality.find_rule_violations(
            inputs.documents(["review_id", "reviewer_id", "published_at_date", "stars"])
        )
    )
    return quality.build_rule_report(inputs.documents(["stars"]), quarantine.read())


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collected and listed review counts per place, to decide which places to recrawl.

    Each crawl fetches only one page of reviews, so coverage of popular places can be low.
    """
    inputs = QueryInputs(spark, data_dir)
    return quality.compute_review_coverage(inputs.documents(), inputs.reviews())


def translation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the text that translation cleanup removes from real translations and from false prefix matches.

    Returns one row per wrapper type, to help decide whether `keep_tail` or a stricter check justifies a rebuild.
    """
    return quality.measure_cleanup_losses(
        QueryInputs(spark, data_dir).reviews(
            "text", mark=quality.mark_cleanup, null_id=True
        )
    )
