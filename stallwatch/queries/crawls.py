"""Queries that load a delivery of crawl files, parse it, and merge it into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch.analytics import overview, quality
from stallwatch.plans import delivery
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews.documents import flatten_review_entries, parse_raw_documents
from stallwatch.sources import crawl


def review_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the crawl files, and return a denormalized overview of the reviews.

    Runs the pipeline end to end, from a folder of files to topics and keywords. One row per review is read back
    from the stored tables, with its place's flag, its top topic and its keywords.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.rebuild(inputs.land_crawl(), inputs.scorer(), inputs.extractor())
    output_tables = (
        tables.processed,
        tables.place,
        tables.reviewer,
        tables.topics,
        tables.keywords,
    )
    return overview.build_review_overview(*(table.read() for table in output_tables))


def crawl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl files into the raw table, and list each stored document's place and review count.

    Documents are stored in full, so currently unused keys remain available. A malformed file is skipped
    entirely, including any valid documents before the error.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.load(inputs.land_crawl())
    return crawl.summarize_documents(crawl.documents(tables.raw.read()))


def raw_documents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw document and review with the declared schema, setting invalid values to null.

    Returns one row per review, or per document with no reviews. Rows are not deduplicated, so an unexpected
    value can be traced to its file and position.
    """
    return flatten_review_entries(
        parse_raw_documents(QueryInputs(spark, data_dir).raw_documents())
    )


def raw_table_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw table into places, reviewers and reviews, and return the places with review counts.

    The counts come from the other two tables, so one row per place shows whether all three are consistent.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.raw.replace(inputs.delivery())
    tables.normalize()
    return overview.build_place_overview(
        tables.place.read(), tables.review.read(), tables.reviewer.read()
    )


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the raw documents to detect schema drift.

    Returns one row per key and JSON type of places, locations and reviews, with the share of objects that have it.
    """
    return quality.profile_schema(QueryInputs(spark, data_dir).raw_documents())


def review_merge_new_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored review table, and return each review with its merge action.

    Only the delivery is parsed, which is far cheaper than a rebuild. No review is ever deleted.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviews(inputs.documents())
    return delivery.merge_reviews(
        tables, delivery.stage_delivery(tables, inputs.delivery())
    )


def place_merge_new_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the place table, recompute all flags, and return each place with its merge action.

    A place that was not recrawled can still change if the review that flagged it is edited or moved.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    tables.extract_reviews(inputs.documents())
    tables.match(inputs.places())
    documents = delivery.stage_delivery(tables, inputs.delivery())
    delivery.merge_reviews(tables, documents)
    return delivery.merge_places(tables, documents)


def keywords_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery, extract keywords only for new or edited texts, and mark those as `rescored`.

    Extraction is the slowest stage, and most reviews don't change. The result matches a full refresh.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.new_tables()
    extractor = inputs.extractor()
    tables.extract_reviews(inputs.documents())
    tables.clean()
    tables.extract_keywords(extractor)

    delivery.merge_reviews(tables, delivery.stage_delivery(tables, inputs.delivery()))
    rescored = delivery.refresh_keywords_and_topics(tables, extractor).withColumn(
        "rescored", lit(True)
    )
    return (
        tables.keywords.read()
        .join(rescored, "review_id", "left")
        .fillna({"rescored": False})
    )
