"""Intermediate transformations from documents to review tables, exposed as queries for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_zip, bool_or, col, inline, lit

from stallwatch.functions import text, times
from stallwatch.operators.columns import header_name
from stallwatch.operators.ranking import first_per_key
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import extract, keywords, matching, topics
from stallwatch.settings import DISH, LOCAL_ZONE, TOPIC_LABELS


def all_review_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review entry with its place and source crawl."""
    return extract.review_entries(QueryInputs(spark, data_dir).documents()).drop(
        "published_date"
    )


def place_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source crawl of each place's current record."""
    crawls = (
        QueryInputs(spark, data_dir)
        .documents()
        .select("place_id", "crawl_id", "crawled_at")
    )
    return first_per_key(crawls, ["place_id"], extract.latest_document_order())


def reviewer_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source entry of each reviewer's current record, with the review count used to select it."""
    entries = extract.review_entries(
        QueryInputs(spark, data_dir).documents(
            ["reviewer_id", "reviewer_number_of_reviews"]
        )
    )
    return first_per_key(
        entries, ["reviewer_id"], extract.entry_precedence_order()
    ).drop("place_id", "crawled_at")


def review_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source place, crawl and position of each deduplicated review."""
    return (
        QueryInputs(spark, data_dir)
        .reviews(null_id=True)
        .select("review_id", "place_id", "crawl_id", "position")
    )


def compacted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's phone number before and after removing spaces."""
    return (
        QueryInputs(spark, data_dir)
        .documents()
        .select("crawl_id", "phone", text.remove_spaces("phone").alias("compact"))
    )


def parsed_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review entry's raw and parsed publication timestamps."""
    entries = extract.review_entries(
        QueryInputs(spark, data_dir).documents(["published_at_date"])
    )
    return entries.select("crawl_id", "position", "published_at_date", "published_date")


def localized_review_times(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each review's timezone-naive timestamp and the instant it represents in `zone`."""
    reviews = QueryInputs(spark, data_dir).reviews("published_at_date", null_id=True)
    return reviews.select(
        "review_id",
        "published_date",
        times.localize("published_date", zone).alias("instant"),
    )


def unwrapped_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text before and after stripping the translation wrapper."""
    return (
        QueryInputs(spark, data_dir)
        .cleaned_reviews(null_id=True)
        .select("review_id", "text", "processed")
    )


def usable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts used for topic scoring and keyword extraction."""
    return QueryInputs(spark, data_dir).texts(null_id=True)


def reviewers_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer table with the upper-case column names that dashboards use."""
    reviewers = QueryInputs(spark, data_dir).reviewers()
    return reviewers.toDF(*map(header_name, reviewers.columns))


def title_mentions(spark: SparkSession, data_dir: str, dish: str = DISH) -> DataFrame:
    """Flag whether each place's title contains every word of the dish name."""
    title_hit = text.contains_all_words("title", dish).alias("title_hit")
    return QueryInputs(spark, data_dir).places().select("place_id", "title", title_hit)


def review_mentions(spark: SparkSession, data_dir: str, dish: str = DISH) -> DataFrame:
    """Flag whether each review mentions the dish."""
    reviews = QueryInputs(spark, data_dir).reviews(
        "text", mark=lambda df: matching.mark_mentions(df, dish), null_id=True
    )
    return reviews.select("review_id", "place_id", "mentions_dish")


def place_review_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place with reviews, flag whether any review mentions the dish."""
    return (
        review_mentions(spark, data_dir)
        .groupBy("place_id")
        .agg(bool_or("mentions_dish").alias("review_hit"))
    )


def title_and_review_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each place's title and review match flags. `review_hit` is null for places without reviews."""
    return title_mentions(spark, data_dir).join(
        place_review_mentions(spark, data_dir), "place_id", "left"
    )


def place_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's `matched` flag, which is true if its title or any review matches the dish."""
    return QueryInputs(spark, data_dir).flagged_places().select("place_id", "matched")


def flagged_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and `matched` flag of each place with a non-null id, for plotting on a map."""
    coordinates = (
        QueryInputs(spark, data_dir)
        .places()
        .select("place_id", "latitude", "longitude")
    )
    return coordinates.join(place_flags(spark, data_dir), "place_id")


def topic_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's main topic, with one score column per label."""
    inputs = QueryInputs(spark, data_dir)
    score_columns = (
        col("scores")[index].alias(label) for index, label in enumerate(TOPIC_LABELS)
    )
    return topics.main_topics(inputs.texts(null_id=True), inputs.scorer()).select(
        "review_id", "topic", *score_columns
    )


def label_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logit and score for each text and topic label."""
    inputs = QueryInputs(spark, data_dir)
    array_columns = {
        "label": lit(list(TOPIC_LABELS)),
        "logit": col("logits"),
        "score": col("scores"),
    }
    scored = topics.score_labels(
        inputs.texts(null_id=True), inputs.scorer()
    ).withColumns(array_columns)
    return scored.select("review_id", inline(arrays_zip(*array_columns)))


def label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the topic labels for each text."""
    inputs = QueryInputs(spark, data_dir)
    return topics.rank_topics(inputs.texts(null_id=True), inputs.scorer()).drop("score")


def picked_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term selected by maximal marginal relevance (MMR) and the lemma it is published as."""
    inputs = QueryInputs(spark, data_dir)
    selected_terms = keywords.select_mmr_terms(
        inputs.texts(null_id=True), inputs.vocabulary(lemmas=True)
    )
    return selected_terms.select("review_id", inline("picks")).drop("relevance")


def keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's distinct keywords as a comma-separated string."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.extractor()(inputs.texts(null_id=True)).withColumn(
        "keywords", array_join("keywords", ",")
    )


def keyword_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the keyword table rows before they are written, with a null for texts that have no keywords."""
    inputs = QueryInputs(spark, data_dir)
    return keywords.explode_keywords(inputs.extractor()(inputs.texts(null_id=True)))
