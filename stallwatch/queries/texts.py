"""Queries over review text: topic scoring, keyword extraction and search."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from stallwatch.analytics import estimates, upkeep
from stallwatch.analytics import keywords as keyword_reports
from stallwatch.analytics import topics as topic_reports
from stallwatch.functions.text import has_text
from stallwatch.functions.times import timestamp_ntz_literal
from stallwatch.operators.apply import apply_text_function
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import keywords, search
from stallwatch.reviews.cleaning import review_texts
from stallwatch.reviews.topics import Scorer, main_topics, rank_topics, vector_scorer
from stallwatch.settings import EVENT_START, TOPIC_LABELS, Search

# The dashboard's saved queries for boolean phrase search and semantic search.
SAVED_SEARCHES = {
    "dish": [["chicken rice"]],
    "event": [["chicken"], ["ban", "export", "price"]],
    "supply": [["chicken"], ["frozen", "shortage", "sold out"]],
}
SEARCH_TEXTS = (
    "frozen chicken shortage",
    "expensive small portion",
    "friendly fast service",
)

_AMOUNT = re.compile(r"([0-9]{1,6})(?![0-9])(?:\.([0-9]{1,2}))?")


def review_topics(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Publish each review's scores and ranks for price, portion, taste and service, using the lexicon by default.

    Returns four rows per review, with scores that sum to 1. They indicate which aspects a rating refers to.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.cleaned_tables()
    tables.score_topics(scorer or inputs.scorer())
    return tables.topics.read()


def review_keywords(
    spark: SparkSession, data_dir: str, extractor: keywords.Extractor | None = None
) -> DataFrame:
    """Publish up to five diverse, lemmatized keywords per review, using the vocabulary tables by default.

    Returns one row per review and keyword, for word clouds and trends. A text with no usable terms gets
    a single row with a null keyword.
    """
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.cleaned_tables()
    tables.extract_keywords(extractor or inputs.extractor())
    return tables.keywords.read()


def topic_scores_supplied_model(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = TOPIC_LABELS,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score texts against arbitrary labels with the given scorer, using embedding similarity by default.

    The default is zero-shot, so new topics such as queues or hygiene need no lexicon or manual labels.
    """
    inputs = QueryInputs(spark, data_dir)
    return rank_topics(
        inputs.texts(null_id=True), scorer or vector_scorer(inputs.vocabulary()), labels
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's distinct terms and their frequencies, excluding stop words.

    These are the candidates for keyword extraction.
    """
    inputs = QueryInputs(spark, data_dir)
    return keywords.candidate_terms(
        inputs.texts(null_id=True), inputs.table("stop_words")
    )


def keyword_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each candidate term's embedding and its text's embedding.

    Returns one row per review and in-vocabulary term. High similarity means the term represents the review well.
    """
    inputs = QueryInputs(spark, data_dir)
    return keywords.term_relevance(inputs.texts(null_id=True), inputs.vocabulary())


def keyword_mmr(
    spark: SparkSession, data_dir: str, top_n: int = 5, diversity: float = 0.5
) -> DataFrame:
    """Return each text's keywords in maximal marginal relevance (MMR) selection order.

    The terms are not yet lemmatized, which makes this query useful for tuning `top_n` and `diversity`.
    """
    inputs = QueryInputs(spark, data_dir)
    selected = keywords.select_mmr_terms(
        inputs.texts(null_id=True), inputs.vocabulary(), top_n, diversity
    )
    exploded = selected.select("review_id", posexplode("picks"))
    return exploded.select(
        "review_id", (col("pos") + 1).alias("pick"), "col.term", "col.relevance"
    )


def text_function_apply(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str], int] | None = None,
    tolerated: tuple[type[Exception], ...] = (ValueError,),
) -> DataFrame:
    """Apply a Python function to every text. The default parses the first price, in cents.

    Exceptions listed in `tolerated` yield null for that review, so one bad record cannot fail a long job.
    """
    reviews = QueryInputs(spark, data_dir).cleaned_reviews(null_id=True)
    results = apply_text_function(
        reviews,
        "processed",
        function or _first_price_in_cents,
        "bigint",
        "cents",
        tolerated,
    )
    return results.select("review_id", "cents", "status")


def review_boolean_search(
    spark: SparkSession, data_dir: str, searches: Mapping[str, Search] = SAVED_SEARCHES
) -> DataFrame:
    """Find the reviews published since the export ban that match each saved search.

    Returns one row per search and review, with the number of matching phrases.
    """
    tagged_reviews = QueryInputs(spark, data_dir).reviews(
        "text",
        "published_at_date",
        "stars",
        mark=lambda entries: search.tag_search_matches(entries, searches),
    )
    return search.search_hits(
        tagged_reviews.filter(
            col("published_date") >= timestamp_ntz_literal(EVENT_START)
        )
    )


def review_semantic_search(
    spark: SparkSession, data_dir: str, search_texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """Return the 20 reviews most semantically similar to each search text.

    Unlike phrase search, this also finds paraphrases.
    """
    inputs = QueryInputs(spark, data_dir)
    return search.find_similar_reviews(
        inputs.texts("place_id"), inputs.vocabulary(), search_texts
    )


def place_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chicken rice place's ratings and price-related reviews before and since the export ban.

    Returns one row per place, to identify where customers reacted most to the ban.
    """
    inputs = QueryInputs(spark, data_dir)
    places, reviews = inputs.matched_reviews("published_at_date", "stars")
    reviews = reviews.select(
        "review_id",
        "place_id",
        "published_date",
        "stars",
        has_text("processed").alias("has_text"),
        "processed",
    )
    scored = main_topics(reviews, inputs.scorer()).withColumn(
        "topic", when(col("has_text"), col("topic"))
    )
    return topic_reports.compute_event_impact(places, scored)


def place_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic distribution and per-topic ratings for each chicken rice place.

    Returns four rows per place, showing which topics draw praise and which draw complaints.
    """
    inputs = QueryInputs(spark, data_dir)
    places, reviews = inputs.matched_reviews("stars")
    scored = main_topics(review_texts(reviews, "place_id", "stars"), inputs.scorer())
    return topic_reports.build_place_topic_profiles(places, scored)


def topic_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly topic shares for chicken rice places and for all other places.

    A shift seen only at chicken rice places suggests an effect of the ban rather than seasonality.
    """
    inputs = QueryInputs(spark, data_dir)
    scored = main_topics(
        inputs.texts("place_id", "published_date", "stars"), inputs.scorer()
    )
    return topic_reports.compute_monthly_topic_shares(inputs.flagged_places(), scored)


def topic_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of predicted topics against manual labels. Only labelled texts are scored.

    It shows which topics the lexicon misclassifies and which it fails to detect.
    """
    inputs = QueryInputs(spark, data_dir)
    labelled = inputs.texts().join(
        topic_reports.hand_topics(inputs.table("topic_labels")), "review_id"
    )
    return topic_reports.build_confusion_matrix(main_topics(labelled, inputs.scorer()))


def topic_keyword_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords by topic and sentiment at chicken rice places.

    Keeps the top 20 keywords per main topic and rating sentiment, for use in word clouds.
    """
    inputs = QueryInputs(spark, data_dir)
    places, reviews = inputs.matched_reviews("stars")
    texts = review_texts(reviews, "place_id", "stars").withColumn(
        "text", col("processed")
    )
    with_keywords = inputs.extractor()(texts).withColumnRenamed("text", "processed")
    return keyword_reports.build_topic_word_clouds(
        places, main_topics(with_keywords, inputs.scorer())
    )


def place_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's top 10 keywords by TF-IDF.

    Raw counts would return the same few terms everywhere. TF-IDF highlights what a place is known for.
    """
    inputs = QueryInputs(spark, data_dir)
    return keyword_reports.rank_keywords_by_tfidf(
        inputs.extractor()(inputs.texts("place_id"))
    )


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring keyword pairs and their lift.

    Each pair that appears in at least five reviews gets one row, forming the edge list of a keyword graph.
    """
    inputs = QueryInputs(spark, data_dir)
    return keyword_reports.compute_pair_lift(inputs.extractor()(inputs.texts()))


def keyword_event_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword frequencies at chicken rice places before and since the export ban.

    Returns one row per keyword found in at least five reviews. A `ratio` above 1 means it became more frequent.
    """
    inputs = QueryInputs(spark, data_dir)
    places, reviews = inputs.matched_reviews("published_at_date")
    return keyword_reports.compute_keyword_shift(
        places, inputs.extractor()(review_texts(reviews, "place_id", "published_date"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms appear in the most reviews, to find themes to monitor or stop word candidates.

    The counts come from a sketch, so the long tail of rare terms is never shuffled.
    """
    inputs = QueryInputs(spark, data_dir)
    terms = keywords.content_words(
        inputs.texts(null_id=True), inputs.table("stop_words"), distinct=True
    )
    return estimates.estimate_frequent_terms(terms)


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent out-of-vocabulary terms, which cannot become keywords because they have no embedding.

    These tend to be local dishes and slang, which `term_vector_training` can learn.
    """
    inputs = QueryInputs(spark, data_dir)
    return upkeep.find_out_of_vocabulary_terms(
        inputs.texts("place_id"),
        inputs.table("stop_words"),
        inputs.table("term_vectors"),
    )


def lexicon_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 20 new lexicon terms per topic, based on the manual labels.

    Suggestions are for manual review; the lexicon is not modified.
    """
    inputs = QueryInputs(spark, data_dir)
    labelled = inputs.texts().join(
        topic_reports.hand_topics(inputs.table("topic_labels")), "review_id"
    )
    return upkeep.suggest_lexicon_terms(
        labelled, inputs.table("stop_words"), inputs.table("topic_lexicon")
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each rater's labels agree with other raters' labels for the same reviews.

    Low inter-rater agreement makes the labels unreliable for both evaluation and training.
    """
    labels = QueryInputs(spark, data_dir).table("topic_labels")
    return upkeep.compute_inter_rater_agreement(
        topic_reports.hand_topics(labels, per_rater=True)
    )


def _first_price_in_cents(text: str) -> int:
    amount = _AMOUNT.match(text, text.index("$") + 1)
    if amount is None:
        raise ValueError("the first dollar sign is not followed by one to six digits")
    return int(amount[1] + (amount[2] or "").ljust(2, "0"))
