"""Queries that train a model on the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.analytics.topics import hand_topics
from stallwatch.functions.times import timestamp_ntz_literal
from stallwatch.learning import grouping, supervised
from stallwatch.learning.forecast import backtest_forecast
from stallwatch.learning.recommend import recommend_places
from stallwatch.learning.themes import discover_themes
from stallwatch.learning.word_vectors import train_term_vectors
from stallwatch.queries.inputs import QueryInputs
from stallwatch.sources import schemas
from stallwatch.sources.scratch import new_scratch_path
from stallwatch.sources.tables import Table

HELD_OUT_LABELS_FROM = date(2022, 11, 24)
HELD_OUT_VISITS_FROM = date(2022, 8, 1)


def topic_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train and save a classifier on the manual labels, then predict each text's main topic.

    This is an alternative to maintaining a lexicon. The latest labels are held out as the 'test' `split`, so
    accuracy can be evaluated directly from the output.
    """
    inputs = QueryInputs(spark, data_dir)
    labels = hand_topics(inputs.table("topic_labels"))
    model_folder = model_folder or new_scratch_path(spark, "model")
    return supervised.classify_topics(
        inputs.texts(), labels, HELD_OUT_LABELS_FROM, model_folder
    )


def stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings for reviews since the export ban, using a model trained on pre-ban reviews.

    The prediction serves as a fixed-scale sentiment score to compare with the actual post-ban ratings.
    """
    return supervised.predict_stars(
        QueryInputs(spark, data_dir).texts("published_date", "stars")
    )


def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviews into eight clusters by semantic similarity.

    The reviews closest to each centroid can reveal subjects that the four topics do not cover.
    """
    inputs = QueryInputs(spark, data_dir)
    return grouping.cluster_reviews(inputs.texts(), inputs.vocabulary())


def review_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's theme distribution and each theme's top terms from an unsupervised model.

    Unlike clusters, themes overlap: one review can be about both the queue and the soup.
    """
    inputs = QueryInputs(spark, data_dir)
    return discover_themes(
        inputs.texts(), inputs.table("stop_words"), inputs.table("lemma_forms")
    )


def approx_similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five approximate nearest neighbors by review text similarity.

    These are its competitors by menu and style, regardless of location. A few may fall outside the exact top five.
    """
    inputs = QueryInputs(spark, data_dir)
    return grouping.find_similar_places(inputs.texts("place_id"), inputs.vocabulary())


def term_vector_training(
    spark: SparkSession, data_dir: str, vectors_folder: str | None = None
) -> DataFrame:
    """Train word vectors on the reviews and save them with the term_vectors schema.

    General-purpose vectors lack local dishes and slang, so those terms cannot otherwise become keywords.
    """
    inputs = QueryInputs(spark, data_dir)
    term_vectors = train_term_vectors(
        inputs.texts(null_id=True), inputs.table("stop_words")
    )
    vectors_folder = vectors_folder or new_scratch_path(spark, "term_vectors")
    Table(spark, vectors_folder, schemas.ARCHIVED_TABLES["term_vectors"]).replace(
        term_vectors
    )
    return term_vectors


def place_recommendations(
    spark: SparkSession, data_dir: str, before: date = HELD_OUT_VISITS_FROM
) -> DataFrame:
    """Recommend ten new places to each frequent reviewer, training on reviews published prior to `before`.

    Later reviews are held out so the recommendations can be evaluated against actual visits.
    """
    reviews = QueryInputs(spark, data_dir).reviews("published_at_date", "reviewer_id")
    return recommend_places(
        reviews.filter(col("published_date") < timestamp_ntz_literal(before))
    )


def interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' latest week from the preceding weeks and return predicted and actual values.

    This backtest shows how reliable next week's forecast would be and which days deviated from the prediction.
    """
    return backtest_forecast(QueryInputs(spark, data_dir).settled_points())
