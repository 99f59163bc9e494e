"""Supervised models that predict a review's main topic and star rating from its text."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, explode, lit, when

from stallwatch.functions.scores import clamp, is_rated
from stallwatch.functions.text import tokens
from stallwatch.functions.times import timestamp_ntz_literal
from stallwatch.settings import EVENT_START
from stallwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Allocate several hash buckets per distinct training word to keep collisions rare.
SLOTS_PER_WORD, MIN_SLOTS = 8, 2**16
# A sparse vector's string form is "(size,[indices],[values])". The size is extracted along with the indices:
# as a constant feature it gets no weight, but it allows fitting a model even when no text has any tokens.
ACTIVE_FEATURE_INDICES_SQL = """
    SELECT *, regexp_extract_all(substring_index(CAST(_hashed AS STRING), ']', 1), '[0-9]+', 0) AS _slots FROM __THIS__
"""


def train_topic_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression that predicts `hand_topic` from `processed`. Return None for empty input."""
    topics = sorted(
        row.hand_topic for row in labelled.select("hand_topic").distinct().collect()
    )
    if not topics:
        return None
    label = array_position(lit(topics), col("hand_topic")) - 1
    examples = _with_words(labelled).select("words", label.alias("label"))
    classifier = LogisticRegression(
        family="multinomial",
        regParam=0.002,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_topic", labels=topics
    )
    return Pipeline(
        stages=[*_build_feature_stages(examples), classifier, label_decoder]
    ).fit(examples)


def predict_topics(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Replace `processed` with `predicted_topic` and its probability, `confidence`. Both are null without a model."""
    if model is None:
        null_columns = {
            "predicted_topic": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return texts.drop("processed").withColumns(null_columns)
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(_with_words(texts)).select(
        *texts.drop("processed").columns, "predicted_topic", confidence
    )


def classify_topics(
    texts: DataFrame, manual_labels: DataFrame, test_from: date, model_dir: str
) -> DataFrame:
    """Train on labels assigned before `test_from` and classify every text. The remaining labels are held out.

    The model is saved to `model_dir`, which must not exist yet, for use with `PipelineModel.load`
    and `predict_topics`.
    """
    labelled_at = col("labelled_at")
    split = (
        when(labelled_at.isNull(), "unlabelled")
        .when(labelled_at < timestamp_ntz_literal(test_from), "train")
        .otherwise("test")
    )
    labelled = texts.join(manual_labels, "review_id", "left")
    reviews = materialize(
        labelled.select("review_id", split.alias("split"), "hand_topic", "processed")
    )
    model = train_topic_model(reviews.filter(col("split") == "train"))
    if model is not None:
        model.save(model_dir)
        log.info("saved the topic model in %s", model_dir)
    return predict_topics(model, reviews)


def predict_stars(reviews: DataFrame, predict_from: date = EVENT_START) -> DataFrame:
    """Predict star ratings as a sentiment score for reviews published on or after `predict_from`.

    Uses ridge regression on binary bag-of-words features, trained only on reviews before `predict_from`.
    """
    tokenized = materialize(
        _with_words(reviews).select("review_id", "published_date", "stars", "words")
    )
    before_cutoff = col("published_date") < timestamp_ntz_literal(predict_from)
    training = tokenized.filter(before_cutoff & is_rated())
    holdout = tokenized.filter(~before_cutoff)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", lit(None).cast("double"))
    else:
        featurizer = PipelineModel(_build_feature_stages(training))
        ridge = LinearRegression(
            labelCol="stars",
            regParam=0.001,
            standardization=False,
            maxIter=25,
            tol=1e-4,
            solver="l-bfgs",
        )
        model = ridge.fit(
            materialize(featurizer.transform(training).select("stars", "features"))
        )
        predictions = model.transform(featurizer.transform(holdout))
    return predictions.select(
        "review_id", "stars", clamp("prediction", 1, 5).alias("predicted_stars")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", tokens("processed"))


def _build_feature_stages(training: DataFrame) -> list[Transformer]:
    """Fit the stages that convert `words` to `features`, with one feature per hash bucket seen in training.

    Most buckets are empty. They are dropped because each optimizer iteration collects one value per feature.
    """
    num_buckets = max(
        MIN_SLOTS, SLOTS_PER_WORD * training.select(explode("words")).distinct().count()
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="_hashed", numFeatures=num_buckets, binary=True
    )
    vectorizer = CountVectorizer(
        inputCol="_slots", outputCol="features", vocabSize=num_buckets + 1
    )
    return (
        Pipeline(
            stages=[
                hashing_tf,
                SQLTransformer(statement=ACTIVE_FEATURE_INDICES_SQL),
                vectorizer,
            ]
        )
        .fit(training)
        .stages
    )
