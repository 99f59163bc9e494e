"""Review topic metrics by place and over time. `reviews` must include the columns from `main_topics`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from stallwatch.analytics import impact
from stallwatch.functions.scores import is_negative_rating, valid_rating, rating_sums
from stallwatch.functions.text import normalize_name
from stallwatch.functions.times import month_of
from stallwatch.operators.ranking import first_per_key
from stallwatch.reviews.topics import NO_TOPIC
from stallwatch.settings import EVENT_START, TOPIC_LABELS


def build_place_topic_profiles(
    places: DataFrame, reviews: DataFrame, labels: Sequence[str] = TOPIC_LABELS
) -> DataFrame:
    """Aggregate review counts, scores and ratings per topic label for each matched place with scored reviews."""
    label_structs = (
        struct(
            lit(label).alias("label"),
            count_if(col("topic") == label).alias("main_reviews"),
            avg(col("scores")[index]).alias("mean_score"),
            avg(when(col("topic") == label, valid_rating())).alias("mean_stars"),
            count_if((col("topic") == label) & is_negative_rating()).alias(
                "complaints"
            ),
        )
        for index, label in enumerate(labels)
    )
    profiles = (
        reviews.filter(isnotnull("topic"))
        .groupBy("place_id")
        .agg(array(*label_structs).alias("labels"))
    )
    return profiles.join(places.filter("matched"), "place_id", "semi").select(
        "place_id", inline("labels")
    )


def compute_event_impact(
    places: DataFrame,
    reviews: DataFrame,
    event_date: date = EVENT_START,
    topic: str = "price",
) -> DataFrame:
    """Compare each matched place's review count, mean rating and `topic` share before vs. on or after `event_date`."""
    periods = impact.periods(event_date)
    topic_indicator = (col("topic") == topic).cast("int")
    by_place = reviews.groupBy("place_id").agg(
        *(
            count_if(in_period).alias(f"reviews_{name}")
            for name, in_period in periods.items()
        ),
        *(
            avg(when(in_period, valid_rating())).alias(f"stars_{name}")
            for name, in_period in periods.items()
        ),
        *(
            avg(when(in_period, topic_indicator)).alias(f"{topic}_share_{name}")
            for name, in_period in periods.items()
        ),
    )
    matched_places = (
        places.filter("matched").select("place_id").join(by_place, "place_id", "left")
    )
    return matched_places.fillna(0, ["reviews_before", "reviews_after"])


def compute_monthly_topic_shares(
    places: DataFrame, reviews: DataFrame, labels: Sequence[str] = TOPIC_LABELS
) -> DataFrame:
    """Compute each main topic's monthly share of reviews at matched places, with unmatched places as a control."""
    by_place = (
        reviews.dropna(subset=["topic", "published_date"])
        .groupBy("place_id", month_of("published_date").alias("month"), "topic")
        .agg(count("*").alias("reviews"), *rating_sums())
    )

    def sum_for_topic(topic: str, column: str) -> Column:
        return F.sum(when(col("topic") == topic, col(column)).otherwise(0))

    topic_structs = (
        struct(
            lit(topic).alias("topic"),
            sum_for_topic(topic, "reviews").alias("reviews"),
            (sum_for_topic(topic, "reviews") / F.sum("reviews")).alias("share"),
            try_divide(
                sum_for_topic(topic, "star_sum"), sum_for_topic(topic, "ratings")
            ).alias("mean_stars"),
        )
        for topic in (*labels, NO_TOPIC)
    )
    shares = (
        by_place.join(places.select("place_id", "matched"), "place_id")
        .groupBy("month", "matched")
        .agg(array(*topic_structs).alias("topics"))
        .select("month", "matched", inline("topics"))
    )
    month_window = Window.partitionBy("matched", "topic").orderBy("month")
    is_consecutive_month = lag("month").over(month_window) == add_months("month", -1)
    previous_share = when(is_consecutive_month, lag("share").over(month_window)).alias(
        "previous_share"
    )
    return shares.select(
        "month", "matched", "topic", "reviews", "share", previous_share, "mean_stars"
    )


def hand_topics(
    manual_labels: DataFrame,
    labels: Sequence[str] = TOPIC_LABELS,
    per_rater: bool = False,
) -> DataFrame:
    """Return the latest valid `hand_topic` and its `labelled_at` per review, or per review and rater."""
    keys = ["review_id", "rater"] if per_rater else ["review_id"]
    normalized_labels = manual_labels.select(
        *keys, normalize_name("topic").alias("hand_topic"), "labelled_at"
    )
    valid_labels = normalized_labels.filter(col("hand_topic").isin(*labels))
    return first_per_key(valid_labels, keys, [desc("labelled_at"), "hand_topic"])


def build_confusion_matrix(reviews: DataFrame) -> DataFrame:
    """Build a confusion matrix from reviews that have both a manual `hand_topic` and a predicted `topic`."""
    counts = reviews.groupBy("hand_topic", col("topic").alias("scored_topic")).agg(
        count("*").alias("reviews")
    )
    return counts.withColumns(
        {
            f"share_of_{axis}": col("reviews")
            / F.sum("reviews").over(Window.partitionBy(f"{axis}_topic"))
            for axis in ("hand", "scored")
        }
    )
