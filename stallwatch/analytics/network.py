"""Graph analytics over place-to-place and place-to-reviewer relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    regexp_replace,
    when,
)

from stallwatch.functions.scores import is_rated, mean_rating_from_sums, rating_sums
from stallwatch.functions.text import normalize_name
from stallwatch.operators.components import connected_components
from stallwatch.operators.joins import SaltedRows, salted_join
from stallwatch.sources.scratch import materialize

MIN_PHONE_DIGITS = 7

# Within one plan, Spark shuffles the edges once per join key and reuses the exchange in every iteration.
# Materializing the scores periodically limits the plan size and the recomputation after an executor is lost.
MATERIALIZE_INTERVAL = 3


def group_places_by_business(places: DataFrame) -> DataFrame:
    """Group listings into businesses by transitively matching on phone, or on name and postal code.

    Phones and names are the graph's nodes, and each place is an edge between its phone and its name.
    A phone shared by a million listings is therefore one node, which avoids a self-join of places.
    """
    digits = regexp_replace("phone", "[^0-9]", "")
    phone_key = when(length(digits) >= MIN_PHONE_DIGITS, concat(lit("phone "), digits))
    name_key = concat(
        lit("name "),
        col("postal_code").cast("string"),
        lit(" "),
        normalize_name("title"),
    )
    valid_places = places.filter(isnotnull("place_id"))
    listings = materialize(
        valid_places.select(
            "place_id", phone_key.alias("phone"), name_key.alias("name")
        )
    )

    # Names only serve to connect phones, so replace each name with its smallest phone key.
    first_phones = (
        listings.dropna().groupBy("name").agg(F.min("phone").alias("first_phone"))
    )
    node = coalesce("phone", "first_phone", "name", concat(lit("place "), "place_id"))
    with_first_phones = salted_join(listings, first_phones, ["name"], "left")
    edges = materialize(
        with_first_phones.select("place_id", node.alias("node"), "first_phone")
    )
    components = connected_components(edges.selectExpr("node AS a", "first_phone AS b"))

    labelled = salted_join(edges, components, ["node"], "left")
    members = materialize(
        labelled.selectExpr("place_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("place_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"]).select(
        "place_id", "group_id", "group_size"
    )


def compute_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Compute each place's mean rating, adjusted for reviewer bias.

    Ratings are modelled as a global mean plus a place effect plus a reviewer effect (Koren, KDD 2008).
    The effects are fitted alternately, each regularised as if it had `damping` extra ratings with zero effect.
    """
    rated_reviews = reviews.filter(is_rated()).dropna(
        subset=["place_id", "reviewer_id"]
    )
    edges = materialize(
        rated_reviews.groupBy("place_id", "reviewer_id").agg(*rating_sums())
    )
    global_mean = lit(edges.agg(mean_rating_from_sums()).first().mean_stars).cast(
        "double"
    )
    edges_by_place = SaltedRows(edges, ["place_id"])
    edges_by_reviewer = SaltedRows(edges, ["reviewer_id"])

    residual_sum = F.sum(
        col("star_sum") - col("ratings") * (global_mean + col("effect"))
    )
    effect = residual_sum / (F.sum("ratings") + damping)
    with_reviewer_effects = edges.withColumn("effect", lit(0.0))
    for iteration in range(1, iterations):
        place_effects = with_reviewer_effects.groupBy("place_id").agg(
            effect.alias("effect")
        )
        reviewer_effects = (
            edges_by_place.join(place_effects)
            .groupBy("reviewer_id")
            .agg(effect.alias("effect"))
        )
        with_reviewer_effects = edges_by_reviewer.join(
            _materialize_periodically(reviewer_effects, iteration)
        )
    return with_reviewer_effects.groupBy("place_id").agg(
        F.sum("ratings").alias("ratings"),
        mean_rating_from_sums(),
        (global_mean + effect).alias("adjusted_stars"),
    )


def compute_dish_affinity(
    places: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score each place's affinity to the matched places using personalised PageRank over shared reviewers.

    Scores propagate from places to reviewers and back, which avoids a self-join on the reviewer.
    """
    place_reviewer_pairs = materialize(
        reviews.select("place_id", "reviewer_id").dropna().distinct()
    )
    edges = materialize(
        salted_join(
            place_reviewer_pairs, places.select("place_id", "matched"), ["place_id"]
        )
    )
    num_seeds = edges.filter("matched").select("place_id").distinct().count()
    edges_by_place = SaltedRows(edges, ["place_id"])
    edges_by_reviewer = SaltedRows(edges, ["reviewer_id"])

    initial_score = when(col("matched"), 1 / max(num_seeds, 1)).otherwise(0.0)
    reviewer_count = count("*").alias("reviewers")
    scores = edges.groupBy("place_id", "matched").agg(
        reviewer_count, initial_score.alias("score")
    )
    for iteration in range(1, iterations + 1):
        place_contribs = scores.select(
            "place_id", (col("score") / col("reviewers")).alias("share")
        )
        reviewer_contribs = (
            edges_by_place.join(place_contribs)
            .groupBy("reviewer_id")
            .agg(avg("share").alias("share"))
        )
        score = restart_prob * initial_score + (1 - restart_prob) * F.sum("share")
        scores = (
            edges_by_reviewer.join(reviewer_contribs)
            .groupBy("place_id", "matched")
            .agg(reviewer_count, score.alias("score"))
        )
        scores = _materialize_periodically(scores, iteration)
    return scores


def _materialize_periodically(df: DataFrame, iteration: int) -> DataFrame:
    return materialize(df) if iteration % MATERIALIZE_INTERVAL == 0 else df
