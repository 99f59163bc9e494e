"""Place recommendations based only on reviewer-place interactions.

Reviewers tend to visit the same places as their community. Communities are detected by label propagation
on the reviewer-place graph (Raghavan, Albert and Kumara, 2007), and each reviewer is recommended their
community's most popular places. Every step is linear in the number of visits, with no pairwise
comparison of reviewers or places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from stallwatch.functions.scores import comparable
from stallwatch.operators.joins import SaltedRows, salted_join
from stallwatch.operators.ordering import add_row_numbers
from stallwatch.operators.ranking import first_per_key, top_n_per_key
from stallwatch.sources.scratch import materialize

# Fallback community that includes every reviewer. All other community IDs are non-negative.
GLOBAL_COMMUNITY_ID = -1
PAGE_ROWS = 8


def recommend_places(
    reviews: DataFrame, top_n: int = 10, min_places: int = 3, iterations: int = 3
) -> DataFrame:
    """Recommend the `top_n` unvisited places for each reviewer who has reviewed at least `min_places` places.

    A place's `score` is its visitor count within the reviewer's community, plus a fraction that increases
    with its global popularity. The fraction breaks ties and backfills recommendations for small communities.
    """
    visits = materialize(reviews.select("place_id", "reviewer_id").dropna().distinct())
    by_place = SaltedRows(visits, ["place_id"])
    by_reviewer = SaltedRows(visits, ["reviewer_id"])
    places = materialize(visits.groupBy("place_id").agg(count("*").alias("visitors")))
    communities = materialize(
        _detect_communities(by_place, by_reviewer, places, iterations)
    )
    place_scores = _score_places_by_community(by_reviewer.join(communities), places)

    # Fetching `top_n` + visited candidates is enough to include a community's `top_n` unvisited places.
    eligible = (
        visits.groupBy("reviewer_id")
        .agg(count("*").alias("visited"))
        .filter(col("visited") >= min_places)
    )
    requests = eligible.join(communities, "reviewer_id").select(
        "reviewer_id",
        (col("visited") + top_n).alias("depth"),
        explode(array("circle", lit(GLOBAL_COMMUNITY_ID))).alias("circle"),
    )
    candidates = (
        _get_top_candidates(place_scores, requests)
        .groupBy("reviewer_id", "place_id")
        .agg(F.max("score").alias("score"))
    )
    unvisited = candidates.join(visits, ["reviewer_id", "place_id"], "anti")
    recommendations = top_n_per_key(
        unvisited, ["reviewer_id"], [desc("score"), "place_id"], top_n
    )
    return recommendations.select("reviewer_id", "rank", "place_id", "score")


def _detect_communities(
    by_place: SaltedRows, by_reviewer: SaltedRows, places: DataFrame, iterations: int
) -> DataFrame:
    """Assign each reviewer a community ID (`circle`) by label propagation.

    Each place starts in its own community, then reviewers and places alternately adopt the label with
    the most votes. A place's vote is the fraction of its visitors in its community, divided by the square
    root of its visitor count. This prevents a very popular place from merging everyone into one community.
    """

    def assign_labels(votes: DataFrame, id_col: str) -> DataFrame:
        vote_totals = votes.groupBy(id_col, "circle").agg(F.sum("vote").alias("votes"))
        return first_per_key(
            vote_totals, [id_col], [comparable("votes").desc(), "circle"]
        )

    def weight_votes(place_labels: DataFrame) -> DataFrame:
        return place_labels.select(
            "place_id", "circle", (col("votes") * F.pow("visitors", -1.5)).alias("vote")
        )

    initial_label = shiftrightunsigned(xxhash64("place_id"), 1)
    place_votes = weight_votes(
        places.withColumns({"circle": initial_label, "votes": col("visitors")})
    )
    for _ in range(iterations):
        reviewer_votes = assign_labels(
            by_place.join(place_votes), "reviewer_id"
        ).select("reviewer_id", "circle", lit(1.0).alias("vote"))
        place_votes = materialize(
            weight_votes(
                assign_labels(by_reviewer.join(reviewer_votes), "place_id").join(
                    places, "place_id"
                )
            )
        )
    return assign_labels(by_place.join(place_votes), "reviewer_id").drop("votes")


def _score_places_by_community(
    community_visits: DataFrame, places: DataFrame
) -> DataFrame:
    """Return (`circle`, `place_id`, `score`) rows for every community, including `GLOBAL_COMMUNITY_ID`."""
    popularity = places.select(
        "place_id", (col("visitors") / (col("visitors") + 1)).alias("fame")
    )
    counts = materialize(community_visits.groupBy("circle", "place_id").count())
    scores = salted_join(counts, popularity, ["place_id"]).selectExpr(
        "circle", "place_id", "count + fame AS score"
    )
    return scores.union(popularity.select(lit(GLOBAL_COMMUNITY_ID), "place_id", "fame"))


def _get_top_candidates(place_scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top `depth` places in each request's community.

    Joining on the community alone would pair each reviewer with all of its places. To limit this fan-out,
    the scores get global row numbers and each request joins only the pages of rows that it needs.
    """

    def page_index(row_col: str) -> Column:
        return floor(col(row_col) / PAGE_ROWS)

    numbered = add_row_numbers(
        place_scores, ["circle", desc("score"), "place_id"], "row"
    )
    community_bounds = numbered.groupBy("circle").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    last_needed = least("last", col("first") + col("depth") - 1)
    with_bounds = salted_join(materialize(requests), community_bounds, ["circle"])
    ranges = materialize(
        with_bounds.select("reviewer_id", "first", last_needed.alias("last"))
    )
    pages = ranges.withColumn(
        "page", explode(sequence(page_index("first"), page_index("last")))
    )
    candidates = salted_join(
        pages, numbered.withColumn("page", page_index("row")), ["page"]
    )
    return candidates.filter(col("row").between(col("first"), col("last")))
