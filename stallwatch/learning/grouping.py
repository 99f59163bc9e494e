"""Unsupervised review clustering and text-based place similarity."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    isnotnull,
    lit,
    sqrt,
    transform,
    zip_with,
)

from stallwatch.operators.matrices import from_matrix, normalize_rows, vector_sum
from stallwatch.operators.neighbours import nearest_neighbours
from stallwatch.reviews.vocabulary import TermBags, Vocabulary
from stallwatch.sources.scratch import materialize


def cluster_reviews(
    texts: DataFrame, vocabulary: Vocabulary, num_clusters: int = 8
) -> DataFrame:
    """Run k-means on L2-normalized vectors and return each review's `cluster` and `distance` to its centroid.

    Reviews with a zero vector, such as those with no in-vocabulary words, are excluded.
    """

    def normalize_vectors(bags: TermBags) -> list[pa.Array]:
        return [
            pa.array(bags.text_vectors.any(axis=1)),
            from_matrix(normalize_rows(bags.text_vectors)),
        ]

    normalized = vocabulary.map_texts(
        texts, normalize_vectors, "usable boolean, vector array<double>"
    ).filter("usable")
    points = materialize(normalized.select("review_id", "vector")).withColumn(
        "features", array_to_vector("vector")
    )
    if points.isEmpty():
        return points.select(
            "review_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    assigned = (
        KMeans(k=num_clusters, predictionCol="cluster", maxIter=30, tol=0.005, seed=0)
        .fit(points)
        .transform(points)
    )
    # The model's centroids lag its final assignment by one iteration, so recompute them (one row per cluster).
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    distance = _l2_norm(zip_with("vector", "centre", lambda x, y: x - y))
    return assigned.join(broadcast(centroids), "cluster").select(
        "review_id", "cluster", distance.alias("distance")
    )


def find_similar_places(
    texts: DataFrame, vocabulary: Vocabulary, top_n: int = 5
) -> DataFrame:
    """Return each place's `top_n` approximate nearest neighbours by review text similarity.

    A place's vector is the mean embedding of its reviews' terms, counting each term once per review.
    Cosine similarity is scale-invariant, so the sum is used instead of the mean.
    """

    def sum_embeddings(bags: TermBags) -> list[pa.Array]:
        return [from_matrix(bags.text_vectors * bags.sizes[:, None])]

    review_vectors = vocabulary.map_texts(
        texts.filter(isnotnull("place_id")), sum_embeddings, "vector array<double>"
    )
    place_sums = review_vectors.groupBy("place_id").agg(
        vector_sum(col("vector"), vocabulary.width).alias("vector")
    )
    places = materialize(place_sums.withColumn("norm", _l2_norm(col("vector")))).filter(
        "norm > 0"
    )
    unit_vector = transform("vector", lambda x: x / col("norm"))
    neighbours = nearest_neighbours(
        places.select(col("place_id").alias("id"), unit_vector.alias("vector")), top_n
    )
    return neighbours.toDF("place_id", "rank", "similar_place_id", "similarity")


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
