"""Boolean phrase search and semantic search over reviews."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from stallwatch.functions.scores import comparable
from stallwatch.functions.text import count_phrases, matches_search
from stallwatch.operators.matrices import from_matrix, normalize_rows
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.reviews.vocabulary import TermBags, Vocabulary
from stallwatch.settings import Search


def tag_search_matches(reviews: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Add `found`, an array with the name and matched phrase count of each search that `processed` matches.

    All searches run in a single pass. Tagging entries before deduplication keeps the text column out
    of that shuffle.
    """
    match_exprs = (
        when(
            matches_search("processed", search),
            struct(
                lit(name).alias("search_name"),
                count_phrases("processed", search).alias("phrases_found"),
            ),
        )
        for name, search in searches.items()
    )
    return reviews.withColumn("found", array_compact(array(*match_exprs)))


def search_hits(tagged_reviews: DataFrame) -> DataFrame:
    """Return one row per search and matching review."""
    hits = tagged_reviews.select("*", inline("found"))
    return hits.select(
        "search_name",
        "review_id",
        "place_id",
        "published_date",
        "stars",
        "phrases_found",
    )


def find_similar_reviews(
    texts: DataFrame,
    vocabulary: Vocabulary,
    search_texts: Sequence[str],
    limit: int = 20,
) -> DataFrame:
    """Return the top `limit` reviews by cosine similarity for each search text.

    This is an exact nearest-neighbor search: one pass scores every review against a small set of queries,
    and each task emits only its top results. Reviews and queries with no in-vocabulary terms are excluded.
    """
    query_table = pa.table(
        {"search_text": sorted(set(search_texts))},
        pa.schema({"search_text": pa.string()}),
    )
    queries = texts.sparkSession.createDataFrame(query_table).withColumn(
        "processed", col("search_text")
    )
    query_rows = vocabulary.text_vectors(queries).filter("terms > 0").collect()
    query_vectors = normalize_rows(
        np.array([row.vector for row in query_rows]).reshape(
            len(query_rows), vocabulary.width
        )
    ).T

    def compute_similarities(bags: TermBags) -> list[pa.Array]:
        return [
            pa.array(bags.sizes > 0),
            from_matrix(
                np.clip(normalize_rows(bags.text_vectors) @ query_vectors, -1, 1)
            ),
        ]

    scored = vocabulary.map_texts(
        texts, compute_similarities, "has_vector boolean, similarities array<double>"
    ).filter("has_vector")
    pairs = scored.select(
        "review_id",
        "place_id",
        posexplode("similarities").alias("search", "similarity"),
    )
    top_matches = top_n_per_key(
        pairs, ["search"], [comparable("similarity").desc(), "review_id"], limit
    )
    search_text = lit([row.search_text for row in query_rows]).cast("array<string>")[
        col("search")
    ]
    return top_matches.select(
        search_text.alias("search_text"), "rank", "review_id", "place_id", "similarity"
    )
