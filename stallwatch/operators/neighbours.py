"""Approximate nearest neighbours by cosine similarity, using an inverted file index (Jégou et al., TPAMI 2011).

k-means partitions the vectors into sqrt(n) cells, so a billion vectors produce about 30,000 centroids to
collect and broadcast. Each vector is compared with all vectors in the cells with the nearest centroids.

Nearby cells are co-located in blocks, which are compared pairwise. This avoids replicating a vector for
each cell it probes, and a match is emitted only if it is as good as the top matches in the vector's own block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    explode,
    expr,
    floor,
    pmod,
    sha2,
    xxhash64,
)

from stallwatch.functions.scores import comparable
from stallwatch.operators.blocks import map_block_pairs, serialize_rows
from stallwatch.operators.joins import broadcast_if_small, salted_join
from stallwatch.operators.matrices import from_matrix, row_dot_products, to_matrix
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.sources.scratch import materialize

BLOCK_ROWS = 2**14
SCORES_PER_CHUNK = 2**18
# Tolerances for floating-point error in a recomputed score, and for the gap between similarities that rank as tied.
ROUNDING, TIE = 1e-13, 2e-9
BLOCK_SCHEMA = "block long, rows binary, held array<long>, probed array<long>"
MATCH_SCHEMA = "query string, other string, similarity double"


@dataclass(frozen=True)
class IvfCells:
    """Inverted file (IVF) cell ids in ascending order, and their centroids."""

    numbers: np.ndarray
    centres: np.ndarray

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Score each vector against every cell; a higher score means a nearer centroid."""
        return (
            vectors @ self.centres.T - row_dot_products(self.centres, self.centres) / 2
        )

    def closest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of the `k` cells nearest to each vector."""
        chunks = _split_into_chunks(vectors, len(self.numbers))
        return self.numbers[
            np.concatenate(
                [_top_k_indices(self.closeness(chunk), k) for chunk in chunks]
            )
        ]


def nearest_neighbours(
    vectors: DataFrame, k: int, probes: int | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (`id`, `rank`, `other`, `similarity`) for `k` approximate neighbours of each unit-norm (`id`, `vector`).

    Cosine similarities are exact, and ties are broken by smallest id. `probes` is the number of cells searched
    per vector; higher values improve recall. It defaults to three times the square root of the number of cells.
    """
    # Duplicate vectors share one query, and only their k + 1 smallest ids can appear in any result.
    hashed = materialize(
        vectors.select(
            "id", "vector", sha2(col("vector").cast("string"), 256).alias("query")
        )
    )
    candidates = materialize(top_n_per_key(hashed, ["query"], ["id"], k + 1))
    matches = _search_candidates(candidates, k + 1, probes, block_rows)
    top_matches = top_n_per_key(matches, ["query"], _similarity_order(), k + 1).drop(
        "rank"
    )
    neighbours = salted_join(hashed.drop("vector"), top_matches, ["query"]).filter(
        col("id") != col("other")
    )
    return top_n_per_key(neighbours, ["id"], _similarity_order(), k).select(
        "id", "rank", "other", "similarity"
    )


def _search_candidates(
    candidates: DataFrame, k: int, probes: int | None, block_rows: int
) -> DataFrame:
    """Return a superset of each distinct vector's top `k` matches in the cells it probes."""
    spark = candidates.sparkSession
    num_rows = candidates.count()
    if num_rows == 0:
        return spark.createDataFrame([], MATCH_SCHEMA)
    all_cells = _train_cells(candidates, num_rows)
    cell = _closest_cells(spark, all_cells, 1)[0].alias("cell")
    indexed = materialize(
        candidates.select(
            "id", "vector", expr("IF(rank = 1, query, NULL) AS query"), cell
        )
    )

    # Probe only non-empty cells, and at least k of them, so every query is compared with at least k candidates.
    sizes = indexed.groupBy("cell").count().toArrow().sort_by("cell")
    non_empty_ids = sizes["cell"].to_numpy()
    cells = IvfCells(non_empty_ids, all_cells.centres[non_empty_ids])
    probes = max(k, probes or math.ceil(3 * math.sqrt(len(non_empty_ids))))

    # Lay out the cells contiguously and split them into blocks, so a large cell spans several blocks.
    sizes = sizes.take(_order_by_locality(cells.centres))
    layout = spark.createDataFrame(
        sizes.append_column("end", pc.cumulative_sum(sizes["count"]))
    )
    position = col("end") - 1 - pmod(xxhash64("id"), col("count"))
    assigned = indexed.join(broadcast_if_small(layout), "cell").withColumn(
        "block", floor(position / block_rows)
    )
    assigned = assigned.select(*indexed.columns, "block").repartition(
        math.ceil(num_rows / block_rows), "block"
    )
    return _compare_in_blocks(assigned, cells, k, probes)


def _compare_in_blocks(
    assigned: DataFrame, cells: IvfCells, k: int, probes: int
) -> DataFrame:
    """Match each block's queries against the candidates in every block that contains a cell they probe."""
    cells_bc = assigned.sparkSession.sparkContext.broadcast(
        (cells.numbers, cells.centres)
    )

    def build_block(block: pa.Table) -> pa.Table:
        return _build_search_block(block, IvfCells(*cells_bc.value), k, probes)

    def compare_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        indices, similarities = _top_k_matches(
            queries, candidates, IvfCells(*cells_bc.value), k
        )
        is_match = np.isfinite(similarities)
        query_ids = queries["query"].take(np.nonzero(is_match)[0])
        match_ids = candidates["id"].take(indices[is_match])
        return pa.table(
            {
                "query": query_ids,
                "other": match_ids,
                "similarity": similarities[is_match],
            }
        )

    blocks = materialize(
        assigned.groupBy("block").applyInArrow(build_block, BLOCK_SCHEMA)
    )
    probed_cells = blocks.select(
        col("block").alias("left"), explode("probed").alias("cell")
    )
    stored_cells = blocks.select(
        col("block").alias("right"), explode("held").alias("cell")
    )
    pairs = materialize(
        probed_cells.join(stored_cells, "cell").select("left", "right").distinct()
    )
    return map_block_pairs(blocks, pairs, compare_blocks, MATCH_SCHEMA)


def _build_search_block(
    block: pa.Table, cells: IvfCells, k: int, probes: int
) -> pa.Table:
    """Sort a block by id and serialize it with two pruning thresholds per query.

    A query probes cells whose closeness is at least its `horizon`; non-query rows probe none. Its `floor` is
    its k-th best similarity within the block, a lower bound for any match in the final result.
    """
    block = block.sort_by("id")
    vectors = to_matrix(block["vector"])
    thresholds = np.full(len(block), np.inf)
    is_probed = np.zeros(len(cells.numbers), bool)
    kth = max(0, len(cells.numbers) - probes)
    for rows in _split_into_chunks(
        np.flatnonzero(block["query"].is_valid().to_numpy()), len(cells.numbers)
    ):
        cell_scores = cells.closeness(vectors[rows])
        thresholds[rows] = np.partition(cell_scores, kth)[:, kth] - ROUNDING
        is_probed |= (cell_scores >= thresholds[rows, None]).any(axis=0)
    block = block.append_column("horizon", pa.array(thresholds))
    _, top_sims = _top_k_matches(
        block.append_column("floor", pa.repeat(-math.inf, len(block))), block, cells, k
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "rows": serialize_rows(
                block.drop_columns("block").append_column(
                    "floor", pa.array(top_sims[:, -1])
                )
            ),
            "held": from_matrix(np.unique(block["cell"].to_numpy())[None]),
            "probed": from_matrix(cells.numbers[is_probed][None]),
        }
    )


def _order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Return an ordering that keeps nearby centroids together, by recursive bisection along the principal axis."""
    if len(centroids) <= 2:
        return np.arange(len(centroids))
    principal_axis = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).Vh[0]
    halves = np.array_split(np.argsort(centroids @ principal_axis), 2)
    return np.concatenate(
        [half[_order_by_locality(centroids[half])] for half in halves]
    )


def _train_cells(candidates: DataFrame, num_rows: int) -> IvfCells:
    num_cells = max(2, math.isqrt(num_rows))
    features = candidates.select(array_to_vector("vector").alias("features"))
    centroids = np.array(
        KMeans(k=num_cells, initMode="random", maxIter=4, seed=0)
        .fit(features)
        .clusterCenters()
    )
    return IvfCells(np.arange(len(centroids)), centroids)


def _closest_cells(spark: SparkSession, cells: IvfCells, k: int) -> Column:
    cells_bc = spark.sparkContext.broadcast((cells.numbers, cells.centres))

    @arrow_udf("array<bigint>")
    def find_closest(vectors: pa.Array) -> pa.Array:
        return from_matrix(IvfCells(*cells_bc.value).closest(to_matrix(vectors), k))

    return find_closest("vector")


def _top_k_matches(
    queries: pa.Table, candidates: pa.Table, cells: IvfCells, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's top `k` candidates that meet its pruning thresholds.

    Similarities are padded with -inf and compared to nine decimal places. Ties go to the earlier candidate.
    """
    left = to_matrix(queries["vector"])
    right = to_matrix(candidates["vector"])
    cell_ids = candidates["cell"].to_numpy()
    thresholds = queries["horizon"].to_numpy()
    min_sims = queries["floor"].to_numpy() - TIE
    top_indices = np.zeros((len(left), k), np.int64)
    top_sims = np.full((len(left), k), -np.inf)
    unique_cells = np.unique(cell_ids)
    probe_mask = (
        IvfCells(
            unique_cells, cells.centres[np.searchsorted(cells.numbers, unique_cells)]
        ).closeness(left)
        >= thresholds[:, None]
    )
    for cell, query_mask in zip(unique_cells, probe_mask.T):
        members = np.flatnonzero(cell_ids == cell)
        cell_vectors = right[members].T
        tie_break = members / len(right)
        for rows in _split_into_chunks(np.flatnonzero(query_mask), len(members)):
            scores = left[rows] @ cell_vectors
            has_match = scores.max(axis=1) >= min_sims[rows]
            if not has_match.any():
                continue
            rows, indices = (
                rows[has_match],
                members[
                    _top_k_indices(np.rint(scores[has_match] * 1e9) - tie_break, k)
                ],
            )
            sims = np.clip(np.einsum("ij,ikj->ik", left[rows], right[indices]), -1, 1)
            sims[sims < min_sims[rows, None]] = -np.inf
            indices, sims = np.hstack([top_indices[rows], indices]), np.hstack(
                [top_sims[rows], sims]
            )
            order = np.lexsort((indices, -np.rint(sims * 1e9)))[:, :k]
            top_indices[rows], top_sims[rows] = (
                np.take_along_axis(arr, order, axis=1) for arr in (indices, sims)
            )
            min_sims[rows] = np.maximum(min_sims[rows], top_sims[rows, -1] - TIE)
    return top_indices, top_sims


def _similarity_order() -> list[Column]:
    return [comparable("similarity").desc(), asc("other")]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` largest scores, or all columns if there are fewer."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1)[:, :k]


def _split_into_chunks(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks to bound the memory used by each chunk's score matrix."""
    chunk_size = max(1, SCORES_PER_CHUNK // scores_per_row)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
