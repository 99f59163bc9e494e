"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from stallwatch.llm import cover_tree, embedding_dedup
from stallwatch.llm.cover_tree import CoverTree, DualTraversal, build_cover_tree
from stallwatch.llm.embedding_dedup import group_similar_vectors
from stallwatch.operators.matrices import normalize_rows
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, traffic
from tests.llm.corpus import smallest_reachable, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors(dim: int, num_vectors: int = 600) -> np.ndarray:
    """Generate random vectors with a loose cluster, a tight cluster, parallel vectors and one-third exact duplicates."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(num_vectors, dim))
    vectors[:60] = vectors[0] + 0.35 * vectors[:60]
    vectors[60:100] = vectors[60] + 1e-9 * vectors[60:100]
    vectors[100:140] = vectors[100] * np.arange(1, 41)[:, None]
    vectors[-num_vectors // 3 :] = vectors[1]
    return rng.permutation(vectors)


def build_adjacency_matrix(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    return normalize_rows(vectors) @ normalize_rows(vectors).T >= min_cosine


@pytest.mark.parametrize(("width", "cell_size"), [(6, 30), (64, 200), (8, 1000)])
def test_neighbor_counts_and_groups_match_brute_force(spark, salted, width, cell_size):
    vectors = generate_vectors(width)
    adjacency = build_adjacency_matrix(vectors, 0.9)
    group_ids = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = group_similar_vectors(
        make_dataframe(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
        cell_size=cell_size,
    )
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum() - 1, group_ids[i], group_ids[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("width", [2, 3, 16])
def test_cover_tree_satisfies_covering_and_separation_invariants(width):
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(400, width)))
    levels, parents = build_cover_tree(unit_vectors)
    parent_distances = np.linalg.norm(unit_vectors - unit_vectors[parents], axis=1)[1:]
    radii = 2.0 ** (1 - levels[1:])
    assert (
        (levels[parents] < levels)[1:].all()
        and (radii < parent_distances).all()
        and (parent_distances <= 2 * radii).all()
    )
    siblings = (
        (parents[:, None] == parents)
        & (levels[:, None] == levels)
        & ~np.eye(400, dtype=bool)
    )
    a, b = np.nonzero(siblings)
    assert (
        np.linalg.norm(unit_vectors[a] - unit_vectors[b], axis=1)
        > 2.0 ** (1 - levels[a])
    ).all()


@pytest.mark.parametrize("min_cosine", [-0.5, 0.3, 0.9, 0.9999])
@pytest.mark.parametrize("width", [2, 5, 32])
def test_dual_tree_traversal_matches_brute_force(monkeypatch, width, min_cosine):
    monkeypatch.setattr(cover_tree, "TILE", 50)
    vectors = generate_vectors(width)
    weights = np.arange(600) % 3 + 1
    cells = np.split(np.arange(600), [250])
    left, right = (
        CoverTree(ids, vectors[ids], weights[ids], *build_cover_tree(vectors[ids]))
        for ids in cells
    )
    traversal = DualTraversal(left, right, min_cosine)
    adjacency = build_adjacency_matrix(vectors, min_cosine)[:250, 250:]
    assert (traversal.found[0] == adjacency @ weights[250:]).all() and (
        traversal.found[1] == weights[:250] @ adjacency
    ).all()
    edges = (np.argwhere(adjacency) + [0, 250]).tolist()
    assert dict(zip(traversal.nodes, traversal.roots)) == smallest_reachable(
        np.unique(edges), edges
    )


def test_prunes_distant_cell_pairs(spark):
    angles = np.linspace(0, 2 * np.pi, 600, endpoint=False)
    points = [
        (vec_id, 1, [math.cos(angle), math.sin(angle)])
        for vec_id, angle in enumerate(angles)
    ]
    vectors_df = make_dataframe(
        spark, "vec_id bigint, weight bigint, vector array<double>", points
    )
    assignments_df, cell_pairs_df = embedding_dedup._partition_into_cells(
        vectors_df, reach=0.01, cell_size=40
    )
    num_cells = assignments_df.select("cell").distinct().count()
    assert num_cells >= 15 and cell_pairs_df.count() < 4 * num_cells


def test_groups_dense_cluster_without_pairwise_vector_comparisons(spark):
    near_duplicates = (1 + np.random.default_rng(0).normal(0, 0.02, (300, 16))).tolist()
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, list(enumerate(near_duplicates)))
    _, cell_pairs_df = embedding_dedup._partition_into_cells(
        vectors_df.selectExpr("vec_id", "1L AS weight", "embedding AS vector"), 0.44, 99
    )
    assert cell_pairs_df.filter("NOT whole").isEmpty()
    assert collect_sorted_rows(group_similar_vectors(vectors_df, cell_size=99)) == [
        (i, 299, 0, i == 0) for i in range(300)
    ]


def test_vectors_are_not_shuffled_per_cell_pair(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 64)).astype(np.float32)
    vectors[:300] = vectors[300:600] + 0.48 * vectors[:300]
    vectors_df = make_dataframe(
        spark,
        "vec_id bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )
    with traffic(spark) as metrics:
        rows = collect_sorted_rows(group_similar_vectors(vectors_df, cell_size=200))
    assert [row[1] for row in rows] == list(
        build_adjacency_matrix(vectors.astype(float), 0.9).sum(axis=1) - 1
    )
    assert 0 < metrics["shuffled"] < 8 * vectors.nbytes


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        ((None, [1.0, 0.0]), (0, None, True)),
        *(
            ((vec_id, vector), (0, vec_id, True))
            for vec_id, vector in enumerate(invalid_vectors)
        ),
        ((10, [1e300, 0.0]), (3, 10, True)),
        ((11, [1e-300, -0.0]), (3, 10, False)),
        ((12, [0.0, 1.0]), (1, 10, False)),
        ((12, [1e-300, 0.0]), (3, 10, False)),
        ((12, [1e-300, 0.0]), (3, 10, False)),
        ((13, [0.0, 2.0]), (1, 10, False)),
        ((14, [1.0, 0.0, 0.0]), (0, 14, True)),
        ((15, [1.0, 0.0, 0.0, 0.0]), (1, 15, True)),
        ((16, [9.0, 3.0, 3.0, 1.0]), (1, 15, False)),
        ((17, [9.0, -3.0, -3.0, -1.000001]), (0, 17, True)),
    ]
    vectors_df = add_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, [row for row, _ in cases]),
        "vector",
        "kept",
    )
    assert collect_sorted_rows(group_similar_vectors(vectors_df)) == [
        (row[0], *expected) for row, expected in cases
    ]
    assert (
        collect_sorted_rows(
            group_similar_vectors(make_dataframe(spark, VECTORS_SCHEMA, []))
        )
        == []
    )
