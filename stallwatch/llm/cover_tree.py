"""Per-cell cover tree construction and dual-tree traversal, both run in memory within a task.

Distances are Euclidean between unit vectors. The root, at level 0, covers the whole sphere with radius 2,
and each level halves the radius. A centre at one level remains a centre at all deeper levels, so a tree is
defined by each point's first level and its parent there (Beygelzimer, Kakade and Langford, ICML 2006).
"""

from dataclasses import dataclass

import numpy as np

from stallwatch.llm.components import find_local_components
from stallwatch.operators.matrices import row_dot_products, normalize_rows

# Rounding error dominates distances below this level's radius, so all remaining points become leaves here.
MAX_LEVEL = 22
# Margin for rounding error: a bound must clear the threshold by this much to prune or accept a node pair.
DISTANCE_TOLERANCE = 1e-6
TILE = 512


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def build_cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first level and parent index of each vector. The first vector is the root."""
    normalized = normalize_rows(rescale_vectors(vectors))
    levels = np.full(len(normalized), MAX_LEVEL)
    parents = np.zeros(len(normalized), np.int64)
    levels[0] = 0
    for level in range(1, MAX_LEVEL):
        min_cosine = 1 - (2.0 ** (1 - level)) ** 2 / 2
        pending = np.flatnonzero(levels == MAX_LEVEL)
        uncovered = pending[
            row_dot_products(normalized[pending], normalized[parents[pending]])
            < min_cosine
        ]
        uncovered = uncovered[np.argsort(parents[uncovered], kind="stable")]
        for siblings in np.split(
            uncovered, np.flatnonzero(np.diff(parents[uncovered])) + 1
        ):
            block = normalized[siblings]
            unassigned = np.ones(len(siblings), bool)
            for i, centre in enumerate(siblings):
                if unassigned[i]:
                    covered = (
                        i
                        + 1
                        + np.flatnonzero(
                            unassigned[i + 1 :]
                            & (block[i + 1 :] @ block[i] >= min_cosine)
                        )
                    )
                    levels[centre], parents[siblings[covered]], unassigned[covered] = (
                        level,
                        centre,
                        False,
                    )
    return levels, parents


@dataclass(frozen=True)
class Level:
    """One tree level: each point's centre, and each centre's covering radius, point count and total weight."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


class CoverTree:
    """A cover tree over weighted points. A point of weight w represents w identical vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        weights: np.ndarray,
        levels: np.ndarray,
        parents: np.ndarray,
    ):
        self.ids = ids
        self.vectors = rescale_vectors(vectors)
        self.units = normalize_rows(self.vectors)
        self.rough_units = self.units.astype(np.float32)
        self._levels: list[Level] = []
        points = centres = np.arange(len(ids))
        for level in range(levels.max(), -1, -1):
            centres = np.where(levels[centres] > level, parents[centres], centres)
            non_centres = points[centres != points]
            radii = np.zeros(len(ids))
            distances = np.linalg.norm(
                self.units[non_centres] - self.units[centres[non_centres]], axis=1
            )
            np.maximum.at(radii, centres[non_centres], distances)
            totals = (
                np.bincount(centres, bin_weights, len(ids))
                for bin_weights in (None, weights)
            )
            self._levels.insert(0, Level(centres, radii, *totals))

    def level(self, number: int) -> Level:
        """Return level `number`, clamped to the deepest level."""
        return self._levels[min(number, len(self._levels) - 1)]

    def members(self, number: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points covered by `nodes` at level `number`, and the index in `nodes` of each point's node."""
        positions = np.full(len(self.ids), -1)
        positions[nodes] = np.arange(len(nodes))
        positions = positions[self.level(number).centres]
        return np.flatnonzero(positions >= 0), positions[positions >= 0]

    def child_tiles(
        self, number: int, nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the children of `nodes` and their parents' indices in `nodes`, in tiles of similar radius."""
        points, positions = self.members(number, nodes)
        child_level = self.level(number + 1)
        children = np.flatnonzero(child_level.sizes[points])
        children = children[
            np.argsort(child_level.radii[points[children]], kind="stable")
        ]
        # Tile leaves separately, since one large-radius node would prevent pruning a whole tile of leaves.
        groups = np.split(
            children, [np.count_nonzero(child_level.radii[points[children]] == 0)]
        )
        tiles = (
            group[start : start + TILE]
            for group in groups
            for start in range(0, len(group), TILE)
        )
        return [(points[tile], positions[tile]) for tile in tiles]


class DualTraversal:
    """Find all point pairs across two trees that meet a cosine similarity threshold, without enumerating them.

    A node pair is pruned if its bounding balls are too far apart, and linked in bulk if all its points must
    match. Otherwise the children are compared, one tile at a time. After traversal, `found[0]` and `found[1]`
    hold the total neighbour weight of each point in the left and right tree, and `nodes` and `roots` hold the
    linked ids and their component roots. When a tree is traversed against itself, self-matches are included.
    """

    def __init__(self, left: CoverTree, right: CoverTree, min_cosine: float):
        self._trees = (left, right)
        self._min_cosine = min_cosine
        self._reach = np.sqrt(2 - 2 * min_cosine)
        self.found = np.zeros(len(left.ids), np.int64), np.zeros(
            len(right.ids), np.int64
        )
        self.nodes = self.roots = np.zeros(0, np.int64)
        self._visit(0, np.array([0]), np.array([0]), np.ones((1, 1), bool))

    def _visit(
        self, number: int, rows: np.ndarray, columns: np.ndarray, candidates: np.ndarray
    ) -> None:
        left, right = self._trees
        left_level = left.level(number)
        right_level = right.level(number)
        # Single precision, padded by its error bound, is enough to prune rows that are far from every column.
        max_cosines = (
            (right.rough_units[columns] @ left.rough_units[rows].T)
            .max(axis=0)
            .astype(np.float64)
        )
        max_cosines += (left.units.shape[1] + 2) * np.finfo(np.float32).eps
        max_radii = left_level.radii[rows] + right_level.radii[columns].max()
        in_range = np.flatnonzero(
            _cosines_to_distances(max_cosines) - max_radii
            <= self._reach + DISTANCE_TOLERANCE
        )
        if not len(in_range):
            return
        rows = rows[in_range]
        distances = _cosines_to_distances(left.units[rows] @ right.units[columns].T)
        radii = left_level.radii[rows, None] + right_level.radii[columns]
        candidates = candidates[in_range] & (
            distances - radii <= self._reach + DISTANCE_TOLERANCE
        )
        linked = candidates & (distances + radii < self._reach - DISTANCE_TOLERANCE)
        candidates &= ~linked

        leaf_pairs = np.nonzero(
            candidates
            & (left_level.sizes[rows, None] == 1)
            & (right_level.sizes[columns] == 1)
        )
        linked[leaf_pairs], candidates[leaf_pairs] = (
            self._reaches_threshold(rows[leaf_pairs[0]], columns[leaf_pairs[1]]),
            False,
        )
        if linked.any():
            self._link(number, *_drop_empty_rows_and_columns(rows, columns, linked))
        if candidates.any():
            rows, columns, candidates = _drop_empty_rows_and_columns(
                rows, columns, candidates
            )
            column_tiles = right.child_tiles(number, columns)
            for child_rows, row_parents in left.child_tiles(number, rows):
                for child_columns, column_parents in column_tiles:
                    child_candidates = candidates[row_parents].take(
                        column_parents, axis=1
                    )
                    if child_candidates.any():
                        self._visit(
                            number + 1, child_rows, child_columns, child_candidates
                        )

    def _reaches_threshold(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        a = self._trees[0].vectors[rows]
        b = self._trees[1].vectors[columns]
        return (
            row_dot_products(a, b)
            / np.sqrt(row_dot_products(a, a) * row_dot_products(b, b))
            >= self._min_cosine
        )

    def _link(
        self, number: int, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray
    ) -> None:
        left, right = self._trees
        row_indices, column_indices = np.nonzero(linked)
        edges = [
            (self.nodes, self.roots),
            (left.ids[rows[row_indices]], right.ids[columns[column_indices]]),
        ]
        increments = (
            linked @ right.level(number).weights[columns],
            left.level(number).weights[rows] @ linked,
        )
        for tree, nodes, neighbour_weights, increment in zip(
            self._trees, (rows, columns), self.found, increments
        ):
            points, positions = tree.members(number, nodes)
            neighbour_weights[points] += increment[positions].astype(np.int64)
            edges.append((tree.ids[points], tree.ids[nodes[positions]]))
        self.nodes, self.roots = find_local_components(
            *map(np.concatenate, zip(*edges))
        )


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    used_rows = mask.any(axis=1)
    used_columns = mask.any(axis=0)
    return rows[used_rows], columns[used_columns], mask[used_rows][:, used_columns]
