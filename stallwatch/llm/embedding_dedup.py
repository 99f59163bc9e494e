"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

A single tree over all vectors would not fit in a task, so Spark first partitions them around pivots into
nested cells, each with a centre and a covering radius. Cell pairs are refined level by level until those
radii show that none or all of their vectors are linked. A cover tree is built for every leaf cell, and
each remaining candidate pair is resolved by one dual-tree traversal.

The result is always exact, but the cost depends on the data. Clustered data prunes well and exact
duplicates are almost free. Distance bounds are ineffective on uniformly distributed high-dimensional
vectors, where the cost approaches an all-pairs comparison of cells. Disk usage stays linear even then,
since a tree is not replicated for each of its pairs.
"""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stallwatch.llm.components import find_connected_components
from stallwatch.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTraversal,
    build_cover_tree,
    rescale_vectors,
)
from stallwatch.operators.blocks import map_block_pairs, serialize_rows
from stallwatch.operators.joins import broadcast_if_small, salted_join
from stallwatch.operators.matrices import (
    from_matrix,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from stallwatch.sources.scratch import materialize, scratch_scope

MAX_PIVOTS = 32
SIDES = ("left", "right")
# A point is a distinct vector, keyed by its smallest id plus its hash, since one id may have several vectors.
POINT_KEY = ["vec_id", "version"]
TREE_SCHEMA = (
    "block string, rows binary, points array<struct<vec_id: long, version: long>>"
)


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, cell_size: int = 8_192
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `component_id`, `kept`) for every (`vec_id`, `embedding`) row.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`. `n_links`
    counts the other rows linked directly. `component_id` is the smallest id in the connected component, and
    that vector is marked `kept`. A task holds two cells of at most `cell_size` distinct vectors.

    A vector that is null, empty, zero or contains a null or non-finite element has no links. Vectors of
    different dimensions are never linked. A row with a null id has no links, a null component, and is kept.
    Rows with the same id count as separate vectors and share a component.
    """
    if not -1 < min_cosine <= 1 or cell_size < 1:
        raise ValueError(
            "min_cosine must be above -1 and at most 1, and cell_size positive"
        )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    with_unsigned_zeros = transform(vector, lambda x: x + lit(0).cast("float"))
    cleaned = when(is_valid & isnotnull("vec_id"), with_unsigned_zeros)
    rows = vectors.select(col("vec_id").cast("long"), cleaned.alias("vector"))
    with scratch_scope(vectors.sparkSession) as keep:
        rows, trees, pairs = _build_forest(
            rows, math.sqrt(2 - 2 * min_cosine), cell_size
        )
        fully_linked = pairs.filter("whole")
        matches = materialize(
            _traverse_tree_pairs(trees, pairs.filter("NOT whole"), min_cosine).union(
                _expand_fully_linked_pairs(trees, fully_linked)
            )
        )

        link_counts = matches.groupBy(col("vec_id").alias("root"), "version").agg(
            (F.sum("linked") - 1).alias("n_links")
        )
        rows = materialize(salted_join(rows, link_counts, ["root", "version"], "left"))
        edges = matches.select("vec_id", "root").union(rows.select("vec_id", "root"))
        edges = (
            edges.union(fully_linked.select("left.root", "right.root"))
            .toDF("a", "b")
            .filter("a <> b")
        )
        grouped = rows.join(
            find_connected_components(edges).toDF("vec_id", "component_id"),
            "vec_id",
            "left",
        )
        component = coalesce("component_id", "vec_id")
        columns = component.alias("component_id"), component.eqNullSafe(
            col("vec_id")
        ).alias("kept")
        return keep(
            grouped.select(
                "vec_id", coalesce("n_links", lit(0)).alias("n_links"), *columns
            )
        )


def _build_forest(
    rows: DataFrame, reach: float, cell_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize each row's point key (`root`, `version`), each cell's serialized tree, and the cell pairs.

    See `_partition_into_cells` for the format of the pairs.
    """
    with scratch_scope(rows.sparkSession) as keep:
        row_to_point, points = _deduplicate_points(rows)
        assigned_points, pairs = _partition_into_cells(points, reach, cell_size)
        cells = assigned_points.repartition(
            max(1, math.ceil(2 * points.count() / cell_size)), "cell"
        ).groupBy("cell")
        return (
            keep(row_to_point),
            keep(cells.applyInArrow(_build_packed_tree, TREE_SCHEMA)),
            keep(pairs),
        )


def _deduplicate_points(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's point key (`root`, `version`), and the distinct points with their row count as `weight`."""
    with scratch_scope(rows.sparkSession) as keep:
        rows = materialize(rows)
        points = (
            rows.dropna()
            .groupBy("vector")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("weight"))
        )
        points = keep(points)
        duplicates = broadcast_if_small(
            points.filter("weight > 1").select("vector", col("vec_id").alias("root"))
        )
        root = when(isnotnull("vector"), coalesce("root", "vec_id")).alias("root")
        return (
            keep(
                salted_join(rows, duplicates, ["vector"], "left").select(
                    "vec_id", root, _vector_hash()
                )
            ),
            points,
        )


def _vector_hash() -> Column:
    return xxhash64("vector").alias("version")


def _partition_into_cells(
    points: DataFrame, reach: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized `points` with their leaf `cell`, and the candidate cell pairs (`left`, `right`).

    Pairs flagged `whole` are fully linked and can be at any level; all others are pairs of leaf cells. A
    cell's id is its path in the hierarchy. Top-level cells cover the whole sphere and have a null `centre`.
    Each level materializes only the points' cell assignments, not their vectors.
    """
    points = points.select("vec_id", _vector_hash(), "weight", "vector")
    assignments = materialize(
        points.select(*POINT_KEY, "weight", size("vector").cast("string").alias("cell"))
    )
    vectors = points.drop("weight")
    cell_stats = (
        count("*").alias("count"),
        F.sum("weight").alias("weight"),
        F.min("vec_id").alias("root"),
    )
    root_bounds = lit(None).cast("array<double>").alias("centre"), lit(2.0).alias(
        "radius"
    )
    cells = materialize(assignments.groupBy("cell").agg(*cell_stats, *root_bounds))
    pairs = cells.select(
        _cell_summary_struct().alias("left"),
        _cell_summary_struct().alias("right"),
        lit(False).alias("whole"),
    )
    while not (
        oversized := cells.filter(col("count") > cell_size).select("cell", "count")
    ).isEmpty():
        with_counts = materialize(salted_join(assignments, oversized, ["cell"], "left"))
        reassigned = materialize(
            _assign_to_nearest_pivots(
                with_counts.filter("count IS NOT NULL"), vectors, cell_size
            )
        )
        assignments = (
            with_counts.filter("count IS NULL")
            .select(assignments.columns)
            .union(reassigned.select(assignments.columns))
        )
        child_bounds = F.max("centre").alias("centre"), F.max("distance").alias(
            "radius"
        )
        unchanged = cells.filter(col("count") <= cell_size).withColumn(
            "parent", col("cell")
        )
        cells = materialize(
            reassigned.groupBy("parent", "cell")
            .agg(*cell_stats, *child_bounds)
            .unionByName(unchanged)
        )
        pairs = materialize(
            pairs.filter("whole").union(
                _find_candidate_child_pairs(pairs.filter("NOT whole"), cells, reach)
            )
        )
    return vectors.join(broadcast_if_small(assignments), POINT_KEY), pairs


def _cell_summary_struct() -> Column:
    return struct("cell", "weight", "root")


def _assign_to_nearest_pivots(
    assignments: DataFrame, points: DataFrame, cell_size: int
) -> DataFrame:
    """Reassign the points of oversized cells to child cells. A pivot's own row holds the child's `centre`.

    Each cell is processed in shards of about `cell_size` points, with its few pivots replicated to every shard.
    """

    def assign_shard(shard: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("lot")
        dim = len(pivots["pivot"][0])
        vectors = _to_float64_matrix(shard["vector"], dim)
        pivot_vectors = _to_float64_matrix(pivots["pivot"])
        normalized = normalize_rows(rescale_vectors(vectors))
        centres = normalize_rows(rescale_vectors(pivot_vectors))
        cosines = normalized @ centres.T
        bucket_pivots = np.searchsorted(
            pivots["lot"].to_numpy(), shard["lot"].to_numpy()
        )
        # Break ties in favour of the pivot from the point's hash bucket (`lot`), so even parallel vectors are split.
        cosines[np.arange(len(normalized)), bucket_pivots] += 1e-12
        nearest = cosines.argmax(axis=1)
        is_pivot = (vectors == pivot_vectors[nearest]).all(axis=1)
        return pa.table(
            {
                **{name: shard[name] for name in (*POINT_KEY, "weight")},
                "cell": pivots["child"].take(nearest),
                "parent": shard["cell"],
                "distance": np.linalg.norm(normalized - centres[nearest], axis=1),
                "centre": from_matrix(centres).take(pa.array(nearest, mask=~is_pivot)),
            }
        )

    num_shards = ceil(col("count") / cell_size)
    assignments = assignments.withColumn(
        "lot",
        pmod(xxhash64(*POINT_KEY, "cell"), least(2 * num_shards, lit(MAX_PIVOTS))),
    )
    pivot_keys = assignments.groupBy("cell", "count", "lot").agg(
        F.min(struct("version", "vec_id")).alias("first")
    )
    pivots = points.join(
        broadcast_if_small(pivot_keys.select("cell", "count", "lot", "first.*")),
        POINT_KEY,
    ).select(
        col("cell").alias("parent"),
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        col("lot").alias("lot"),
        concat_ws(".", "cell", "lot").alias("child"),
        col("vector").alias("pivot"),
    )
    sharded = points.join(broadcast_if_small(assignments), POINT_KEY).withColumn(
        "shard", pmod("version", num_shards)
    )
    schema = "vec_id long, version long, weight long, cell string, parent string, distance double, centre array<double>"
    cogrouped = sharded.groupBy("cell", "shard").cogroup(
        materialize(pivots).groupBy("parent", "shard")
    )
    return cogrouped.applyInArrow(assign_shard, schema)


def _find_candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, reach: float
) -> DataFrame:
    children = cells.select("parent", _cell_summary_struct(), "centre", "radius")
    child_pairs = pairs.select(
        col("left.cell").alias("left_parent"), col("right.cell").alias("right_parent")
    )
    for side in SIDES:
        columns = f"{side}_parent", side, f"{side}_centre", f"{side}_radius"
        child_pairs = child_pairs.join(children.toDF(*columns), f"{side}_parent")
    unique_pairs = child_pairs.filter(
        (col("left_parent") != col("right_parent"))
        | (col("left.cell") <= col("right.cell"))
    )
    distance = _euclidean_distance(col("left_centre"), col("right_centre"))
    radii = col("left_radius") + col("right_radius")
    candidates = unique_pairs.withColumn("apart", coalesce(distance, lit(0.0))).filter(
        col("apart") - radii <= reach + DISTANCE_TOLERANCE
    )
    return candidates.select(
        "left",
        "right",
        (col("apart") + radii < reach - DISTANCE_TOLERANCE).alias("whole"),
    )


def _euclidean_distance(a: Column, b: Column) -> Column:
    return sqrt(
        aggregate(
            zip_with(a, b, lambda x, y: (x - y) * (x - y)),
            lit(0.0),
            lambda acc, x: acc + x,
        )
    )


def _build_packed_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([(name, "ascending") for name in POINT_KEY])
    for name, values in zip(
        ("level", "parent"), build_cover_tree(_to_float64_matrix(cell["vector"]))
    ):
        cell = cell.append_column(name, pa.array(values))
    points = to_list_array(
        cell.select(POINT_KEY).to_struct_array().combine_chunks(), np.array([len(cell)])
    )
    return pa.table(
        {"block": cell["cell"][:1], "rows": serialize_rows(cell), "points": points}
    )


def _traverse_tree_pairs(
    trees: DataFrame, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the total neighbour weight (`linked`) and component `root` of each linked point, per cell pair."""

    def traverse_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        cells = [left] if left["cell"][0] == right["cell"][0] else [left, right]
        cover_trees = [_load_cover_tree(cell) for cell in cells]
        traversal = DualTraversal(cover_trees[0], cover_trees[-1], min_cosine)
        neighbour_weights = np.concatenate(traversal.found[: len(cells)])
        points = pa.concat_tables(cells).select(POINT_KEY).filter(neighbour_weights > 0)
        roots = traversal.roots[
            np.searchsorted(traversal.nodes, points["vec_id"].to_numpy())
        ]
        return points.append_column(
            "linked", pa.array(neighbour_weights[neighbour_weights > 0])
        ).append_column("root", pa.array(roots))

    cell_id_pairs = pairs.select("left.cell", "right.cell").toDF("left", "right")
    return map_block_pairs(
        trees,
        cell_id_pairs,
        traverse_pair,
        "vec_id long, version long, linked long, root long",
    )


def _expand_fully_linked_pairs(trees: DataFrame, fully_linked: DataFrame) -> DataFrame:
    """Return rows like `_traverse_tree_pairs` for points whose cell or any ancestor is in a fully linked pair."""
    directed_pairs = array(
        *(
            struct(col(a).alias("own"), col(b).alias("other"))
            for a, b in permutations(SIDES)
        )
    )
    pairs_by_cell = fully_linked.select(inline(array_distinct(directed_pairs))).groupBy(
        col("own.cell").alias("above"), "own.root"
    )
    depths = sequence(lit(1), size(split("cell", r"\.")))
    path = transform(
        depths,
        lambda depth: call_function("substring_index", col("cell"), lit("."), depth),
    )
    cells = trees.select(col("block").alias("cell"), "points")
    ancestors = cells.select("cell", explode(path).alias("above"))
    inherited_links = ancestors.join(
        pairs_by_cell.agg(F.sum("other.weight").alias("linked")), "above"
    )
    return cells.join(inherited_links, "cell").select(
        inline("points"), "linked", "root"
    )


def _load_cover_tree(cell: pa.Table) -> CoverTree:
    ids, weights, levels, parents = (
        cell[name].to_numpy() for name in ("vec_id", "weight", "level", "parent")
    )
    return CoverTree(ids, _to_float64_matrix(cell["vector"]), weights, levels, parents)


def _to_float64_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix for computation. Single-precision input stays float32 in storage."""
    return to_matrix(vectors, dim).astype(np.float64, copy=False)
