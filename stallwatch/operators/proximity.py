"""Exact geospatial radius search that avoids an all-pairs join in dense areas.

Space is divided into a grid of cubes, and each site probes the cubes within its radius. In a sparse
cube, the probe is joined to every member. A dense cube is tested by its bounding box instead: it is pruned
if outside the radius, and counted in aggregate if fully inside. If only a few probes remain unresolved,
they are joined to every member. Otherwise the cube is split into octants, which are probed in turn.

As a result, one side of every probe-to-member join is small within each cube.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from stallwatch.functions.geo import arc_length, chord_length, to_millimetres
from stallwatch.operators.joins import SaltedRows
from stallwatch.sources.scratch import materialize

AXES = ("x", "y", "z")
SITES_PER_CUBE = 128

# Distances are compared in whole millimetres. Cubes much smaller than that are not split further.
MIN_CUBE_SIDE_METRES = 1e-5

# A probe is `counted` once the weight of its cube, or of an enclosing cube, has been added to its site.
PROBE_COLUMNS = ("site", *AXES, "counted", "cube")


def cube_key(cube_size: float, position: Sequence[Column] = ()) -> Column:
    """Return the grid key of the cube containing `position`, which defaults to the row's x, y and z."""
    position = position or [col(axis) for axis in AXES]
    return struct(
        *(floor(coord / cube_size).alias(axis) for axis, coord in zip(AXES, position))
    )


def sites_within(
    sites: DataFrame,
    radius_metres: float,
    nearest: bool = False,
    crowd: int = SITES_PER_CUBE,
) -> DataFrame:
    """Find each site's neighbours within the radius, itself included, as (`site`, `other`, `weight`, `metres`).

    `sites` is a materialized DataFrame of (`site`, `weight`, `x`, `y`, `z`) with distinct positions. A site's
    rows sum to the exact weight within its radius. One row may aggregate more than `crowd` sites that are
    all within `radius_metres` of the site and of each other; `other` is then their lowest site id. With
    `nearest`, each site's nearest neighbour (to the millimetre, ties broken by lowest id) is also
    guaranteed a row, with weight 0 if it was already counted.
    """
    chord_radius = chord_length(radius_metres)
    cube_size = 2 * chord_radius * (1 + 1e-9)
    probes = _initial_probes(sites, chord_radius, cube_size)
    members = sites.select(struct("site", *AXES).alias("other"), "weight")
    results = []
    while True:
        members = members.withColumn("cube", cube_key(cube_size, _position("other")))
        dense_cubes = materialize(_summarize_dense_cubes(members, cube_size, crowd))
        salted_probes = SaltedRows(probes, ["cube"])
        if dense_cubes.isEmpty():
            results.append(
                _pairs_within_radius(salted_probes.join(members), chord_radius)
            )
            return reduce(DataFrame.unionByName, results)

        salted_members = SaltedRows(members, ["cube"])
        classified = materialize(
            _classify_probes(salted_probes.join(dense_cubes), chord_radius, nearest)
        )
        unresolved = (
            classified.filter("is_open")
            .withColumn("counted", col("whole"))
            .select(*PROBE_COLUMNS, "eighths")
        )
        cubes_to_split = materialize(
            unresolved.groupBy("cube")
            .count()
            .filter(col("count") > crowd)
            .select("cube")
        )
        salted_unresolved = SaltedRows(unresolved, ["cube"])
        results += [
            _pairs_within_radius(
                salted_probes.join(
                    salted_members.join(dense_cubes.select("cube"), "anti")
                ),
                chord_radius,
            ),
            _pairs_within_radius(
                classified.filter("whole AND NOT (counted AND is_open)"), chord_radius
            ),
            _pairs_within_radius(
                salted_members.join(salted_unresolved.join(cubes_to_split, "anti")),
                chord_radius,
            ),
        ]
        probes = (
            salted_unresolved.join(cubes_to_split, "semi")
            .withColumn("cube", explode("eighths"))
            .select(*PROBE_COLUMNS)
        )
        members = materialize(salted_members.join(cubes_to_split, "semi").drop("cube"))
        cube_size /= 2


def _initial_probes(
    sites: DataFrame, chord_radius: float, cube_size: float
) -> DataFrame:
    """Pair each site with the cubes its radius may overlap, at most eight per site."""
    corners = (
        [col(axis) + sign * chord_radius for axis, sign in zip(AXES, signs)]
        for signs in product((-1, 1), repeat=3)
    )
    candidate_cubes = array_distinct(
        array(*(cube_key(cube_size, corner) for corner in corners))
    )
    return sites.select(
        "site",
        *AXES,
        lit(False).alias("counted"),
        explode(candidate_cubes).alias("cube"),
    )


def _summarize_dense_cubes(
    members: DataFrame, cube_size: float, crowd: int
) -> DataFrame:
    """Return cubes of more than `crowd` members, with their bounding box, lowest-id member and non-empty octants."""
    position = dict(zip(AXES, _position("other")))
    cubes = members.groupBy("cube").agg(
        count("*").alias("members"),
        F.sum("weight").alias("weight"),
        struct(*(F.min(coord).alias(axis) for axis, coord in position.items())).alias(
            "low"
        ),
        struct(*(F.max(coord).alias(axis) for axis, coord in position.items())).alias(
            "high"
        ),
        F.min("other").alias("other"),
        collect_set(cube_key(cube_size / 2, _position("other"))).alias("eighths"),
    )
    return cubes.filter(
        (col("members") > crowd) & lit(cube_size > MIN_CUBE_SIDE_METRES)
    )


def _classify_probes(
    probed_cubes: DataFrame, chord_radius: float, nearest: bool
) -> DataFrame:
    """Keep probes in range of their dense cube, and flag it as fully covered (`whole`) and/or unresolved (`is_open`).

    A cube is unresolved until it is counted and, with `nearest`, while it may still contain the nearest neighbour.
    """
    low, high = _offsets("low"), _offsets("high")
    min_distance = _euclidean_norm(
        [greatest(start, -end, lit(0.0)) for start, end in zip(low, high)]
    )
    max_distance = _euclidean_norm(
        [greatest(-start, end) for start, end in zip(low, high)]
    )
    diagonal = _euclidean_norm([end - start for start, end in zip(low, high)])
    in_range = probed_cubes.withColumns(
        {"near": min_distance, "far": max_distance}
    ).filter(col("near") <= chord_radius)

    is_covered = col("counted") | (greatest("far", diagonal) <= chord_radius)
    is_unresolved = ~is_covered
    if nearest:
        min_mm, max_mm = (
            to_millimetres(arc_length(col(bound))) for bound in ("near", "far")
        )
        # If all members of a cube are equidistant, the lowest site id breaks the tie.
        is_tie_resolved = (min_mm == max_mm) & (col("other.site") != col("site"))
        is_unresolved |= (
            min_mm <= F.min(max_mm).over(Window.partitionBy("site"))
        ) & ~is_tie_resolved
    return in_range.select(
        *PROBE_COLUMNS,
        "other",
        "weight",
        "eighths",
        is_covered.alias("whole"),
        is_unresolved.alias("is_open"),
    )


def _pairs_within_radius(pairs: DataFrame, chord_radius: float) -> DataFrame:
    """Filter (probe, `other`) pairs to those within the radius and select the output columns."""
    chord = _euclidean_norm(_offsets("other"))
    return pairs.filter(chord <= chord_radius).select(
        "site",
        col("other.site").alias("other"),
        when(col("counted"), 0).otherwise(col("weight")).alias("weight"),
        arc_length(chord).alias("metres"),
    )


def _position(point_col: str) -> list[Column]:
    return [col(f"{point_col}.{axis}") for axis in AXES]


def _offsets(point_col: str) -> list[Column]:
    """Return the per-axis offsets from the probing site to a point."""
    return [coord - col(axis) for axis, coord in zip(AXES, _position(point_col))]


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))
