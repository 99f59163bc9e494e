"""Nearest-neighbour search and spatial clustering of matched places.

Places with identical coordinates, such as the stalls of a food hall, are grouped into one site and
searched once. A site's id is its smallest place id, and its `weight` is its place count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from stallwatch.functions.geo import (
    chord_length,
    earth_position,
    is_usable_location,
    to_millimetres,
)
from stallwatch.operators.components import connected_components
from stallwatch.operators.joins import salted_join
from stallwatch.operators.proximity import SITES_PER_CUBE, cube_key, sites_within
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

# Slightly above sqrt(3), so opposite corners of a grid cell stay within the radius despite rounding.
CUBE_DIAGONAL = 1.75


def competitors(
    places: DataFrame, radius_metres: float = 300, crowd: int = SITES_PER_CUBE
) -> DataFrame:
    """For each matched place with valid coordinates, count the others within `radius_metres` and find the nearest.

    Distances are compared in whole millimetres, with ties broken by the smallest id.
    """
    located_places = _filter_located_places(places)
    sites = _group_by_coordinates(located_places)
    other_site_competitor = when(
        col("other") != col("site"), _competitor_struct(col("other"), col("metres"))
    )
    neighbour_stats = (
        sites_within(sites, radius_metres, nearest=True, crowd=crowd)
        .groupBy("site")
        .agg(
            (F.sum("weight") - 1).alias("competitors"),
            F.min(other_site_competitor).alias("at_other_site"),
        )
    )
    # Within a site, the nearest neighbour is the place with the smallest id. That place uses the second smallest.
    top_two_per_site = top_n_per_key(
        located_places, COORDINATE_COLUMNS, ["place_id"], 2
    )
    second_place_ids = top_two_per_site.filter("rank = 2").select(
        *COORDINATE_COLUMNS, col("place_id").alias("second")
    )
    colocated_id = when(col("place_id") == col("site"), col("second")).otherwise(
        col("site")
    )
    nearest = least(
        when(colocated_id.isNotNull(), _competitor_struct(colocated_id, lit(0.0))),
        "at_other_site",
    )
    site_stats = sites.join(neighbour_stats, "site").join(
        second_place_ids, COORDINATE_COLUMNS, "left"
    )
    return salted_join(located_places, site_stats, COORDINATE_COLUMNS).select(
        "place_id",
        "competitors",
        nearest["place_id"].alias("nearest_place_id"),
        nearest["metres"].alias("nearest_metres"),
    )


def find_hotspots(
    places: DataFrame,
    radius_metres: float = 150,
    min_places: int = 3,
    crowd: int = SITES_PER_CUBE,
) -> DataFrame:
    """Cluster the matched places that have valid coordinates using DBSCAN (Ester et al., KDD 1996).

    A core point has at least `min_places` places within `radius_metres`, including itself. Connected core
    points form a hotspot, identified by its smallest core id. A border point is assigned to the
    neighbouring hotspot with the smallest id.
    """
    located_places = _filter_located_places(places)
    sites = materialize(
        _with_micro_clusters(
            _group_by_coordinates(located_places), radius_metres, min_places
        )
    )
    edges = materialize(
        _build_micro_cluster_edges(sites, radius_metres, max(crowd, min_places))
    )
    assignments = _assign_hotspot_ids(edges, min_places)
    members = materialize(
        salted_join(
            sites.select(*COORDINATE_COLUMNS, "clump", "weight"), assignments, ["clump"]
        )
    )
    hotspot_sizes = members.groupBy("hotspot_id").agg(
        F.sum("weight").alias("hotspot_size")
    )
    labelled = salted_join(
        located_places,
        salted_join(members, hotspot_sizes, ["hotspot_id"]),
        COORDINATE_COLUMNS,
        "left",
    )
    return labelled.fillna({"is_core": False}).select(
        "place_id", "is_core", "hotspot_id", "hotspot_size"
    )


def _filter_located_places(places: DataFrame) -> DataFrame:
    has_valid_location = is_usable_location(col("latitude"), col("longitude"))
    return materialize(
        places.filter(col("matched") & has_valid_location).select(
            "place_id", *COORDINATE_COLUMNS
        )
    )


def _group_by_coordinates(located_places: DataFrame) -> DataFrame:
    sites = located_places.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("place_id").alias("site"), count("*").alias("weight")
    )
    return materialize(
        sites.withColumns(earth_position(col("latitude"), col("longitude")))
    )


def _competitor_struct(place_id: Column, metres: Column) -> Column:
    """Build a struct that sorts by distance, then place id, so the minimum is the nearest competitor."""
    return struct(
        to_millimetres(metres).alias("millimetres"),
        place_id.alias("place_id"),
        metres.alias("metres"),
    )


def _with_micro_clusters(
    sites: DataFrame, radius_metres: float, min_places: int
) -> DataFrame:
    """Add the micro-cluster id `clump`, shared by all sites in a grid cell with at least `min_places` places.

    Cells are small enough that these sites are all neighbouring core points. Any other site is its own
    micro-cluster. The id is the smallest site id. The number of micro-clusters within `radius_metres`
    of each other is bounded regardless of place density.
    """
    with_cell = sites.withColumn(
        "cube", cube_key(chord_length(radius_metres) / CUBE_DIAGONAL)
    )
    cell_clusters = with_cell.groupBy("cube").agg(
        when(F.sum("weight") >= min_places, F.min("site")).alias("clump")
    )
    return (
        salted_join(with_cell, cell_clusters, ["cube"])
        .withColumn("clump", coalesce("clump", "site"))
        .drop("cube")
    )


def _build_micro_cluster_edges(
    sites: DataFrame, radius_metres: float, crowd: int
) -> DataFrame:
    """Build edges between neighbouring micro-clusters, with the place count as `weight`.

    A dense grid cell is reduced to a single representative.
    """
    neighbours = sites_within(
        sites.withColumn("site", col("clump")), radius_metres, crowd=crowd
    )
    return neighbours.groupBy(col("site").alias("clump"), "other").agg(
        F.sum("weight").alias("weight")
    )


def _assign_hotspot_ids(edges: DataFrame, min_places: int) -> DataFrame:
    """Return `hotspot_id` and `is_core` (true or null) for each micro-cluster in a hotspot.

    Each micro-cluster has few edges, so the edge joins need no salting.
    """
    neighbour_counts = edges.groupBy("clump").agg(F.sum("weight").alias("places"))
    cores = materialize(
        neighbour_counts.filter(col("places") >= min_places).select("clump")
    )
    core_edges = edges.join(cores, "clump").join(cores.toDF("other"), "other")
    components = connected_components(
        core_edges.selectExpr("clump AS a", "other AS b")
    ).toDF("clump", "component")
    core_components = materialize(
        cores.join(components, "clump", "left").selectExpr(
            "clump AS other", "coalesce(component, clump) AS component"
        )
    )
    hotspot_ids = core_components.groupBy("component").agg(
        F.min("other").alias("hotspot_id")
    )
    hotspot_edges = edges.join(
        salted_join(core_components, hotspot_ids, ["component"]), "other"
    )
    members = hotspot_edges.groupBy("clump").agg(
        F.min("hotspot_id").alias("hotspot_id")
    )
    return members.join(cores.withColumn("is_core", lit(True)), "clump", "left")
