"""Connected components of a graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stallwatch.operators.joins import SaltedRows
from stallwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node in the undirected edges (`a`, `b`), ignoring self-loops.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, ICDE 2020): each iteration rehashes the nodes and merges each into the minimum-hash node among
    itself and its neighbours. The graph shrinks by a constant factor each time, so even a long chain takes a
    logarithmic number of iterations. Every iteration is materialized to truncate the lineage.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(materialize(_find_merge_targets(edges, iteration)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    # Later iterations have fewer nodes, so composing the mappings in reverse keeps the joins small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(SaltedRows(mapping, ["target"]), labels).select(
            "node", "target"
        )
    return labels.withColumnRenamed("target", "component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return (`node`, `target`), mapping each node to the minimum-hash node among itself and its neighbours."""
    min_node = least(
        *(
            struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("node"))
            for col in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    a_relabelled = _relabel_nodes(SaltedRows(edges, ["a"]), mapping)
    return _normalize_edges(
        _relabel_nodes(SaltedRows(a_relabelled, ["b"], same_keys=edges), mapping)
    )


def _relabel_nodes(salted: SaltedRows, mapping: DataFrame) -> DataFrame:
    """Replace each node in the join key column with its merge target, leaving unmapped nodes unchanged."""
    [column] = salted.keys
    joined = salted.join(mapping.toDF(column, "_target"), "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
