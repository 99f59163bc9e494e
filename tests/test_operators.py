"""Compare the generic operators with brute-force Python results, using synthetic data with one hot key."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from stallwatch.operators import joins
from stallwatch.operators.apply import apply_text_function
from stallwatch.operators.components import connected_components
from stallwatch.operators.joins import broadcast_if_small, grid_join, salted_join
from stallwatch.operators.lookups import (
    replace_rows_by_key,
    semi_join_keys,
    anti_join_keys,
)
from stallwatch.operators.neighbours import nearest_neighbours
from stallwatch.operators.ordering import collapse_runs, add_row_numbers
from stallwatch.operators.ranking import MAP_SIDE_LIMIT_SETTING, top_n_per_key
from stallwatch.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.comparing import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    traffic,
)

# Simulate large inputs on a cluster by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, of which a third have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(300_000).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = make_dataframe(
        spark,
        "key bigint, name string",
        [(0, "hot"), (0, "again"), (7, "cold"), (None, "no key")],
    )

    def compute_checksums(joined_df):
        return joined_df.groupBy("key").agg(
            F.count("*"), bit_xor(xxhash64(*joined_df.columns))
        )

    assert_results_equal(
        compute_checksums(salted_join(skewed, right_df, ["key"], how)),
        compute_checksums(skewed.join(right_df, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    with session_settings(spark, LARGE_INPUT_CONF):
        joined_df = salted_join(skewed, spark.range(1000).toDF("key"), ["key"], "left")
        partition_sizes = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_numpy()
        )
    assert partition_sizes.sum() == 300_000 and partition_sizes.max() < 60_000


def test_materialized_dataframe_is_salted_only_above_size_threshold(
    skewed, monkeypatch
):
    materialized_df = materialize(skewed)
    assert "_shard" not in get_physical_plan(
        salted_join(materialized_df, materialized_df, ["key"], "semi")
    )
    monkeypatch.setattr(joins, "BYTES_PER_SHARD_ROW", 1)
    assert "_shard" in get_physical_plan(
        salted_join(materialized_df, materialized_df, ["key"], "semi")
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="would repeat"):
        salted_join(skewed, skewed, ["key"], "full")


def test_lookup_table_is_broadcast_only_within_byte_limit(spark, monkeypatch):
    terms_df = make_dataframe(spark, "term string", [("x" * 1000,), ("y",)])
    with session_settings(spark, LARGE_INPUT_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(
            terms_df.join(broadcast_if_small(terms_df), "term")
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
        assert "Broadcast" not in get_physical_plan(
            terms_df.join(broadcast_if_small(terms_df), "term")
        )


def test_grid_join_emits_each_pair_once_and_handles_skew_on_both_sides(spark):
    left_df = spark.range(3100).select(
        greatest(col("id") - 2999, lit(0)).alias("key"), col("id").alias("a")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs_df = grid_join(left_df, left_df.toDF("key", "b"), ["key"])
        partition_stats = collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).agg(
                F.count("*"), F.sum(col("a") * col("b"))
            )
        )
    _, partition_sizes, product_sums = zip(*partition_stats)
    assert (
        sum(partition_sizes) == 3000**2 + 100 and max(partition_sizes) < 0.2 * 3000**2
    )
    assert sum(product_sums) == sum(range(3000)) ** 2 + sum(
        i**2 for i in range(3000, 3100)
    )


def test_key_lookups_are_null_safe(spark):
    rows = list(enumerate([None, "", *(f"R{i % 900}" for i in range(1000))]))
    lookup_keys = {None, *(f"R{i}" for i in range(0, 2000, 7))}
    df = make_dataframe(spark, "value int, key string", rows)
    keys_df = make_dataframe(spark, "key string", [(key,) for key in lookup_keys])
    assert collect_sorted_rows(semi_join_keys(df, keys_df)) == [
        row for row in rows if row[1] in lookup_keys
    ]
    assert collect_sorted_rows(anti_join_keys(df, keys_df)) == [
        row for row in rows if row[1] not in lookup_keys
    ]


def test_replace_rows_by_key_deletes_keys_without_replacements(spark):
    existing_df = make_dataframe(
        spark, "value int, key string", [(1, "a"), (2, "a"), (3, "b"), (4, "c")]
    )
    keys_df = make_dataframe(spark, "key string", [("a",), ("b",)])
    updates_df = make_dataframe(spark, "key string, value int", [("a", 9)])
    assert collect_sorted_rows(
        replace_rows_by_key(existing_df, keys_df, updates_df)
    ) == [(4, "c"), (9, "a")]


@pytest.mark.parametrize("map_side_limit", ["1000", "1"])
def test_top_rows_are_the_same_with_and_without_salting(spark, skewed, map_side_limit):
    with session_settings(spark, {MAP_SIDE_LIMIT_SETTING: map_side_limit}):
        top_rows = collect_sorted_rows(top_n_per_key(skewed, ["key"], [desc("id")], 2))
    assert top_rows[:4] == [
        (None, 299_996, 2),
        (None, 299_999, 1),
        (0, 299_994, 2),
        (0, 299_997, 1),
    ]
    assert len(top_rows) == 2 * 1001


@pytest.mark.parametrize("count", [0, 3, 500])
def test_rows_are_numbered_across_partitions(spark, count):
    numbers = random.Random(0).sample(range(10_000), count)
    with session_settings(spark, LARGE_INPUT_CONF):
        numbered_df = add_row_numbers(
            make_dataframe(spark, "value int", [(value,) for value in numbers]),
            [desc("value")],
            "row",
        )
        assert [tuple(row) for row in numbered_df.collect()] == list(
            enumerate(sorted(numbers, reverse=True), 1)
        )


def test_runs_are_merged_across_partitions(spark):
    rng = random.Random(0)
    rows = [("busy", time, rng.choice([None, "a", "a", "a"])) for time in range(300)]
    rows += [("steady", time, "a") for time in range(200)] + [("single", 5, None)]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), 1):
            expected.append(
                (key, run_number, run[0][2], run[0][1], next_start, len(run))
            )

    with session_settings(spark, LARGE_INPUT_CONF):
        runs = collapse_runs(
            make_dataframe(spark, "key string, time int, state string", rows),
            ["key"],
            ["time"],
            ["state"],
        )
        assert collect_sorted_rows(runs) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (7000, 7001),
        (7001, 7000),
    ]
    labels = collect_sorted_rows(
        connected_components(
            make_dataframe(spark, "a int, b int", [*edges, (9000, 9000), (9001, None)])
        )
    )
    components = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert components == {
        frozenset(chain),
        frozenset(range(1000, 1200)),
        frozenset([7000, 7001]),
    }
    assert len(labels) == 502


def test_nearest_neighbours_handles_split_cells_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 6))
    vectors[400:] = vectors[400]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_dataframe(
        spark,
        "id string, vector array<double>",
        [(f"{n:03}", list(row)) for n, row in enumerate(vectors)],
    )
    neighbours = collect_sorted_rows(nearest_neighbours(vectors_df, 3, block_rows=16))

    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -2)
    query_indices, neighbour_indices = (
        [int(row[column]) for row in neighbours] for column in (0, 2)
    )
    assert Counter(query_indices) == dict.fromkeys(range(600), 3)
    assert [row[3] for row in neighbours] == pytest.approx(
        similarities[query_indices, neighbour_indices]
    )
    assert (
        similarities[query_indices, neighbour_indices]
        >= np.sort(similarities)[query_indices, -3] - 1e-9
    ).mean() >= 0.9
    assert neighbour_indices[-3:] == [400, 401, 402]


def test_probing_all_cells_is_exact_without_replicating_vectors_per_probe(spark):
    vectors = np.random.default_rng(0).normal(size=(2500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_dataframe(
        spark,
        "id string, vector array<double>",
        [(f"{n:04}", list(row)) for n, row in enumerate(vectors)],
    )
    with traffic(spark) as io_metrics:
        neighbours = collect_sorted_rows(
            nearest_neighbours(vectors_df, 3, probes=50, block_rows=400)
        )

    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -2)
    assert [int(row[2]) for row in neighbours] == list(
        np.argsort(-similarities)[:, :3].ravel()
    )
    assert 0 < io_metrics["shuffled"] < 12 * vectors.nbytes


def test_apply_text_function_suppresses_only_tolerated_exceptions(spark):
    texts_df = make_dataframe(
        spark, "id int, text string", [(1, "12"), (2, "twelve"), (3, None), (4, "None")]
    )
    result_df = apply_text_function(
        texts_df, "text", int, "bigint", tolerated=(ValueError,)
    ).drop("text")
    assert collect_sorted_rows(result_df) == [
        (1, 12, "ok"),
        (2, None, "tolerated"),
        (3, None, "missing"),
        (4, None, "missing"),
    ]
    with pytest.raises(PythonException, match="twelve"):
        apply_text_function(
            texts_df, "text", int, "bigint", tolerated=(KeyError,)
        ).collect()
