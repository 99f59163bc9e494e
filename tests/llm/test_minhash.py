"""Test MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from stallwatch.llm import components, minhash
from stallwatch.llm.minhash import Banding, drop_near_duplicates, group_near_duplicates
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    generate_prose,
    smallest_reachable,
    add_conflicting_columns,
    split_words,
)

SHINGLE_SETS_SCHEMA = "doc_id bigint, shingles array<bigint>, group bigint"


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def links(shingle_sets: list[set]) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate edited copies above and below the threshold, a near-duplicate chain, boilerplate and about one-third exact duplicates."""
    rng = random.Random(0)
    original, word_stream, boilerplate = (
        generate_words(rng, count) for count in (120, 600, 80)
    )
    edited = [
        [word if rng.random() > 0.02 else "edit" for word in original]
        for _ in range(80)
    ]
    sliding_windows = [word_stream[start : start + 100] for start in range(0, 500, 9)]
    boilerplate_docs = [
        boilerplate + generate_words(rng, rng.randrange(6, 40)) for _ in range(60)
    ]
    texts = [
        *map(" ".join, edited + sliding_windows + boilerplate_docs),
        *[generate_prose(rng)] * 100,
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark, salted, texts):
    shingle_sets = list(map(shingles, texts))
    group_ids = smallest_reachable(range(len(shingle_sets)), links(shingle_sets))
    expected = [
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_rows(
            group_near_duplicates(create_docs_df(spark, enumerate(texts)))
        )
        == expected
    )


def test_prefix_filter_finds_all_cross_group_matches(spark, texts):
    shingle_sets = [
        hashes.view("int64").tolist()
        for hashes in minhash.compute_shingle_sets(
            pa.array(list(dict.fromkeys(texts))), 5
        )
    ]
    candidates_df = minhash._generate_candidate_pairs(
        make_dataframe(
            spark,
            SHINGLE_SETS_SCHEMA,
            [(i, hashes, i // 2) for i, hashes in enumerate(shingle_sets)],
        ),
        80,
    )
    expected_pairs = {
        (a, b) for a, b in links(list(map(set, shingle_sets))) if a // 2 != b // 2
    }
    assert expected_pairs and expected_pairs <= {
        tuple(sorted(pair)) for pair in collect_sorted_rows(candidates_df)
    }


def test_prefix_filter_skips_boilerplate_and_same_group_pairs(spark):
    boilerplate_rows = [
        (doc_id, [*range(84), *range(100 * doc_id, 100 * doc_id + 16)], doc_id)
        for doc_id in range(1, 300)
    ]
    same_group_rows = [
        (doc_id, [*range(-100, 0), 100 * doc_id], 300) for doc_id in range(300, 600)
    ]
    assert (
        collect_sorted_rows(
            minhash._generate_candidate_pairs(
                make_dataframe(
                    spark, SHINGLE_SETS_SCHEMA, boilerplate_rows + same_group_rows
                ),
                80,
            )
        )
        == []
    )


def test_recall_at_threshold_matches_theoretical_recall(spark):
    def make_doc_pair(pair_id: int, num_shared_words: int) -> list[tuple]:
        words = [f"{pair_id}.{i}" for i in range(100)]
        return [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[:num_shared_words])),
        ]

    docs_df = create_docs_df(
        spark,
        (
            doc
            for pair_id in range(1000)
            for doc in make_doc_pair(pair_id, 80 if pair_id < 900 else 79)
        ),
    )
    groups_df = group_near_duplicates(
        docs_df, shingle_words=1, banding=Banding(half_keys=3)
    )
    dropped_ids = [
        doc_id for (doc_id,) in values(groups_df.filter("NOT kept"), "doc_id")
    ]
    assert (
        len(dropped_ids) / 900
        == pytest.approx(Banding(half_keys=3).recall(0.8), abs=0.04)
        and max(dropped_ids) < 1800
    )
    assert Banding().recall(0.8) > 0.9995


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_prose(random.Random(1), 3000)
    short_text = generate_prose(random.Random(2))
    expected_rows = [
        (None, long_text),
        (None, long_text),
        (1, None),
        (2, ""),
        (3, ""),
        (4, min(long_text, short_text)),
    ]
    duplicate_rows = [
        (1, None),
        (4, long_text),
        (4, short_text),
        (5, f"{long_text} more"),
        (6, short_text),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, expected_rows + duplicate_rows), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and values(deduplicated_df, "doc_id", "text") == expected_rows
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert collect_sorted_rows(drop_near_duplicates(create_docs_df(spark, []))) == []


@pytest.mark.parametrize("links_per_block", [40, 10_000])
def test_connected_components_are_independent_of_block_size(spark, links_per_block):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(200)),
    ]
    components_df = components.find_connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges), links_per_block
    )
    assert dict(collect_sorted_rows(components_df)) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
