"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql.functions import col

from stallwatch.llm.line_dedup import dedup_lines, is_within_edit_distance
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    add_conflicting_columns,
    split_words,
)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        previous_costs, costs = costs, [row]
        for column, y in enumerate(b):
            costs.append(
                min(
                    previous_costs[column] + (x != y),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(line), len(line) // 2, rng.randrange(len(line) + 1)]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "🍚"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(0)
    originals = [
        "".join(rng.choices("aab é🍚", k=length))
        for length in (1, 2, 3, 4, 5, 8, 9, 16, 17, 30)
    ]
    return [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(300)
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_near_chars"), [(0, 0), (1, 0), (1, 9), (2, 4)]
)
def test_removes_near_duplicates_of_earlier_lines(
    spark, salted, lines, max_edits, min_near_chars
):
    def is_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_near_chars and abs(len(a) - len(b)) <= max_edits
        )
        return bool(split_words(a) and split_words(b)) and (
            a == b or comparable and edit_distance(a, b) <= max_edits
        )

    keep_mask = [
        not any(is_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    docs, expected = [], []
    for start in range(0, len(lines), 5):
        retained_lines = [
            line
            for line, keep in zip(lines[start : start + 5], keep_mask[start:])
            if keep
        ]
        docs.append((start - 100, "\n".join(lines[start : start + 5])))
        expected.append(
            (start - 100, "\n".join(retained_lines), 5 - len(retained_lines))
        )
    assert (
        collect_sorted_rows(
            dedup_lines(
                create_docs_df(spark, reversed(docs)), max_edits, min_near_chars
            )
        )
        == expected
    )


def test_edit_distance_check_matches_reference(spark, lines):
    pairs_df = make_dataframe(
        spark, "a string, b string", list(zip(sorted(lines), sorted(lines)[1:]))
    )
    for a, b, is_close in collect_sorted_rows(
        pairs_df.withColumn("close", is_within_edit_distance(col("a"), col("b"), 2))
    ):
        assert is_close == (edit_distance(a, b) <= 2)


def test_handles_edge_cases_and_empty_input(spark):
    long_line = "".join(random.Random(0).choices("abcdé ", k=200_000))
    one_edit = long_line[:150_000] + long_line[150_001:]
    two_edits = f"X{long_line[1:-1]}X"
    cases = [
        ((None, "menu\nmenu"), ("menu\nmenu", 0)),
        ((1, None), (None, 0)),
        ((2, ""), ("", 0)),
        ((3, "menu\n\n \nmenu\n\n "), ("menu\n\n \n\n ", 1)),
        ((3, "menu\n\n \nmenu\n\n "), ("menu\n\n \n\n ", 1)),
        ((4, "menu"), ("", 1)),
        ((4, "other\nmenu"), ("other", 1)),
        ((5, long_line), (long_line, 0)),
        ((6, f"{one_edit}\n{two_edits}"), (two_edits, 1)),
    ]
    result_df = dedup_lines(
        add_conflicting_columns(
            create_docs_df(spark, (row for row, _ in cases)), "n_lines_removed"
        )
    )
    assert values(result_df, "doc_id", "text", "n_lines_removed") == [
        (row[0], *expected) for row, expected in cases
    ]
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(dedup_lines(create_docs_df(spark, []))) == []
