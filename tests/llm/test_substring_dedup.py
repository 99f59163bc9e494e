"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random
import re

import pytest

from stallwatch.llm import repeated_windows
from stallwatch.llm.substring_dedup import remove_repeated_spans
from tests.comparing import get_physical_plan, collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)


def compute_expected_deduplicated_docs(docs: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted(result)


@pytest.mark.parametrize(("window", "chunk_bytes"), [(2, 2**20), (5, 300), (13, 2000)])
def test_removes_windows_seen_in_earlier_documents(
    spark, salted, monkeypatch, window, chunk_bytes
):
    monkeypatch.setattr(repeated_windows, "TEXT_BYTES_PER_CHUNK", chunk_bytes)
    monkeypatch.setattr(repeated_windows, "TEXT_BYTES_PER_BUCKET", 10 * chunk_bytes)
    monkeypatch.setattr(repeated_windows, "MAX_FAN_OUT", 4)
    rng = random.Random(window)
    passages = [
        generate_words(rng, 60),
        generate_words(rng, 25),
        ["la"] * 40,
        ["tick", "tock"] * 20,
    ]

    def generate_text() -> str:
        words = []
        for passage in rng.choices(passages, k=rng.randrange(4)):
            words += passage[rng.randrange(15) : rng.randrange(15, 61)] + rng.choices(
                "ab", k=rng.randrange(20)
            )
            words += generate_words(rng, rng.randrange(4))
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    docs = [(rng.randrange(-(2**62), 2**62), generate_text()) for _ in range(80)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS),
        *docs[:5],
        *((doc_id, generate_text()) for doc_id, _ in docs[5:15]),
        (2**62, docs[0][1]),
    ]
    rows = remove_repeated_spans(create_docs_df(spark, docs), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]
    assert sorted(actual) == compute_expected_deduplicated_docs(docs, window)


def test_router_limits_fan_out_and_shuffles_once_per_digit(spark):
    router = repeated_windows.Router.to_at_least(12_000_000)
    assert (
        router.digits == 3
        and router.base <= repeated_windows.MAX_FAN_OUT
        and router.base**3 >= 12_000_000
    )
    plan = get_physical_plan(
        repeated_windows.find_repeated_runs(create_docs_df(spark, [(1, "a b c")]), 2)
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_repeated_passage_is_split_only_where_graph_branches(spark):
    words = [f"w{i}" for i in range(30_000)]
    docs = [(1, ["intro", *words]), (2, ["a", "b", *words, "c"]), (3, words[:20_000])]
    result_df = remove_repeated_spans(
        create_docs_df(spark, ((doc_id, " ".join(tokens)) for doc_id, tokens in docs))
    )
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in result_df.collect()
    } == {
        1: [],
        2: [(2, 20_002, 1, 1), (19_990, 30_002, 1, 19_989)],
        3: [(0, 20_000, 1, 1)],
    }


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "a b c"),
        (1, None),
        (2, "a b c a b c"),
        (2, "a b c"),
        (3, " x\n\ty a  b\nc z\n"),
        (4, "a b c "),
    ]
    result_df = remove_repeated_spans(
        add_conflicting_columns(create_docs_df(spark, docs), "spans", "n_words"), 3
    )
    assert values(result_df, "doc_id", "text", "n_removed") == [
        (None, "a b c", 0),
        (1, None, 0),
        (2, "a b c", 0),
        (2, "a b c a b c", 0),
        (3, " x\n\ty z\n", 3),
        (4, "", 3),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(remove_repeated_spans(create_docs_df(spark, []))) == []
