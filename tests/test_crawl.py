"""Tests for loading crawled files. All contents are synthetic, and malformed inputs are intentional."""

import gzip
import json
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallwatch.plans.review_tables import ReviewTables
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews.documents import flatten_review_entries, parse_raw_documents
from stallwatch.sources import crawl, json_text
from stallwatch.sources.json_text import split_documents
from stallwatch.sources.replay import replay_crawl
from tests.comparing import (
    assert_results_equal,
    collect_sorted_rows,
    session_settings,
    values,
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)
JSON_OBJECTS = st.dictionaries(st.text(), JSON_VALUES, max_size=3)


@given(
    st.lists(JSON_OBJECTS, max_size=4),
    st.sampled_from(["", "\n", " \r\n\t"]),
    st.sampled_from([None, 2]),
)
def test_splits_concatenated_objects_regardless_of_whitespace(
    documents, separator, indent
):
    body = separator.join(json.dumps(document, indent=indent) for document in documents)
    assert list(map(json.loads, split_documents(body))) == documents


@given(st.lists(JSON_VALUES, max_size=4))
def test_unwraps_only_top_level_array(elements):
    assert (
        list(map(json.loads, split_documents(json.dumps(elements, indent=1))))
        == elements
    )


@given(st.lists(JSON_VALUES, max_size=4), st.integers(1, 40))
def test_splitting_is_independent_of_read_chunk_size(elements, read_chars):
    body = f"{json.dumps(elements)} 1.5e+10 {' ' * 50}\n{json.dumps({'a': elements})}"
    with patch.object(json_text, "READ_CHARS", read_chars):
        assert list(map(json.loads, split_documents(body))) == [
            *elements,
            1.5e10,
            {"a": elements},
        ]


@given(st.lists(JSON_OBJECTS, max_size=3), st.data())
def test_rejects_json_truncated_at_any_offset(documents, data):
    body = json.dumps(documents)
    with pytest.raises(ValueError):
        split_documents(body[: data.draw(st.integers(1, len(body) - 1))])


@pytest.mark.parametrize(
    "body", ["<html>", "{} x", "[1,]", "[1 2]", "{}, {}", "{'a': 1}", "[NaN]", "﻿{}"]
)
def test_rejects_non_standard_json(body):
    with pytest.raises(ValueError):
        split_documents(body)


@pytest.fixture
def folder(tmp_path):
    contents = {
        "indented.json": b'{\n  "placeId": "P1",\n  "unknownKey": [17.0]\n}',
        "day2/lines.json": b'{"placeId": "P2"}\n{"placeId": "P3"}\n',
        "packed.json.gz": gzip.compress(b'[{"placeId": "P4"}, {"placeId": "P5"}]'),
        "blank.json": b" \n",
        "cut.json": b'{"placeId": "P6"} {"placeId": "P',
        "cut.json.gz": gzip.compress(b'{"placeId": "P7"}')[:-5],
        "latin.json": b'{"placeId": "caf\xe9"}',
        "notes.txt": b'{"placeId": "P8"}',
    }
    for name, content in contents.items():
        path = tmp_path / "crawl" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "crawl")


def test_malformed_files_are_skipped_entirely_and_reported(
    spark, folder, tmp_path, caplog
):
    tables = ReviewTables(spark, str(tmp_path / "tables"))
    tables.load(folder)
    report_df = crawl.build_load_report(tables.raw.read())
    assert values(report_df, "file_name", "status", "documents") == [
        ("blank.json", "loaded", 0),
        ("cut.json", "skipped", 0),
        ("cut.json", "skipped", 0),
        ("indented.json", "loaded", 1),
        ("latin.json", "skipped", 0),
        ("lines.json", "loaded", 2),
        ("notes.txt", "ignored", 0),
        ("packed.json", "loaded", 2),
    ]
    assert all(
        (status == "skipped") == bool(reason)
        for status, reason in values(report_df, "status", "reason")
    )
    assert "3 broken files were skipped" in caplog.text

    stored_documents = [
        json.loads(text) for (text,) in values(tables.raw.read(), "document") if text
    ]
    assert sorted(document["placeId"] for document in stored_documents) == [
        "P1",
        "P2",
        "P3",
        "P4",
        "P5",
    ]
    assert {"placeId": "P1", "unknownKey": [17.0]} in stored_documents


@pytest.mark.parametrize("json_lines", [False, True])
def test_loads_valid_files_regardless_of_name_or_size(spark, tmp_path, json_lines):
    oversized_values = {
        "long": json.dumps("x" * 21_000_000),
        "deep": "[" * 1001 + "]" * 1001,
        "digits": "9" * 5000,
    }
    bodies = {
        f"{name}.json": f'{{"placeId": "{name}", "unread": {value}}}\n{{}}'
        for name, value in oversized_values.items()
    }
    bodies |= {
        name: '{"placeId": "hidden"}'
        for name in ("_a.json", ".b.json", "_day/c d+e%.json")
    }
    bodies |= {
        "empty.json": "",
        "twice é+%41.json": '{"placeId": "first", "placeId": "last"}',
    }
    for name, body in bodies.items():
        path = tmp_path / "crawl é" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    tables = ReviewTables(spark, str(tmp_path / "tables"))
    tables.load(str(tmp_path / "crawl é"), json_lines=json_lines)

    raw_df = tables.raw.read()
    assert values(crawl.build_load_report(raw_df), "status") == [("loaded",)] * len(
        bodies
    )
    place_ids = [
        place_id
        for (place_id,) in values(
            parse_raw_documents(crawl.documents(raw_df)), "place_id"
        )
    ]
    assert place_ids == [None] * 3 + [
        "deep",
        "digits",
        "hidden",
        "hidden",
        "hidden",
        "last",
        "long",
    ]
    assert raw_df.selectExpr("max(length(document))").first()[0] > 21_000_000


def test_file_exceeding_task_buffer_is_fully_loaded_or_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crawl, "HELD_CHARS", 2000)
    body = json.dumps([{"placeId": f"P{i}"} for i in range(500)], indent=1)
    (tmp_path / "good.json.gz").write_bytes(gzip.compress(body.encode()))
    (tmp_path / "cut.json").write_text(body[:-1])
    raw_df = crawl.read_folder(spark, str(tmp_path))
    assert values(crawl.build_load_report(raw_df), "status", "documents") == [
        ("loaded", 500),
        ("skipped", 0),
    ]
    assert values(
        crawl.summarize_documents(crawl.documents(raw_df)), "doc_index", "place_id"
    ) == [(i, f"P{i}") for i in range(500)]


def test_text_fields_accept_integers_and_strings_of_any_length_but_not_decimals(
    spark, tmp_path
):
    digits = "123456789" * 5
    fields = f'"placeId": {digits[:39]}, "phone": {digits[:20]}.0, "reviewsCount": {digits[:19]}.00'
    title = json.dumps("é" * 21_000_000, ensure_ascii=False)
    (tmp_path / "odd.json").write_text(
        f'{{{fields}, "location": {{"lat": {digits}}}, "title": {title}}}'
    )
    parsed_df = parse_raw_documents(
        crawl.documents(crawl.read_folder(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        parsed_df.selectExpr(
            "place_id", "phone", "reviews_count", "location.lat", "length(title)"
        )
    ) == [(digits[:39], None, int(digits[:19]), float(digits), 21_000_000)]


def test_load_appends_unless_reset(spark, folder, tmp_path):
    tables = ReviewTables(spark, str(tmp_path / "tables"))
    counts = []
    for reset in (False, False, True):
        tables.load(folder, reset)
        counts.append(crawl.documents(tables.raw.read()).count())
    assert counts == [5, 10, 5]


def test_json_lines_split_across_partitions_match_whole_file_read(spark, tmp_path):
    lines = [json.dumps([{"placeId": f"P{i}"}] * (i % 3)) for i in range(400)] + [
        "",
        "{} {}",
    ]
    (tmp_path / "large.json").write_text("\r\n".join(lines))
    (tmp_path / "broken.json").write_text(
        "\n".join([*lines, '{"placeId": "cut', *lines])
    )
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"{}\n[1, 2]"))
    (tmp_path / "blank.json").write_text("\n")
    (tmp_path / "notes.txt").write_text("\n".join(lines))
    whole_file_df = crawl.read_folder(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert_results_equal(
            crawl.read_json_lines(spark, str(tmp_path)).drop("reason"),
            whole_file_df.drop("reason"),
        )
    assert ("large.json", 401) in values(
        crawl.build_load_report(whole_file_df), "file_name", "documents"
    )


def test_replayed_files_match_archived_rows(spark, rough, tmp_path):
    inputs = QueryInputs(spark, rough)
    replay_crawl(inputs, str(tmp_path), compress_from_bytes=500)
    assert_results_equal(crawl.read_folder(spark, str(tmp_path)), inputs.delivery())


def test_entries_preserve_array_indices_when_non_objects_are_skipped(spark, tmp_path):
    (tmp_path / "odd.json").write_text(
        '[{"placeId": 7, "reviews": [null, {"stars": "4.5", "Text": "x"}, 3, {}]}, {"reviews": "none"}, "text"]'
    )
    entries_df = flatten_review_entries(
        parse_raw_documents(crawl.documents(crawl.read_folder(spark, str(tmp_path))))
    )
    assert collect_sorted_rows(
        entries_df.select("doc_index", "entry_index", "place_id", "stars", "text")
    ) == [
        (0, 1, "7", 5, None),
        (0, 3, "7", None, None),
        (1, None, None, None, None),
        (2, None, None, None, None),
    ]
