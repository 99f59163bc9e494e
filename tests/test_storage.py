"""Tests for table storage, CSV sheets, landed poll files and scratch data."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, struct, to_json

from stallwatch.session import preferred_settings
from stallwatch.sources import files, keyed_tables
from stallwatch.sources.archive import Archive
from stallwatch.sources.keyed_tables import KeyedTable
from stallwatch.sources.polls import FEEDS, NEWS
from stallwatch.sources.replay import replay_polls
from stallwatch.sources.scratch import (
    materialize_preserving_layout,
    materialize,
    new_scratch_path,
    scratch_scope,
    get_scratch_root,
)
from stallwatch.sources.sheets import Sheet, read_exported_sheet
from stallwatch.sources.tables import MicroBatch, Table
from tests.builders import make_dataframe
from tests.comparing import (
    assert_results_equal,
    collect_sorted_rows,
    session_settings,
    values,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_table_can_be_overwritten_from_itself_without_affecting_readers(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (7,)]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(0))
        == [(0,), (1,), (2,)]
    )
    assert len(table.folders()) == 2 and len(table.unused_folders()) == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).toDF("number"))
    assert table.version() == 0


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert table.version() == 0 and collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_later_commit_fails_on_concurrent_write(spark, tmp_path):
    class ConflictingWriteTable(Table):
        def _save(self, df, folder):
            Table(spark, self.path).replace(spark.range(1))
            super()._save(df, folder)

    with pytest.raises(FileExistsError):
        ConflictingWriteTable(spark, str(tmp_path)).replace(spark.range(5))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0,)]


def test_table_is_stored_with_declared_types_and_column_names(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "review_id string, stars bigint", ["REVIEWID", "STARS"]
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(
        make_dataframe(spark, "stars int, other int, review_id string", [(5, 0, "R1")])
    )
    assert spark.read.parquet(*table.folders()).dtypes == [
        ("REVIEWID", "string"),
        ("STARS", "bigint"),
    ]
    assert table.read().first().asDict() == {"review_id": "R1", "stars": 5}


def test_view_refreshes_after_each_write_until_dropped(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.create_view("followed")
    table.replace(spark.range(9))
    table.append(spark.range(1))
    assert spark.table("followed").count() == 10
    spark.sql("DROP VIEW followed")
    table.replace(spark.range(2))
    assert not spark.catalog.tableExists("followed")


def test_update_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 10_000)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key bigint, total bigint", ["KEY", "TOTAL"]
    )
    table.replace(spark.range(10_000).selectExpr("id AS key", "id AS total"))
    amounts_df = make_dataframe(spark, "key int, total int", [(1, 10), (None, 1)])
    table.fold(
        amounts_df,
        lambda combined_df: combined_df.groupBy("key").agg(
            F.sum("total").alias("total")
        ),
    )
    folders_before = set(table.folders())
    table.put(
        make_dataframe(spark, "key int", [(2,), (3,)]),
        make_dataframe(spark, "key int, total int", [(2, 20)]),
    )

    replaced_folders = folders_before - set(table.folders())
    assert (
        len(folders_before) > 5
        and 1 <= len(replaced_folders) <= 2
        and len(table.unused_folders()) == len(replaced_folders) + 1
    )
    stored_rows = collect_sorted_rows(spark.read.parquet(*table.folders()))
    assert (
        stored_rows[:5] == [(None, 1), (0, 0), (1, 11), (2, 20), (4, 4)]
        and len(stored_rows) == 10_000
    )
    table.put(amounts_df.limit(0), amounts_df.limit(0))
    assert collect_sorted_rows(table.read()) == stored_rows
    table.put(table.read(), amounts_df.limit(0))
    table.put(amounts_df, amounts_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(amounts_df)


def test_table_tracks_committed_micro_batches_across_other_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), MicroBatch("stream", 4))
    table.replace(spark.range(2))
    assert table.has_batch(MicroBatch("stream", 4))
    assert not table.has_batch(MicroBatch("stream", 5)) and not table.has_batch(
        MicroBatch("other", 0)
    )
    with pytest.raises(ValueError, match="does not continue"):
        table.has_batch(MicroBatch("stream", 0))


def test_sheet_round_trips_arbitrary_text(spark, tmp_path):
    # Generate random cells from tokens that have special meaning to a CSV parser.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "NULL",
        "\\N",
        "007",
        "鸡",
        "'",
    ]
    rng = random.Random(0)

    def generate_cell() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(4)))
        )

    rows = [
        (generate_cell(), generate_cell(), generate_cell()) for _ in range(5000)
    ] + [("a", "b", "c"), ("x" * 100_000, None, "")]
    df = make_dataframe(spark, "a string, b string, c string", rows).repartition(8)
    sheet = Sheet(spark, str(tmp_path))
    sheet.replace(df)
    assert_results_equal(sheet.read(), df)


def test_sheet_replace_keeps_header_and_removes_old_rows(spark, tmp_path):
    sheet = Sheet(spark, str(tmp_path))
    sheet.replace(spark.range(10))
    sheet.replace(spark.range(10).filter("id < 0"))
    [part_file] = Path(*sheet.folders()).glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [["id"]]
    assert collect_sorted_rows(sheet.read()) == []


def test_read_exported_sheet_preserves_row_order(spark, tmp_path):
    (tmp_path / "news.csv").write_bytes(
        b'title,checked by\r\n"two\r\nlines",\r\nfirst?,"A, ""B"""\r\n'
    )
    sheet_df = read_exported_sheet(spark, str(tmp_path / "news.csv"))
    assert values(sheet_df, "row_no", "checked by") == [(0, None), (1, 'A, "B"')]


def test_polls_round_trip_through_files(spark, rough, tmp_path):
    archive = Archive(spark, rough)
    replay_polls(archive, str(tmp_path))
    for feed in FEEDS:
        row_json = to_json(struct("*")).alias("row")
        assert_results_equal(
            feed.read(spark, str(tmp_path)).select(row_json),
            archive.table(feed.table).select(row_json),
        )


def test_malformed_response_fails_job(spark, tmp_path):
    (tmp_path / "news").mkdir()
    # Simulate a truncated JSON response.
    (tmp_path / "news" / "poll.json").write_text(
        '{"poll_id": 1, "articles": [{"title": "cut'
    )
    with pytest.raises(SPARK_ERRORS):
        NEWS.read(spark, str(tmp_path)).collect()


def test_scratch_scope_removes_only_files_written_in_scope(spark):
    unscoped_df = materialize(spark.range(1))
    with pytest.raises(KeyboardInterrupt), scratch_scope(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
        assert all(
            files.exists(spark, path) and get_scratch_root(spark) in path
            for path in scoped_files
        )
        raise KeyboardInterrupt
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert collect_sorted_rows(unscoped_df) == [(0,)]


def test_scratch_scope_removes_checkpoints_and_folders_unless_retained(spark):
    def list_part_files() -> set[Path]:
        return set(Path(get_scratch_root(spark).removeprefix("file:")).rglob("part-*"))

    files_before = list_part_files()
    with scratch_scope(spark) as retain:
        spark.range(1).write.parquet(new_scratch_path(spark, "table"))
        retained_df = retain(
            materialize_preserving_layout(spark.range(1, numPartitions=1))
        )
    assert len(list_part_files() - files_before) == 1 and collect_sorted_rows(
        retained_df
    ) == [(0,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_preferred_settings_respect_session_config_and_reset_on_exit(spark):
    max_partition_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {max_partition_key: "1m"}), preferred_settings(
        spark, {max_partition_key: "2m", open_cost_key: "3m"}
    ):
        assert (spark.conf.get(max_partition_key), spark.conf.get(open_cost_key)) == (
            "1m",
            "3m",
        )
    assert spark.conf.get(open_cost_key, None) is None
