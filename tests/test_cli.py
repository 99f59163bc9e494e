"""End-to-end CLI tests, from backfilling the smallest archive to publishing tables."""

from datetime import date
from pathlib import Path

import pytest

from stallwatch import cli
from stallwatch.plans.dashboard import Dashboard
from stallwatch.plans.review_tables import ReviewTables
from stallwatch.queries import sql
from stallwatch.queries.catalog import QUERIES
from stallwatch.settings import FeedSettings, Settings
from stallwatch.streaming.feeds import TrendSnapshot
from stallwatch.streaming.job import StreamJob
from tests.builders import make_dataframe
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql, values


@pytest.fixture(scope="module")
def archive(spark, data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def landing(archive, tmp_path_factory) -> str:
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    cli.main(["backfill", "--archive", archive, "--landing", landing_dir])
    return landing_dir


def test_rebuild_then_merge_then_rerun_stage_with_custom_settings(
    spark, archive, landing, tmp_path
):
    path_args = ["--tables", str(tmp_path / "tables"), "--words", archive]
    cli.main(["rebuild", "--crawl", f"{landing}/crawl", *path_args])
    tables = ReviewTables(spark, str(tmp_path / "tables"))
    assert len(set(values(tables.topics.read(), "label"))) == 4

    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "new.json").write_text(
        '{"placeId": "made up", "title": "Chicken Rice"}\n'
    )
    cli.main(
        ["merge", "--crawl", str(tmp_path / "delivery"), "--json-lines", *path_args]
    )
    assert ("made up", True) in values(tables.place.read(), "place_id", "matched")

    (tmp_path / "settings.toml").write_text('[reviews]\nlabels = ["taste", "price"]')
    cli.main(
        ["--settings", str(tmp_path / "settings.toml"), "stage", "topics", *path_args]
    )
    assert set(values(tables.topics.read(), "label")) == {("taste",), ("price",)}


def test_views_expose_stored_columns_of_current_version(spark, tmp_path):
    keywords_table = ReviewTables(spark, str(tmp_path)).keywords
    for write, keyword in (
        (keywords_table.replace, "old"),
        (keywords_table.replace, "rice"),
        (keywords_table.append, "soup"),
    ):
        write(
            make_dataframe(spark, "review_id string, keyword string", [("R1", keyword)])
        )
        cli.main(["views", "--tables", str(tmp_path), "--database", "default"])
    assert collect_sorted_rows(
        spark.sql("SELECT REVIEWID, KEYWORDS FROM default.review_keywords")
    ) == [("R1", "rice"), ("R1", "soup")]


def test_superseded_lists_folders_without_deleting_them(spark, tmp_path, capsys):
    reviewer_table = ReviewTables(spark, str(tmp_path)).reviewer
    (tmp_path / "notes.txt").touch()
    reviewer_table.replace(spark.createDataFrame([], reviewer_table.schema))
    old_folders = reviewer_table.folders()
    reviewer_table.replace(reviewer_table.read())
    cli.main(["superseded", "--tables", str(tmp_path)])
    assert (
        capsys.readouterr().out.split() == old_folders and Path(*old_folders).exists()
    )


def test_refresh_records_run_timestamp(spark, landing, tmp_path):
    cli.main(
        [
            "refresh",
            "--landing",
            f"{landing}/feeds",
            "--sheets",
            str(tmp_path),
            "--run-time",
            "2022-11-30T16:00",
        ]
    )
    assert collect_sorted_rows(Dashboard(spark, str(tmp_path)).last_stamp()) == [
        ("2022-12-01 00:00:00",)
    ]


def test_stream_processes_backlog(spark, archive, landing, tmp_path):
    cli.main(
        [
            "stream",
            "trends",
            "--landing",
            f"{landing}/feeds",
            "--tables",
            str(tmp_path),
            "--files-per-batch",
            "3",
        ]
    )
    assert_results_equal(
        TrendSnapshot(spark, str(tmp_path)).result(),
        run_sql(archive, sql.statement("stream_trend_snapshot")),
    )


def test_each_stream_name_starts_distinct_job_type(archive, tmp_path, monkeypatch):
    run_calls = []
    monkeypatch.setattr(
        StreamJob, "run", lambda job, *options: run_calls.append((type(job), options))
    )
    for name in cli.STREAMS:
        cli.main(
            [
                "stream",
                name,
                "--landing",
                "in",
                "--tables",
                str(tmp_path),
                "--words",
                archive,
                "--every",
                "1 day",
            ]
        )
    assert len({job_type for job_type, _ in run_calls}) == len(cli.STREAMS)
    assert {options for _, options in run_calls} == {("in", None, "1 day")}


def test_query_output_is_readable_after_scratch_cleanup(spark, archive, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["query", "area_rollup", "--archive", archive, "--output", output_path])
    assert_results_equal(
        spark.read.parquet(output_path), run_sql(archive, sql.statement("area_rollup"))
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_stage_reports_missing_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="stage load needs --crawl"):
        cli.main(["stage", "load", "--tables", str(tmp_path)])


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(str(Path(__file__).parents[1] / "settings.example.toml"))
        == Settings()
    )


def test_settings_file_overrides_only_given_keys_and_rejects_unknown_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        '[feeds]\nstart = 2023-01-01\nnews_search = [["egg"], ["price", "ban"]]'
    )
    expected = FeedSettings(
        start=date(2023, 1, 1), news_search=(("egg",), ("price", "ban"))
    )
    assert Settings.from_toml(str(path)) == Settings(feeds=expected)
    for invalid_config in ("[feed]", "[feeds]\nkeywords = 'laksa'"):
        path.write_text(invalid_config)
        with pytest.raises(ValueError, match="unknown setting"):
            Settings.from_toml(str(path))
