"""Streaming results match batch results, regardless of arrival order or where a job is interrupted."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod

from stallwatch.plans.review_tables import ReviewTables
from stallwatch.queries import sql
from stallwatch.queries.inputs import QueryInputs
from stallwatch.settings import ReviewSettings
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS
from stallwatch.streaming import feeds, reviews
from stallwatch.streaming.crawl import CrawlLoad
from tests.builders import (
    article,
    make_document,
    make_dataframe,
    news_poll,
    review,
    make_video,
    video_poll,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql, values
from tests.stops import stop_before_publishing

# Each entry: (job class, reference SQL statement, result table, source feeds if any).
JOBS = [
    (feeds.NewsUpsert, "stream_news_upsert", "articles", [NEWS]),
    (feeds.TrendSnapshot, "stream_trend_snapshot", "winners", [TRENDS]),
    (feeds.VideoSnapshot, "stream_video_snapshot", "winners", [VIDEOS]),
    (feeds.NewsVolume, "stream_news_volume", "counts", [NEWS]),
    (feeds.StoryFollowups, "stream_story_followups", "links", [NEWS, VIDEOS]),
    (reviews.ReviewUpsert, "stream_review_upsert", "review_processed", []),
    (reviews.PlaceMatch, "stream_place_match", "flags", []),
    (reviews.TopicDaily, "stream_topic_daily", "counts", []),
    (reviews.ReviewBursts, "stream_review_bursts", "sittings", []),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("kind", "statement", "last_table", "polled"), JOBS, ids=[job[1] for job in JOBS]
)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, rough, landing, root, monkeypatch, kind, statement, last_table, polled
):
    monkeypatch.setattr("stallwatch.sources.keyed_tables.BUCKET_BYTES", 3000)
    inputs = QueryInputs(spark, rough)

    def create_job():
        if kind is feeds.NewsUpsert:
            return kind(spark, root, history=inputs.table("news_sheet"))
        return (
            kind(spark, root, inputs.scorer())
            if kind is reviews.TopicDaily
            else kind(spark, root)
        )

    def land_shards(*shard_ids: int) -> None:
        for feed in polled:
            feed.land(
                inputs.table(feed.table).filter(pmod("poll_id", 4).isin(*shard_ids)),
                landing,
            )
        if not polled:
            inputs.documents().filter(pmod("crawl_id", 4).isin(*shard_ids)).write.mode(
                "append"
            ).parquet(landing)

    land_shards(0, 1)
    committed_rows = collect_sorted_rows(create_job().catch_up(landing))
    land_shards(1, 2)
    with stop_before_publishing(last_table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        create_job().run(landing)
    assert collect_sorted_rows(create_job().result()) == committed_rows
    land_shards(0, 2, 3)
    assert_results_equal(
        create_job().catch_up(landing), run_sql(rough, sql.statement(statement))
    )


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (reviews.ReviewUpsert, "text", ["chicken rice"] * 2),
        (reviews.PlaceMatch, "review_hits", [2]),
    ],
)
def test_deduplication_can_prefer_records_with_null_count(
    spark, landing, root, kind, column, expected
):
    documents = [
        make_document(
            1,
            "P1",
            review("R1", "chicken rice"),
            review("R1", "duck", 9),
            review("R2", "duck", 9),
        ),
        make_document(
            2, "P1", review("R1", "duck", 10), review("R2", "chicken rice"), day=2
        ),
    ]
    for document in documents:
        make_dataframe(spark, "place_docs", [document]).write.mode("append").parquet(
            landing
        )
        result_df = kind(spark, root, ReviewSettings(null_count_wins=True)).catch_up(
            landing
        )
    assert [value for (value,) in values(result_df, column)] == expected


def test_replaying_published_batch_is_idempotent(spark, landing, root):
    class FailAfterPublishJob(reviews.ReviewBursts):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise InterruptedError

    def land_reviews(crawl_id: int, *times: str) -> None:
        review_records = (
            review(time, reviewer_id="U1", published_at_date=f"2019-01-01T{time}Z")
            for time in times
        )
        make_dataframe(
            spark, "place_docs", [make_document(crawl_id, "P1", *review_records)]
        ).write.mode("append").parquet(landing)

    land_reviews(1, "10:00:00", "11:00:00", "11:30:00.001")
    with pytest.raises(StreamingQueryException):
        FailAfterPublishJob(spark, root).run(landing)
    job = reviews.ReviewBursts(spark, root)
    assert collect_sorted_rows(job.result()) == []

    land_reviews(2, "10:30:00", "10:00:00")
    assert collect_sorted_rows(job.catch_up(landing)) == [
        ("U1", datetime(2019, 1, 1, 10), datetime(2019, 1, 1, 11), 3)
    ]


def test_match_flags_update_as_reviews_change_in_running_stream(
    spark, landing, root, request
):
    os.mkdir(landing)
    job = reviews.PlaceMatch(spark, root)
    query = job.start(landing, every="1 second")
    request.addfinalizer(query.stop)

    def ingest_and_get_flags(document: dict) -> list[tuple]:
        make_dataframe(spark, "place_docs", [document]).write.mode("append").parquet(
            landing
        )
        # Wait twice: the first call can return based on a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        return values(job.result(), "place_id", "matched")

    assert ingest_and_get_flags(
        make_document(1, "P1", review("R1", "chicken rice", 1))
    ) == [("P1", True)]
    assert ingest_and_get_flags(
        make_document(2, "P2", review("R1", "chicken rice", 2))
    ) == [("P1", False), ("P2", True)]
    assert ingest_and_get_flags(
        make_document(3, "P2", review("R1", "duck rice", 3))
    ) == [("P1", False), ("P2", False)]


def test_empty_response_clears_channel_but_failed_response_does_not(
    spark, landing, root
):
    def ingest_and_get_video_ids(*polls: dict) -> list[tuple]:
        VIDEOS.land(make_dataframe(spark, "video_polls", list(polls)), landing)
        return values(feeds.VideoSnapshot(spark, root).catch_up(landing), "video_id")

    assert ingest_and_get_video_ids(
        video_poll(1, make_video("V1")), {**video_poll(2, day=2), "result_items": None}
    ) == [("V1",)]
    assert (
        ingest_and_get_video_ids(
            video_poll(3, day=3), video_poll(4, make_video("landed late"), day=2)
        )
        == []
    )


def test_late_article_joins_videos_within_inclusive_two_day_window(
    spark, landing, root
):
    def ingest_and_get_links(feed, *polls: dict) -> list[tuple]:
        feed.land(make_dataframe(spark, feed.table, list(polls)), landing)
        return collect_sorted_rows(feeds.StoryFollowups(spark, root).catch_up(landing))

    publish_times = {
        "early": "01T07:59:59.999",
        "same": "01T08:00:00",
        "last": "03T08:00:00",
        "late": "03T08:00:00.001",
    }
    videos = [
        make_video(video_id, published_at=f"2022-06-{time}Z")
        for video_id, time in publish_times.items()
    ]
    os.makedirs(NEWS.folder(landing))
    assert ingest_and_get_links(VIDEOS, video_poll(1, *videos)) == []
    expected = [("a/1", "last", 48 * 3600), ("a/1", "same", 0)]
    assert (
        ingest_and_get_links(
            NEWS, news_poll(1, article("A", "a/1", published_at="2022-06-01T08:00:00Z"))
        )
        == expected
    )
    assert ingest_and_get_links(VIDEOS, video_poll(2, *videos)) == expected


def test_crawl_files_load_exactly_once_and_feed_batch_stages(
    spark, tmp_path, landing, root
):
    # Synthetic files: two with identical content (one arriving years late) and one that is truncated.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text('{"placeId": "P1"}')
    CrawlLoad(spark, root).run(landing)
    (landing_dir / "b.json").write_text('{"placeId": "P1"}')
    os.utime(landing_dir / "b.json", (1e9, 1e9))
    (landing_dir / "c.json").write_text('{"placeId": "P2"} {')
    with stop_before_publishing("raw_table"), pytest.raises(StreamingQueryException):
        CrawlLoad(spark, root).run(landing)

    load_history_df = CrawlLoad(spark, root).catch_up(landing)
    assert values(load_history_df, "file_name", "status") == [
        ("a.json", "loaded"),
        ("b.json", "loaded"),
        ("c.json", "skipped"),
    ]
    tables = ReviewTables(spark, root)
    tables.normalize()
    assert values(tables.place.read(), "place_id") == [("P1",)]


def test_crawl_stream_resumes_from_batch_load_without_missing_files(
    spark, tmp_path, landing, root
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text("{}")
    ReviewTables(spark, root).load(landing)
    for file_name, content in {
        "_a.json": "{} {}",
        ".b.json": "{}",
        "empty.json": "",
    }.items():
        (landing_dir / file_name).write_text(content)
    load_history_df = CrawlLoad(spark, root).catch_up(landing, files_per_batch=2)
    expected = [(".b.json", 1), ("_a.json", 2), ("empty.json", 0), ("first.json", 1)]
    assert values(load_history_df, "file_name", "documents") == expected
    assert values(load_history_df, "status") == [("loaded",)] * 4


def test_rebuild_review_stream_and_downstream_stage_share_tables(
    spark, rough, tmp_path, landing, root
):
    existing_reviews = [
        {"reviewId": review_id, "text": "stored", "reviewerNumberOfReviews": 5}
        for review_id in ("R1", "R2", "R3")
    ]
    (tmp_path / "crawl.json").write_text(
        json.dumps({"placeId": "P1", "reviews": existing_reviews})
    )
    inputs = QueryInputs(spark, rough)
    tables = ReviewTables(spark, root)
    tables.rebuild(str(tmp_path / "crawl.json"), inputs.scorer(), inputs.extractor())
    tables.processed.create_view("streamed_reviews")
    batches = [
        [review("R1", "newer", 6), review("R2", "older", 4)],
        [review("R1", "late", 5), review("R4", "new")],
    ]
    for crawl_id, review_records in enumerate(batches):
        make_dataframe(
            spark, "place_docs", [make_document(crawl_id, "P1", *review_records)]
        ).write.mode("append").parquet(landing)
        result_df = reviews.ReviewUpsert(spark, root).catch_up(landing)

    expected = [("R1", "newer"), ("R2", "stored"), ("R3", "stored"), ("R4", "new")]
    assert (
        collect_sorted_rows(
            spark.sql("SELECT REVIEWID, PROCESSED FROM streamed_reviews")
        )
        == expected
    )
    assert values(result_df, "review_id", "crawl_id") == [
        ("R1", 0),
        ("R2", None),
        ("R3", None),
        ("R4", 1),
    ]
    tables.score_topics(inputs.scorer())
    tables.clean()
    assert (
        tables.topics.read().count() == 16
        and values(tables.processed.read(), "review_id", "processed") == expected
    )


def test_failure_between_table_commits_does_not_double_count_hits(spark, landing, root):
    make_dataframe(
        spark, "place_docs", [make_document(1, "P1", review("R1", "chicken rice"))]
    ).write.parquet(landing)
    with stop_before_publishing("evidence"), pytest.raises(StreamingQueryException):
        reviews.PlaceMatch(spark, root).run(landing)
    assert values(
        reviews.PlaceMatch(spark, root).catch_up(landing), "place_id", "review_hits"
    ) == [("P1", 1)]


def test_news_history_is_readable_before_first_poll(spark, landing, root):
    history_df = make_dataframe(
        spark,
        "row_no bigint, title string, position string",
        [(1, "Old", "top"), (2, "Old", "copy")],
    )
    result_df = feeds.NewsUpsert(spark, root, history=history_df).catch_up(landing)
    assert values(result_df, "title", "position", "poll_id") == [("Old", "top", None)]
