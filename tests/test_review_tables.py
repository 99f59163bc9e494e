"""Tests for the jobs that publish the review tables: stages, reruns and recovery from interruption."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stallwatch.plans.delivery import merge_delivery
from stallwatch.plans.review_tables import ReviewTables
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import merge
from stallwatch.reviews.cleaning import review_texts
from stallwatch.reviews.keywords import explode_keywords
from stallwatch.reviews.topics import rank_topics
from stallwatch.settings import ReviewSettings
from stallwatch.sources.files import list_child_names
from stallwatch.sources.scratch import get_scratch_root
from tests.comparing import assert_results_equal, collect_sorted_rows, values
from tests.stops import Stop, stop_before_publishing

# Two synthetic deliveries. In the second, R1 is edited and moves to a new place, and R3's text is cleared.
FIRST_CRAWL = """
{"placeId": "P1", "title": "Corner Stall", "reviews": [
    {"reviewId": "R1", "text": "cheap chicken rice", "reviewerId": "U1", "reviewerNumberOfReviews": 1},
    {"reviewId": "R2", "text": "slow service", "reviewerId": "U2", "reviewerNumberOfReviews": 8},
    {"reviewId": "R3", "text": "big portions", "reviewerId": "U2", "reviewerNumberOfReviews": 8}]}
"""
SECOND_CRAWL = """
{"placeId": "P2", "title": "Chicken Rice", "reviews": [
    {"reviewId": "R1", "text": "tender", "reviewerId": "U1", "reviewerNumberOfReviews": 2},
    {"reviewId": "R2", "text": "an older copy", "reviewerId": "U2", "reviewerNumberOfReviews": 7},
    {"reviewId": "R3", "text": "None", "reviewerId": "U2", "reviewerNumberOfReviews": 8},
    {"reviewId": "R4", "text": "frozen", "reviewerId": "U3"}]}
"""


@pytest.fixture(scope="module")
def models(spark, rough):
    inputs = QueryInputs(spark, rough)
    return inputs.scorer(), inputs.extractor()


@pytest.fixture
def tables(spark, tmp_path):
    return ReviewTables(spark, str(tmp_path / "tables"))


def create_crawl_folder(folder: Path, body: str) -> str:
    folder.mkdir()
    (folder / "places.json").write_text(body)
    return str(folder)


def collect_table_rows(tables: ReviewTables) -> list[list[tuple]]:
    output_tables = (
        tables.place,
        tables.reviewer,
        tables.review,
        tables.processed,
        tables.topics,
        tables.keywords,
    )
    return [collect_sorted_rows(table.read()) for table in output_tables]


def list_scratch_folders(spark) -> list[str]:
    return list_child_names(
        spark, f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}"
    )


def test_rebuild_publishes_all_tables_and_cleans_up_scratch_data(
    spark, tables, models, tmp_path
):
    scratch_before = list_scratch_folders(spark)
    tables.rebuild(create_crawl_folder(tmp_path / "first", FIRST_CRAWL), *models)
    assert list_scratch_folders(spark) == scratch_before
    assert set(list_child_names(spark, str(tmp_path / "tables"))) == set(
        "raw_table place reviewer review review_processed review_topics review_keywords".split()
    )
    assert [
        spark.read.parquet(*table.folders()).columns
        for table in (tables.topics, tables.keywords)
    ] == [
        ["REVIEWID", "LABELS", "SCORES", "RANK"],
        ["REVIEWID", "KEYWORDS"],
    ]
    assert all(
        name.isupper()
        for name in spark.read.parquet(*tables.processed.folders()).columns
    )

    place_rows = collect_sorted_rows(tables.place.read())
    tables.match()
    assert collect_sorted_rows(tables.place.read()) == place_rows


def test_interrupted_rebuild_completes_on_rerun(spark, tables, models, tmp_path):
    folder = create_crawl_folder(tmp_path / "first", FIRST_CRAWL)
    with stop_before_publishing("review_processed"), pytest.raises(Stop):
        tables.rebuild(folder, *models)
    tables.rebuild(folder, *models)

    baseline_tables = ReviewTables(spark, str(tmp_path / "undisturbed"))
    baseline_tables.rebuild(folder, *models)
    assert collect_table_rows(tables) == collect_table_rows(baseline_tables)
    assert tables.raw.read().count() == 1


def test_merge_recovers_from_interruption_and_scores_only_changed_texts(
    spark, tables, models, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallwatch.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("stallwatch.sources.keyed_tables.BUCKET_BYTES", 1000)
    scorer, extractor = models
    tables.rebuild(create_crawl_folder(tmp_path / "first", FIRST_CRAWL), *models)
    delivery_folder = create_crawl_folder(tmp_path / "second", SECOND_CRAWL)
    scratch_before = list_scratch_folders(spark)
    with stop_before_publishing("review_topics"), pytest.raises(Stop):
        merge_delivery(tables, delivery_folder, *models)

    extractor_inputs = []
    compared_ids = []
    original_changed_texts = merge.changed_texts

    def changed_texts_spy(before, after):
        compared_ids.append(
            {
                review_id
                for df in (before, after)
                for (review_id,) in values(df, "review_id")
            }
        )
        return original_changed_texts(before, after)

    monkeypatch.setattr(merge, "changed_texts", changed_texts_spy)

    def extractor_spy(texts_df):
        extractor_inputs.append(collect_sorted_rows(texts_df))
        return extractor(texts_df)

    merge_delivery(tables, delivery_folder, scorer, extractor_spy)
    merged_rows = collect_table_rows(tables)
    merge_delivery(tables, delivery_folder, scorer, extractor_spy)
    assert extractor_inputs == [[("R1", "tender"), ("R4", "frozen")], []]
    assert compared_ids == [{"R1", "R3", "R4"}] * 2
    assert (
        collect_table_rows(tables) == merged_rows
        and list_scratch_folders(spark) == scratch_before
    )

    assert values(tables.place.read(), "place_id", "matched") == [
        ("P1", False),
        ("P2", True),
    ]
    assert collect_sorted_rows(tables.reviewer.read()) == [
        ("U1", None, 2),
        ("U2", None, 8),
        ("U3", None, None),
    ]
    assert values(tables.review.read().filter(col("place_id") == "P1"), "text") == [
        ("slow service",)
    ]
    texts_df = review_texts(tables.processed.read())
    assert_results_equal(tables.keywords.read(), explode_keywords(extractor(texts_df)))
    assert_results_equal(tables.topics.read(), rank_topics(texts_df, scorer))

    tables.normalize()
    tables.match()
    assert collect_table_rows(tables) == merged_rows and tables.raw.read().count() == 2


def test_rebuild_and_merge_respect_postal_code_and_null_count_settings(
    spark, models, tmp_path
):
    def write_crawl(
        place_id: str, postal_code: str, *review_rows: tuple[str, str, int | None]
    ) -> str:
        reviews = [
            {
                "reviewId": review_id,
                "reviewerId": review_id,
                "text": text,
                "reviewerNumberOfReviews": review_count,
            }
            for review_id, text, review_count in review_rows
        ]
        body = json.dumps(
            {"placeId": place_id, "postalCode": postal_code, "reviews": reviews}
        )
        return create_crawl_folder(tmp_path / place_id, body)

    settings = ReviewSettings(null_count_wins=True, postal_code_as_text=True)
    tables = ReviewTables(spark, str(tmp_path / "tables"), settings)
    tables.rebuild(
        write_crawl(
            "P1", " 059413", ("A", "loses", 9), ("A", "stays", None), ("B", "yields", 9)
        ),
        *models,
    )
    delivery_folder = write_crawl(
        "P2", "W1D 5QA", ("A", "late", 10), ("B", "replaces", None), ("C", "new", 1)
    )
    merge_delivery(tables, delivery_folder, *models)
    assert values(tables.place.read(), "place_id", "postal_code") == [
        ("P1", "059413"),
        ("P2", "W1D 5QA"),
    ]
    assert values(tables.processed.read(), "review_id", "text") == [
        ("A", "stays"),
        ("B", "replaces"),
        ("C", "new"),
    ]
    assert collect_sorted_rows(tables.reviewer.read()) == [
        ("A", None, None),
        ("B", None, None),
        ("C", None, 1),
    ]
