"""Builders for synthetic test input rows. Omitted fields default to null."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.sources.schemas import ARCHIVED_TABLES

SUBJECT = "Malaysia chicken export ban"


def make_dataframe(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or the name of an archived table."""
    struct = StructType.fromDDL(ARCHIVED_TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as a Parquet archive and return its path. Omitted tables are written empty."""
    archive_dir.mkdir(exist_ok=True)
    for name, ddl in ARCHIVED_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def july_datetime(day: int) -> datetime:
    return datetime(2022, 7, day)


def make_document(
    crawl_id: int, place_id: str | None, *reviews: dict | None, day: int = 1, **fields
) -> dict:
    return {
        "crawl_id": crawl_id,
        "crawled_at": july_datetime(day),
        "place_id": place_id,
        "reviews": list(reviews),
        **fields,
    }


def review(
    review_id: str | None, text: str | None = None, count: int | None = None, **fields
) -> dict:
    return {
        "review_id": review_id,
        "text": text,
        "reviewer_number_of_reviews": count,
        **fields,
    }


def news_poll(poll_id: int, *articles: dict | None, day: int = 1) -> dict:
    return {
        "poll_id": poll_id,
        "polled_at": july_datetime(day),
        "status": "ok",
        "articles": list(articles),
    }


def article(
    source: str | None,
    url: str,
    title: str = SUBJECT,
    published_at: str = "2022-06-01T08:00:00Z",
) -> dict:
    return {
        "source": {"name": source},
        "url": url,
        "title": title,
        "published_at": published_at,
    }


def video_poll(poll_id: int, *items: dict | None, day: int = 1) -> dict:
    return {
        "poll_id": poll_id,
        "polled_at": july_datetime(day),
        "channel_id": "watch-1",
        "result_items": list(items),
    }


def make_video(
    video_id: str, title: str = SUBJECT, published_at: str = "2022-06-02T08:00:00Z"
) -> dict:
    snippet = {"channel_id": "watch-1", "title": title, "published_at": published_at}
    return {"id": {"kind": "video", "video_id": video_id}, "snippet": snippet}


def trend_poll(poll_id: int, *interests: int, day: int = 1, geo: str = "SG") -> dict:
    """Build a trends response with daily data points starting on 2022-06-01."""
    points = [
        {
            "trend_date": date(2022, 6, 1) + timedelta(offset),
            "interest": interest,
            "is_partial": False,
        }
        for offset, interest in enumerate(interests)
    ]
    return {
        "poll_id": poll_id,
        "polled_at": july_datetime(day),
        "keyword": "chicken rice",
        "geo": geo,
        "points": points,
    }
