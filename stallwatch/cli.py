"""The command line. Run `python -m stallwatch --help`, or pass `stallwatch/__main__.py` to `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stallwatch.plans.dashboard import Dashboard
from stallwatch.plans.delivery import merge_delivery
from stallwatch.plans.review_tables import ReviewTables
from stallwatch.plans.text_models import build_keyword_extractor, build_topic_scorer
from stallwatch.queries.catalog import QUERIES, purpose
from stallwatch.session import build_session
from stallwatch.settings import Settings
from stallwatch.sources import replay
from stallwatch.sources.archive import Archive
from stallwatch.sources.scratch import scratch_scope
from stallwatch.sources.sheets import read_exported_sheet
from stallwatch.sources.tables import find_tables
from stallwatch.streaming import feeds, reviews
from stallwatch.streaming.crawl import CrawlLoad
from stallwatch.streaming.job import StreamJob

Command = Callable[[SparkSession, Settings, argparse.Namespace], None]

STAGES = ("load", "normalize", "match", "clean", "topics", "keywords")
FEED_STREAMS = {
    "trends": feeds.TrendSnapshot,
    "videos": feeds.VideoSnapshot,
    "news-volume": feeds.NewsVolume,
}
REVIEW_STREAMS = {"reviews": reviews.ReviewUpsert, "place-match": reviews.PlaceMatch}
PLAIN_STREAMS = {
    "crawl": CrawlLoad,
    "followups": feeds.StoryFollowups,
    "bursts": reviews.ReviewBursts,
}
STREAMS = ("news", "topic-daily", *FEED_STREAMS, *REVIEW_STREAMS, *PLAIN_STREAMS)

JSON_LINES_HELP = (
    "no JSON value spans lines, so that files of any size can be split among tasks"
)
FOLDER_HELP = {
    "archive": "folder of archived Parquet tables",
    "crawl": "folder of crawled JSON files",
    "landing": "folder in which the input files land",
    "sheets": "folder of the dashboard's sheets",
    "tables": "folder of the stored tables",
    "words": "folder with the word tables: topic_lexicon, stop_words, term_vectors and lemma_forms",
    "history": "CSV export of a news sheet, from which a new history starts",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name in QUERIES:
            print(f"{name:32}{purpose(name)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    settings = Settings.from_toml(options.settings) if options.settings else Settings()
    spark = SparkSession.getActiveSession() or build_session(options.master)
    with scratch_scope(spark):
        options.run(spark, settings, options)


def rebuild(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Rebuild every place and review table from crawled files."""
    words = Archive(spark, options.words)
    tables = ReviewTables(spark, options.tables, settings.reviews)
    tables.rebuild(
        options.crawl,
        build_topic_scorer(words, settings),
        build_keyword_extractor(words, settings),
        options.json_lines,
    )


def stage(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run one stage of the rebuild from the stored tables."""
    tables = ReviewTables(spark, options.tables, settings.reviews)
    match options.name:
        case "load":
            tables.load(
                _require_option(options, "crawl"),
                reset=not options.append,
                json_lines=options.json_lines,
            )
        case "normalize":
            tables.normalize()
        case "match":
            tables.match()
        case "clean":
            tables.clean()
        case "topics":
            tables.score_topics(
                build_topic_scorer(
                    Archive(spark, _require_option(options, "words")), settings
                )
            )
        case "keywords":
            tables.extract_keywords(
                build_keyword_extractor(
                    Archive(spark, _require_option(options, "words")), settings
                )
            )


def merge(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Merge a new delivery of crawled files into the stored tables."""
    words = Archive(spark, options.words)
    tables = ReviewTables(spark, options.tables, settings.reviews)
    scorer = build_topic_scorer(words, settings)
    extractor = build_keyword_extractor(words, settings)
    merge_delivery(tables, options.crawl, scorer, extractor, options.json_lines)


def views(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Show the stored tables as views in the session's catalog, which follow every later write."""
    ReviewTables(spark, options.tables, settings.reviews).create_views(options.database)


def superseded(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Print the folders that no table uses any more, for a retention job to remove while no job is running."""
    for table in find_tables(spark, options.tables):
        for folder in table.unused_folders():
            print(folder)


def refresh(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish the search-interest, news and video sheets, then the stamp."""
    dashboard = Dashboard(spark, options.sheets, settings.feeds, incremental=True)
    if options.history and not dashboard.news.exists():
        dashboard.import_news(options.history)
    dashboard.refresh(options.landing, options.run_time or datetime.now(UTC))


def stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Keep a table current while files land. Started again, the job resumes."""
    _create_stream_job(spark, settings, options).run(
        options.landing, options.files_per_batch, options.every
    )


def query(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run a ready-made query over an archive."""
    if settings != Settings():
        raise SystemExit(
            "ready-made queries use the default settings; call the library's functions to change them"
        )
    result = QUERIES[options.name](spark, options.archive)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Put an archive's crawl files, place documents and polls back into a landing folder."""
    archive = Archive(spark, options.archive)
    replay.replay_crawl(archive, f"{options.landing}/crawl")
    replay.replay_documents(archive, f"{options.landing}/documents")
    replay.replay_polls(archive, f"{options.landing}/feeds")


def _create_stream_job(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> StreamJob:
    name, root = options.name, options.tables
    if name == "news":
        history = (
            read_exported_sheet(spark, options.history) if options.history else None
        )
        return feeds.NewsUpsert(spark, root, settings.feeds, history)
    if name == "topic-daily":
        scorer = build_topic_scorer(
            Archive(spark, _require_option(options, "words")), settings
        )
        return reviews.TopicDaily(spark, root, scorer, settings.reviews)
    if name in FEED_STREAMS:
        return FEED_STREAMS[name](spark, root, settings.feeds)
    if name in REVIEW_STREAMS:
        return REVIEW_STREAMS[name](spark, root, settings.reviews)
    return PLAIN_STREAMS[name](spark, root)


def _require_option(options: argparse.Namespace, option: str) -> str:
    value = getattr(options, option)
    if value is None:
        raise SystemExit(f"{options.command} {options.name} needs --{option}")
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stallwatch",
        description="Place-review analytics and media monitoring on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local[*]"
    )
    parser.add_argument(
        "--settings", help="TOML file that overrides the default settings"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Command, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}",
                required=name in required,
                metavar="PATH",
                help=FOLDER_HELP[name],
            )
        return command

    command = add(rebuild, ["crawl", "tables", "words"])
    command.add_argument("--json-lines", action="store_true", help=JSON_LINES_HELP)

    command = add(stage, ["tables"], ["crawl", "words"])
    command.add_argument("name", choices=STAGES)
    command.add_argument(
        "--append",
        action="store_true",
        help="load in addition to the rows of the raw table",
    )
    command.add_argument("--json-lines", action="store_true", help=JSON_LINES_HELP)

    command = add(merge, ["crawl", "tables", "words"])
    command.add_argument("--json-lines", action="store_true", help=JSON_LINES_HELP)

    command = add(views, ["tables"])
    command.add_argument(
        "--database",
        required=True,
        help="the database in which the views are created or replaced",
    )

    command = add(refresh, ["landing", "sheets"], ["history"])
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time for the stamp, in UTC; by default now",
    )

    command = add(stream, ["landing", "tables"], ["history", "words"])
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' instead of catching up once",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )

    command = add(query, ["archive"])
    command.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="a name that the list command shows",
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="new Parquet folder for the result; by default it is shown",
    )

    add(superseded, ["tables"])
    add(backfill, ["archive", "landing"])
    commands.add_parser("list", help="Show the ready-made queries.")
    return parser
