"""Small synthetic test corpora and shared pure-Python reference implementations."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tu sha vé or in dö qua bel".split()
FUNCTION_WORDS = "the of and to a in is".split()
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = "key value row line number count label features words cell _row0 _KEY0 _value0 _fields0 a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\n\nx\n",
    "no break space",
    "鸡饭 🍚 É́ ▁ \0",
    "y" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    def generate_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return [generate_word() for _ in range(num_words)]


def generate_prose(rng: random.Random, num_sentences: int = 10) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randrange(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_junk_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randrange(60, 150))
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$", "%%%"]) for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(words[:1] * len(words)),
        ]
    )


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, DOCS_SCHEMA, list(rows))


def add_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a sentinel string column for each name in `CONFLICTING_COLUMN_NAMES` and `output_columns`."""
    return docs_df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    table = result_df.toArrow()
    assert {
        value for name in CONFLICTING_COLUMN_NAMES for value in table[name].to_pylist()
    } == {"mine"}


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement).arrow())
