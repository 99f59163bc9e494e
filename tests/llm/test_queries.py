"""Test the predefined queries and the corpus pipeline on the sample tables."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, crc32, when

import corpus_pipeline
from stallwatch.llm import pieces, queries, sql
from stallwatch.sources.files import list_child_names
from stallwatch.sources.scratch import materialize, get_scratch_root
from tests.builders import make_dataframe
from tests.comparing import assert_results_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_junk_text,
    generate_prose,
    run_sql,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXACT_MATCH_QUERIES = {
    queries.quality_verdicts: sql.QUALITY_BASE_COUNTS,
    queries.repeated_span_removals: sql.REPEATED_SPAN_REMOVALS,
    queries.document_duplicate_groups: sql.DOCUMENT_DUPLICATE_GROUPS,
    queries.embedding_duplicate_groups: sql.EMBEDDING_DUPLICATE_GROUPS,
}
CLASSIFIERS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_query_matches_reference_sql(spark, data_root, query):
    expected = run_sql(data_root / "sf0.01", EXACT_MATCH_QUERIES[query])
    assert_results_equal(
        query(spark, str(data_root / "sf0.01")).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_classifier_has_high_per_class_recall_on_held_out_data(
    spark, data_root, query, label
):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out_df = (
        query(spark, f"{data_root}/sf0.1").where("held_out").join(labels_df, "doc_id")
    )
    recalls = collect_sorted_rows(
        held_out_df.groupBy(label).agg(
            avg((col("predicted") == col(label)).cast("int"))
        )
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_classifier_has_no_leakage_from_held_out_labels_or_metadata(
    spark, data_root, tmp_path, query, label
):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col(label)
    ).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert_results_equal(
        query(spark, str(tmp_path)), query(spark, f"{data_root}/sf0.01")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeated_lines,
        queries.texts_with_surrogates,
        queries.mixture_selection,
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert materialize(query(spark, f"{data_root}/sf0.001")).count() > 0
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    originals = [generate_prose(rng, 20).replace("\n", " ") for _ in range(120)]
    texts = [
        *(
            f"{text}\nAll rights reserved, page {i % 10}."
            for i, text in enumerate(originals)
        ),
        *originals[:20],
        *(f"{text} Read more." for text in originals[20:40]),
        *(generate_junk_text(rng) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    documents = [
        (doc_id, text, "en", "hot" if doc_id % 4 else None, 0)
        for doc_id, text in enumerate(texts)
    ]
    make_dataframe(spark, DOCUMENTS_SCHEMA, documents + documents[:30]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scratch_dir = f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}"
    initial_dir_count = len(list_child_names(spark, scratch_dir))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = collect_sorted_rows(
        encoded_df.select(
            "doc_id", pieces.decode("piece_ids", pieces.load_vocabulary()), "n_chars"
        )
    )
    doc_ids = [doc_id for doc_id, _, _ in rows]
    assert (
        len(set(doc_ids)) == len(doc_ids)
        and 40 < len(doc_ids) < 80
        and max(doc_ids) < 120
    )
    assert sum(doc_id % 4 == 0 for doc_id in doc_ids) / len(doc_ids) > 0.25
    expected = [texts[0], *originals[1:]]
    assert rows == [
        (doc_id, expected[doc_id], len(expected[doc_id])) for doc_id in doc_ids
    ]
    assert len(list_child_names(spark, scratch_dir)) == initial_dir_count + 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, stage):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_prose(rng, 3000),
        *(generate_prose(rng) for _ in range(20)),
    ]
    documents = [
        (i if i % 7 else None, text, rng.choice(["en", None]), None, None)
        for i, text in enumerate(texts, 1)
    ]
    docs_df = materialize(
        add_conflicting_columns(
            make_dataframe(spark, DOCUMENTS_SCHEMA, documents * 2),
            "kept",
            "n_lines_removed",
            "n_tokens",
        )
    )
    with ThreadPoolExecutor() as pool:
        result_df, empty_result_df = pool.map(
            lambda df: materialize(stage(spark, df, "")), [docs_df, docs_df.limit(0)]
        )
    assert_conflicting_columns_preserved(result_df)
    assert empty_result_df.isEmpty() and empty_result_df.columns == result_df.columns
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode_pieces
