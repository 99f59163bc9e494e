"""Remove passages that duplicate an earlier document, using De Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk
along edges. Only repeated edges matter, so the graph is built from runs of repeated windows.

A node is a junction if walks enter or leave it in more than one way. The graph does not branch between
junctions, so a walk containing one edge of such a path contains the whole path. Joining the walks with the
junctions therefore compacts them in one pass, regardless of path length (Minkin, Pham and Medvedev,
Bioinformatics 2017). Nodes are only hashes, so matches are verified against the words at each path's
location: a span is a duplicate if its words have the same SHA-256 digest as those at the source location.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    isnotnull,
    sort_array,
    struct,
    transform,
)

from stallwatch.llm.frames import row_key, with_lookup
from stallwatch.llm.repeated_windows import find_repeated_runs
from stallwatch.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    iter_chunks,
    split_text_batches,
)
from stallwatch.operators.joins import salted_join
from stallwatch.operators.matrices import list_parent_indices
from stallwatch.sources.scratch import materialize, scratch_scope

WALK_ID_BYTES = 16


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from `text` every run of `window` words that also appears in a document with a smaller ID.

    Adds `n_words` (before removal), `n_removed` and `spans`. A span covers the zero-based word range
    [`start`, `end`), which first occurs at word `source_start` of document `source_id`. Spans may overlap
    and are computed on the original input. Retained words keep their trailing whitespace.

    Texts shorter than the window and passages repeated only within one document are unchanged. Null text
    stays null. Rows with a null ID are not compared, and rows sharing an ID are not compared with each other.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")

    def remove_spans(spans: Column) -> Column:
        result = _cut_spans(col("text"), spans["start"], spans["end"])
        fields = (result[name].alias(name) for name in ("text", "n_words", "n_removed"))
        return struct(*fields, coalesce(spans, array()).alias("spans"))

    return with_lookup(
        docs, row_key(), _find_repeated_spans(docs, window), remove_spans
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    docs = docs.filter(isnotnull("doc_id")).select(col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        occurrences = materialize(
            _build_walks(
                docs.join(materialize(find_repeated_runs(docs, window)), "doc_id"),
                window,
            )
        )
        first_occurrence = F.min(struct(col("key.doc_id"), "start"))
        walks = materialize(
            occurrences.groupBy("walk").agg(
                first_occurrence.alias("origin"), first("text").alias("text")
            )
        )
        paths = materialize(
            _split_walks_into_paths(
                walks.join(_find_junction_offsets(walks, window), "walk", "left"),
                window,
            )
        )
        sources = paths.groupBy("path").agg(
            F.min(struct("doc_id", "start")).alias("source")
        )
        walk_paths = salted_join(
            paths.select("walk", "offset", "words", "path"),
            materialize(sources),
            ["path"],
        )
        walk_paths = walk_paths.groupBy("walk").agg(
            collect_list(struct("offset", "words", "source")).alias("paths")
        )
        doc_paths = salted_join(
            occurrences.drop("text"), materialize(walk_paths), ["walk"]
        )
        spans = transform(
            F.filter(
                "paths", lambda path: path["source"]["doc_id"] < col("key.doc_id")
            ),
            _path_to_span,
        )
        return persist_result(
            doc_paths.groupBy("key").agg(
                sort_array(flatten(collect_set(spans))).alias("spans")
            )
        )


def _path_to_span(path: Column) -> Column:
    start = col("start") + path["offset"]
    return struct(
        start.alias("start"),
        (start + path["words"]).alias("end"),
        path["source"]["doc_id"].alias("source_id"),
        path["source"]["start"].alias("source_start"),
    )


def _build_walks(docs: DataFrame, window: int) -> DataFrame:
    """Return (`key`, `start`, `walk`, `text`) for each repeated run, where `walk` is a content hash of its words."""

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, rows = TokenizedTexts(batch["text"]), list_parent_indices(
                batch["starts"]
            )
            starts = batch["starts"].flatten().to_numpy()
            # Texts with the same ID share their runs, so a run may extend past the end of one of them.
            ends = np.minimum(
                starts + batch["counts"].flatten().to_numpy() + window - 1,
                words.counts[rows],
            )
            rows, starts, ends = (
                column[ends - starts >= window] for column in (rows, starts, ends)
            )
            passages = map(
                words.passage, words.bounds[rows] + starts, words.bounds[rows] + ends
            )
            texts = [b" ".join(passage.split()) for passage in passages]
            walk_ids = [hashlib.sha256(text).digest()[:WALK_ID_BYTES] for text in texts]
            columns = [
                batch["key"].take(rows),
                starts,
                pa.array(walk_ids, pa.binary()),
                pa.array(texts, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "start", "walk", "text"])

    keyed_docs = docs.select(row_key().alias("key"), "text", "starts", "counts")
    return keyed_docs.mapInArrow(
        extract_walks,
        "key struct<doc_id long, version long>, start long, walk binary, text binary",
    )


def _find_junction_offsets(walks: DataFrame, window: int) -> DataFrame:
    """Return (`walk`, `junctions`) with the offsets, counted in edges, of the branching nodes along each walk."""

    def extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            starts, nodes = words.windows(hashes, window - 1)
            rows = words.owners[starts]
            ends = starts + window - 1
            prev_hashes = np.where(starts > words.bounds[rows], hashes[starts - 1], 0)
            next_hashes = np.where(
                ends < words.bounds[rows + 1], hashes.take(ends, mode="clip"), 0
            )
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64),
                    "way": (prev_hashes * GOLDEN_GAMMA + next_hashes).view(np.int64),
                    "walk": batch["walk"].take(rows),
                    "offset": starts - words.bounds[rows],
                }
            )

    nodes = walks.select("walk", "text").mapInArrow(
        extract_nodes, "node long, way long, walk binary, offset long"
    )
    branch_flags = nodes.groupBy("node").agg(
        (F.min("way") < F.max("way")).alias("branches")
    )
    # Both sides shuffle directly into the join, so AQE can split the skewed partition of a node shared by many walks.
    junction_nodes = nodes.join(
        materialize(branch_flags.filter("branches").select("node")), "node", "semi"
    )
    return junction_nodes.groupBy("walk").agg(collect_list("offset").alias("junctions"))


def _split_walks_into_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split walks at their junctions. `path` is the digest of the words located at `doc_id` and `start`."""

    def split_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, segments = TokenizedTexts(batch["text"]), []
            for row, junctions in enumerate(batch["junctions"].to_pylist()):
                boundaries = sorted(
                    {0, *(junctions or ()), int(words.counts[row]) - window + 1}
                )
                segments += [
                    (row, start, stop - start + window - 1)
                    for start, stop in pairwise(boundaries)
                ]
            rows, offsets, lengths = np.array(segments).T
            starts = words.bounds[rows] + offsets
            yield pa.record_batch(
                {
                    "walk": batch["walk"].take(rows),
                    "offset": offsets,
                    "words": lengths,
                    "path": [
                        hashlib.sha256(text).digest()
                        for text in map(words.passage, starts, starts + lengths)
                    ],
                    "doc_id": batch["doc_id"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + offsets,
                }
            )

    schema = (
        "walk binary, offset long, words long, path binary, doc_id long, start long"
    )
    return walks.select("walk", "text", "junctions", "origin.*").mapInArrow(
        split_walks, schema
    )


def _cut_spans(text: Column, starts: Column, ends: Column) -> Column:
    @arrow_udf("text string, n_words long, n_removed long")
    def cut_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for rows in iter_chunks(pc.binary_length(columns[0])):
                yield _cut_spans_batch(*(column[rows] for column in columns))

    return cut_spans(text, starts, ends)


def _cut_spans_batch(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    base = words.bounds[list_parent_indices(starts)]
    size = len(words.starts) + 1
    start_counts, end_counts = (
        np.bincount(base + bounds.flatten().to_numpy(), minlength=size)
        for bounds in (starts, ends)
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    rows = words.owners[removed_indices]
    mask_deltas = np.zeros(len(words.data) + 1, np.int8)
    mask_deltas[words.starts[removed_indices]] += 1
    removal_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1],
        words.offsets[rows + 1],
    )
    mask_deltas[removal_ends] -= 1
    retained_bytes = words.data[np.cumsum(mask_deltas[:-1], dtype=np.int8) == 0]
    removed_byte_counts = np.bincount(
        rows + 1, removal_ends - words.starts[removed_indices], len(texts) + 1
    ).astype(np.int64)
    offsets = (words.offsets - np.cumsum(removed_byte_counts)).astype(np.int32)
    deduped_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )
    columns = [
        pc.if_else(texts.is_valid(), deduped_texts, None),
        words.counts,
        np.bincount(rows, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
