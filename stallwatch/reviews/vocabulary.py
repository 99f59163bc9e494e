"""Look up word embeddings for the tokens in each text."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallwatch.functions.text import tokens
from stallwatch.operators.joins import salted_join
from stallwatch.operators.matrices import (
    from_matrix,
    list_parent_indices,
    list_sizes,
    row_dot_products,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from stallwatch.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 * 2**20
MAX_WORDS_PER_BLOCK = 2**19
MAX_ELEMENTS_PER_BLOCK = 2**27
ELEMENTS_PER_SLICE = 2**18


@dataclass
class TermBags:
    """The distinct in-vocabulary terms of each text in a batch, ordered by text and then by code point."""

    sizes: np.ndarray
    terms: pa.Array
    lemmas: pa.Array
    embeddings: np.ndarray
    encoded_texts: np.ndarray | None = None

    @cached_property
    def text_vectors(self) -> np.ndarray:
        """Each text's encoder output if provided, otherwise its mean term embedding (zero if it has no terms)."""
        if self.encoded_texts is not None:
            return self.encoded_texts
        has_terms = self.sizes > 0
        means = np.zeros((len(self.sizes), self.embeddings.shape[1]))
        offsets = (np.cumsum(self.sizes) - self.sizes)[has_terms]
        means[has_terms] = (
            np.add.reduceat(self.embeddings, offsets) / self.sizes[has_terms, None]
        )
        return means

    @cached_property
    def directions(self) -> np.ndarray:
        """The term embeddings normalized to unit length."""
        return normalize_rows(self.embeddings)

    @cached_property
    def relevance(self) -> np.ndarray:
        """The cosine similarity between each term and its text."""
        unit_text_vectors = np.repeat(
            normalize_rows(self.text_vectors), self.sizes, axis=0
        )
        return np.clip(row_dot_products(self.directions, unit_text_vectors), -1, 1)


class Vocabulary:
    """The terms in `term_vectors`, excluding `stop_words`.

    If its estimated size is at most `max_broadcast_bytes`, the vocabulary is broadcast and texts are
    processed without a shuffle. Otherwise, a join fetches the entries that each block of texts needs.
    """

    def __init__(
        self,
        term_vectors: DataFrame,
        stop_words: DataFrame,
        lemma_forms: DataFrame | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.term_vectors = term_vectors
        self.max_broadcast_bytes = max_broadcast_bytes
        entries_df = term_vectors.join(stop_words, "term", "anti")
        lemma = col("term")
        if lemma_forms is not None:
            entries_df = entries_df.join(
                lemma_forms.withColumnRenamed("form", "term"), "term", "left"
            )
            lemma = coalesce("lemma", "term")
        self.entries = entries_df.select("term", lemma.alias("lemma"), "embedding")

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self._size.width or 1

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """The entries as a broadcast Arrow struct array, or None if they exceed the broadcast threshold."""
        if (self._size.bytes or 0) > self.max_broadcast_bytes:
            return None
        return self.entries.sparkSession.sparkContext.broadcast(
            _to_struct_array(self.entries.toArrow())
        )

    def embeddings_of(self, words: Sequence[str]) -> np.ndarray:
        """Return one embedding per word in a short list, including stop words. Unknown words get a zero vector."""
        embeddings_by_term = dict(
            self.term_vectors.where(col("term").isin(*words))
            .select("term", "embedding")
            .collect()
        )
        return np.array(
            [embeddings_by_term.get(word, np.zeros(self.width)) for word in words]
        )

    def text_vectors(self, texts_df: DataFrame) -> DataFrame:
        """Replace `processed` with its in-vocabulary term count (`terms`) and mean embedding (`vector`)."""

        def embed(bags: TermBags) -> list[pa.Array]:
            return [pa.array(bags.sizes), from_matrix(bags.text_vectors)]

        return self.map_texts(texts_df, embed, "terms bigint, vector array<double>")

    def map_texts(
        self,
        texts_df: DataFrame,
        compute: Callable[[TermBags], Sequence[pa.Array]],
        output_ddl: str,
    ) -> DataFrame:
        """Apply `compute` to each batch of texts, replacing `processed` with the columns in `output_ddl`.

        If a `text_vector` column is present, it is used as the text embedding and is also dropped.
        """
        passthrough_schema = texts_df.drop("processed", "text_vector").schema
        schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
        tokenized_df = texts_df.withColumn(
            "words", sort_array(array_distinct(tokens("processed")))
        ).drop("processed")
        broadcast_entries = self.broadcast
        embedding_dim = self.width

        def process_batches(
            batches: Iterator[pa.RecordBatch], entries: pa.StructArray
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice, bags in _iter_term_bags(batch, entries, embedding_dim):
                    yield pa.record_batch(
                        [
                            *batch_slice.select(passthrough_schema.names).columns,
                            *compute(bags),
                        ],
                        names=schema.names,
                    )

        def process_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                process_batches(block.to_batches(), _to_struct_array(entries))
            )

        if broadcast_entries is not None:
            return tokenized_df.mapInArrow(
                lambda batches: process_batches(batches, broadcast_entries.value),
                schema,
            )
        return self._blocks_with_entries(tokenized_df).applyInArrow(
            process_block, schema
        )

    @cached_property
    def _size(self) -> Row:
        embedding_dim = size("embedding")
        entry_bytes = 8 * embedding_dim + 2 * octet_length("term")
        return self.term_vectors.agg(
            F.max(embedding_dim).alias("width"), F.sum(entry_bytes).alias("bytes")
        ).first()

    def _blocks_with_entries(self, tokenized_df: DataFrame) -> PandasCogroupedOps:
        """Hash texts into blocks of bounded word count and cogroup each block with the entries it needs.

        Each embedding is shuffled once per block that contains its term, rather than once per text.
        """
        tokenized_df = materialize(tokenized_df)
        total_words = (
            tokenized_df.agg(F.sum(greatest(array_size("words"), lit(1)))).first()[0]
            or 1
        )
        block_count = math.ceil(
            total_words / min(MAX_WORDS_PER_BLOCK, MAX_ELEMENTS_PER_BLOCK // self.width)
        )
        blocks_df = tokenized_df.withColumn(
            "_block", pmod(xxhash64(*tokenized_df.columns), lit(block_count))
        )
        block_terms_df = materialize(
            blocks_df.select("_block", explode("words").alias("term")).distinct()
        )
        return blocks_df.groupBy("_block").cogroup(
            salted_join(block_terms_df, self.entries, ["term"]).groupBy("_block")
        )


def _to_struct_array(table: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _iter_term_bags(
    batch: pa.RecordBatch, entries: pa.StructArray, embedding_dim: int
) -> Iterator[tuple[pa.RecordBatch, TermBags]]:
    """Yield slices of whole texts with their term bags, sized so that a slice's embeddings fit in a CPU cache."""
    term_indices = _lookup_term_indices(batch["words"], entries.field("term"))
    slice_ids = (
        np.cumsum(list_sizes(term_indices)) * embedding_dim // ELEMENTS_PER_SLICE
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        batch_slice = batch.slice(start, length)
        slice_term_indices = term_indices.slice(start, length)
        matched_entries = entries.take(slice_term_indices.flatten())
        bags = TermBags(
            sizes=list_sizes(slice_term_indices),
            terms=matched_entries.field("term"),
            lemmas=matched_entries.field("lemma"),
            embeddings=to_matrix(matched_entries.field("embedding"), embedding_dim),
            encoded_texts=(
                to_matrix(batch_slice["text_vector"], embedding_dim)
                if "text_vector" in batch.schema.names
                else None
            ),
        )
        yield batch_slice, bags


def _lookup_term_indices(words: pa.ListArray, terms: pa.Array) -> pa.ListArray:
    """Return the indices in `terms` of each text's words, dropping out-of-vocabulary words."""
    indices = pc.index_in(words.flatten(), value_set=terms)
    in_vocabulary = indices.is_valid().to_numpy(zero_copy_only=False)
    return to_list_array(
        indices.drop_null(),
        np.bincount(list_parent_indices(words)[in_vocabulary], minlength=len(words)),
    )
