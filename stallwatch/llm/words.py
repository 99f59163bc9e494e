"""Vectorized tokenization and word hashing with NumPy, operating directly on Arrow buffers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20
ROW_OVERHEAD_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_chunks(sizes: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to about `chunk_size`. Rows are never split."""
    if len(sizes):
        chunk_ids = (
            np.cumsum(
                sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
            )
            // chunk_size
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        ):
            yield slice(start, end)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `chunk_size` bytes of `text`."""
    for batch in batches:
        for chunk in iter_chunks(pc.binary_length(batch["text"]), chunk_size):
            yield batch[chunk]


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `func` on about 1 MiB of text at a time to limit memory use."""

    @arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(pc.binary_length(texts)):
                yield func(texts[chunk])

    return apply_in_chunks


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_integers(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read a little-endian integer of one to eight bytes at each start offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data), "<u8", padded, strides=1)
    return strided_view[starts] & (
        np.uint64(2**64 - 1) >> (64 - 8 * sizes).astype(np.uint64)
    )


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all occurrences of duplicated keys, and one occurrence of each distinct key."""
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    distinct_mask = np.ones(len(keys), bool)
    distinct_mask[order[duplicate_positions + 1]] = False
    duplicate_mask = ~distinct_mask
    duplicate_mask[order[duplicate_positions]] = True
    return duplicate_mask, distinct_mask


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` contains the words from
    `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffers(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(
            read_integers(self.data, self.starts, np.minimum(sizes, 8))
        ) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            block_counts = (sizes[long_words] - 1) // 8
            block_starts = np.cumsum(block_counts) - block_counts
            word_idx = np.repeat(long_words, block_counts)
            offsets = 8 * (
                np.arange(len(word_idx)) - np.repeat(block_starts, block_counts) + 1
            )
            values = read_integers(
                self.data,
                self.starts[word_idx] + offsets,
                np.minimum(sizes[word_idx] - offsets, 8),
            )
            hashes[long_words] += np.add.reduceat(
                mix64(values + offsets.astype(np.uint64) * GOLDEN_GAMMA), block_starts
            )
        return mix64(hashes)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of `size` words. N-grams never span texts."""
        num_windows = max(len(hashes) - size + 1, 0)
        window_hashes = hashes[:num_windows].copy()
        for shift in range(1, size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += hashes[shift : shift + num_windows]
        window_starts = np.flatnonzero(
            self.owners[:num_windows] == self.owners[size - 1 :]
        )
        return window_starts, mix64(window_hashes[window_starts])

    def passage(self, start: int, end: int) -> bytes:
        """Return the bytes from word `start` to word `end` (exclusive), including the whitespace between words."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()
