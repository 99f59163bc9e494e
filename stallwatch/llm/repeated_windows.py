"""Find candidate duplicate word windows (n-grams) in a corpus without creating a Spark row per window.

Windows are shuffled as packed blocks of (key, document, position) records, about six bytes per record after
compression. They are first bucketed by hash to co-locate identical windows, and the duplicates are then
shuffled back by document. The short hashes allow a few false positives but no false negatives, and all
occurrences of a window get the same result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from stallwatch.llm.words import (
    TokenizedTexts,
    mix64,
    duplicate_masks,
    split_text_batches,
)
from stallwatch.operators.matrices import to_list_array

TEXT_BYTES_PER_BUCKET = 4 * 2**20
TEXT_BYTES_PER_CHUNK = 2 * 2**20
MAX_FAN_OUT = 1024
BLOCK_SCHEMA = "bucket int, block binary"
# The high 32 bits of a key hold the window's destination bucket. The low 32 bits hold a fingerprint of its
# words, or 0 once it has been flagged as a duplicate.
WINDOW_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])


@dataclass(frozen=True)
class Router:
    """Routes windows to buckets by radix partitioning, with one shuffle per digit of the bucket ID.

    If every task wrote to every bucket, blocks would shrink to a single window on a large corpus.
    """

    base: int
    digits: int

    @classmethod
    def to_at_least(cls, buckets: int) -> "Router":
        """Create a router for at least `buckets` buckets, using the fewest shuffles that `MAX_FAN_OUT` allows."""
        digits = max(1, math.ceil(math.log2(buckets) / math.log2(MAX_FAN_OUT)))
        return cls(math.ceil(buckets ** (1 / digits)), digits)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each 64-bit hash."""
        return (hashes >> 32) % self.base**self.digits

    def send(
        self, windows: np.ndarray, source_bucket: int, digit: int
    ) -> pa.RecordBatch:
        """Pack windows by next-hop bucket: `source_bucket` with one digit taken from each window's destination."""
        stride = self.base**digit
        targets = (windows["key"] >> 32).astype(np.int64)
        return _pack_windows(
            windows,
            source_bucket
            + (targets // stride % self.base - source_bucket // stride % self.base)
            * stride,
        )

    def relay(
        self,
        buckets: GroupedData,
        transform: Callable[[np.ndarray], np.ndarray],
        digit: int,
    ) -> DataFrame:
        """Apply `transform` to the windows in each bucket and route the results to the next hop."""

        def route_bucket(blocks: pa.Table) -> pa.Table:
            return pa.table(
                self.send(
                    transform(_unpack_windows(blocks)),
                    blocks["bucket"][0].as_py(),
                    digit,
                )
            )

        return buckets.applyInArrow(route_bucket, BLOCK_SCHEMA)

    def sift(self, windows: np.ndarray, more_to_meet: bool = True) -> np.ndarray:
        """Return duplicate windows rekeyed by document, plus one window per key if more comparison stages follow.

        Each task forwards a frequent window for comparison only once, which avoids bucket skew.
        """
        is_duplicate, is_representative = duplicate_masks(
            np.ascontiguousarray(windows["key"])
        )
        is_flagged = windows["key"].astype(np.uint32) == 0
        duplicates = windows.compress(is_duplicate | is_flagged)
        duplicates["key"] = (
            self.bucket_of(mix64(duplicates["doc_id"].astype(np.uint64))) << 32
        )
        return (
            np.concatenate(
                [windows.compress(is_representative & ~is_flagged), duplicates]
            )
            if more_to_meet
            else duplicates
        )


def find_repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return the maximal runs of consecutive candidate duplicate windows as (`doc_id`, `starts`, `counts`).

    `docs` must be materialized and have IDs, so that a retried task splits it into the same chunks.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    router = Router.to_at_least(
        num_partitions * math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET / num_partitions)
    )

    def build_window_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TEXT_BYTES_PER_CHUNK):
            words = TokenizedTexts(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            window_starts, hashes = words.windows(words.hashes(), window)
            row_indices = words.owners[window_starts]
            windows = np.empty(len(window_starts), WINDOW_DTYPE)
            windows["key"] = router.bucket_of(hashes) << 32 | hashes.astype(np.uint32)
            windows["doc_id"], windows["position"] = (
                doc_ids[row_indices],
                window_starts - words.bounds[row_indices],
            )
            source_bucket = router.bucket_of(
                mix64(doc_ids[:1].astype(np.uint64))
            ).item()
            yield router.send(router.sift(windows), source_bucket, 0)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(num_partitions, "bucket").groupBy("bucket")

    hash_stages = [(digit, router.sift) for digit in range(1, router.digits)]
    doc_stages = [(digit, np.asarray) for digit in range(1, router.digits)]
    blocks = docs.select("doc_id", "text").mapInArrow(build_window_blocks, BLOCK_SCHEMA)
    for digit, transform in [
        *hash_stages,
        (0, partial(router.sift, more_to_meet=False)),
        *doc_stages,
    ]:
        blocks = router.relay(group_by_bucket(blocks), transform, digit)
    return group_by_bucket(blocks).applyInArrow(
        _extract_repeated_runs, "doc_id long, starts array<long>, counts array<long>"
    )


def _extract_repeated_runs(blocks: pa.Table) -> pa.Table:
    windows = _unpack_windows(blocks)
    doc_ids, doc_indices = np.unique(windows["doc_id"], return_inverse=True)
    packed_positions = np.sort(doc_indices << 32 | windows["position"])
    is_gap = np.diff(packed_positions) > 1
    run_starts = packed_positions[np.append(True, is_gap)]
    run_ends = packed_positions[np.append(is_gap, True)]
    runs_per_doc = np.bincount(run_starts >> 32)
    starts = to_list_array(run_starts & (2**32 - 1), runs_per_doc)
    counts = to_list_array(run_ends - run_starts + 1, runs_per_doc)
    return pa.table({"doc_id": doc_ids, "starts": starts, "counts": counts})


def _pack_windows(windows: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize windows into one block per bucket, transposing records into byte planes for better compression."""
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    rows = (
        windows.view(np.uint8)
        .reshape(-1, WINDOW_DTYPE.itemsize)
        .take(sorted_keys & (2**32 - 1), axis=0)
    )
    starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1))
    blocks = [
        rows[start:end].T.tobytes() for start, end in pairwise([*starts, len(rows)])
    ]
    bucket_ids = pa.array(sorted_keys[starts] >> 32, pa.int32())
    return pa.record_batch(
        {"bucket": bucket_ids, "block": pa.array(blocks, pa.binary())}
    )


def _unpack_windows(blocks: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(WINDOW_DTYPE.itemsize, -1)
        for block in blocks["block"].to_pylist()
    ]
    return (
        np.ascontiguousarray(np.concatenate(planes, axis=1).T)
        .view(WINDOW_DTYPE)
        .ravel()
    )
