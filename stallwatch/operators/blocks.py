"""Blocks of rows serialized as single binary values, for jobs that read each block many times."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_list

from stallwatch.sources.scratch import materialize

# Up to this many pairs per block, shuffling one copy per pair is cheaper than a nested-loop scan of all blocks.
MAX_SHUFFLED_PAIRS_PER_BLOCK = 2


def serialize_rows(table: pa.Table) -> pa.Array:
    """Serialize a table to Arrow IPC format and return it as a single-element binary array."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def deserialize_rows(serialized: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_rows`."""
    return pa.ipc.open_stream(serialized.as_buffer()).read_all()


def map_block_pairs(
    blocks: DataFrame,
    pairs: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each (`left`, `right`) pair of blocks (`block`, serialized `rows`).

    Both inputs should be materialized. A shuffle writes one copy of a block per pair, so with many pairs
    per block a nested-loop join rereads the blocks instead, keeping disk usage independent of the pair count.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_rows"], batch["right_rows"]):
                yield from compare(
                    deserialize_rows(left), deserialize_rows(right)
                ).to_batches()

    left, right = (
        blocks.select("block", "rows").toDF(side, f"{side}_rows")
        for side in ("left", "right")
    )
    num_blocks = blocks.count()
    if pairs.count() <= MAX_SHUFFLED_PAIRS_PER_BLOCK * num_blocks:
        joined = pairs.join(left, "left").join(right, "right")
    else:
        adjacency = pairs.groupBy("left").agg(collect_list("right").alias("partners"))
        left = materialize(left.repartition(num_blocks, "left").join(adjacency, "left"))
        joined = left.join(
            right.hint("shuffle_replicate_nl"), array_contains("partners", col("right"))
        )
    return joined.select("left_rows", "right_rows").mapInArrow(compare_batches, schema)
