"""Join helpers with size-checked broadcasts and salting for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from stallwatch.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_BROADCAST_ROW = 48
MIN_ROWS_PER_SHARD = 20_000
KEY_SAMPLE_SHARE = 0.05
# Assumed row size. A DataFrame that fits in one shard cannot overload a task, however skewed, so it is not sampled.
BYTES_PER_SHARD_ROW = 500
GRID_SIDE_ROWS = 500


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether it is small enough to broadcast."""
    row_bytes = octet_length(to_json(struct("*"))) + BYTES_PER_BROADCAST_ROW
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if it fits; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


class SaltedRows:
    """The large side of one or more joins on `keys`, with each hot key salted into shards.

    A key is hot if it has more rows than the average shuffle partition. Hot keys therefore cannot
    outnumber partitions, so they are safe to collect and broadcast. They are detected by sampling,
    which affects only partitioning, never the join result. A row's shard is a hash of its values,
    so it is deterministic across task retries.

    Sampling scans `rows` a second time, so it should be materialized. If it is not, pass a
    materialized DataFrame with the same key distribution as `same_keys`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], same_keys: DataFrame | None = None
    ):
        self.keys = list(keys)
        self._hot_keys = _find_hot_keys(
            rows if same_keys is None else same_keys, self.keys
        )
        self._rows = rows
        if self._hot_keys is not None:
            salt = pmod(xxhash64(*rows.columns), col("_shards"))
            self._rows = self._with_shard_count(rows).select(
                *rows.columns, salt.alias("_shard")
            )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join, replicating each row of `other` to every shard of its key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a salted {how} join would repeat the rows of the other side"
            )
        if self._hot_keys is None:
            return self._rows.join(other, self.keys, how)
        salts = explode(sequence(lit(0), col("_shards") - 1))
        replicated = self._with_shard_count(other).select(
            *other.columns, salts.alias("_shard")
        )
        return self._rows.join(replicated, [*self.keys, "_shard"], how).drop("_shard")

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key", xxhash64(*self.keys))
        return hashed.join(broadcast(self._hot_keys), "_key", "left").fillna(
            {"_shards": 1}
        )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the materialized, possibly skewed `rows` to `other`, salting hot keys. See `SaltedRows`."""
    return SaltedRows(rows, keys).join(other, how)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized DataFrames that may both be skewed on the same key.

    Hot keys are detected by the product of their row counts. Each side is split into shards of about
    `GRID_SIDE_ROWS` rows, and each shard pair gets its own join key. Every row pair is produced exactly once.
    """
    keys = list(keys)

    def count_shards(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys).agg((F.count("*") / GRID_SIDE_ROWS).alias(f"{side}s"))

    hot_keys = (
        count_shards(left, "_row")
        .join(count_shards(right, "_column"), keys)
        .filter("_rows * _columns > 1")
    )
    hot_keys = materialize(hot_keys)
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys, num_partitions = broadcast_if_small(hot_keys), int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        num_shards, num_other_shards = (
            coalesce(ceil(f"{side}s"), lit(1)) for side in (salt_col, other)
        )
        salt = pmod(xxhash64(*df.columns), num_shards)
        other_salts = sequence(lit(0), num_other_shards - 1)
        salted = df.join(hot_keys, keys, "left").select(
            *df.columns, salt.alias(salt_col), explode(other_salts).alias(other)
        )
        # The inputs are small relative to the output, so AQE must not coalesce their partitions.
        return salted.repartition(num_partitions, *keys, "_row", "_column")

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return each hot key's hash (`_key`) and shard count (`_shards`), targeting half an average partition each."""
    spark = rows.sparkSession
    if _input_size_bytes(rows) <= MIN_ROWS_PER_SHARD * BYTES_PER_SHARD_ROW:
        return None
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_sample_count = MIN_ROWS_PER_SHARD * KEY_SAMPLE_SHARE
    sample = rows.sample(KEY_SAMPLE_SHARE, seed=0).select(xxhash64(*keys).alias("_key"))
    # The rollup adds the total sample count, under a null key, alongside the counts of the most frequent keys.
    top_keys = (
        sample.rollup("_key")
        .count()
        .filter(col("count") > min_sample_count)
        .orderBy(desc("count"))
    )
    counts = dict(top_keys.limit(num_partitions + 1).collect())
    skew_threshold = max(min_sample_count, counts.pop(None, 0) / num_partitions)
    shards = {
        key: math.ceil(2 * count / skew_threshold)
        for key, count in counts.items()
        if count > skew_threshold
    }
    if not shards:
        return None
    return spark.sql(
        f"VALUES {', '.join(f'({key}L, {count}L)' for key, count in shards.items())} AS t(_key, _shards)"
    )


def _input_size_bytes(df: DataFrame) -> float:
    """Return the total size of a DataFrame's input files, or infinity if it has a non-file source."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        (
            leaf.relation().sizeInBytes()
            if leaf.nodeName() == "LogicalRelation"
            else math.inf
        )
        for leaf in sources
    )
