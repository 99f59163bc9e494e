"""Tables that support upserts by key, rewriting only the affected buckets."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from stallwatch.operators.lookups import replace_rows_by_key
from stallwatch.sources import files
from stallwatch.sources.scratch import materialize
from stallwatch.sources.tables import MicroBatch, Table

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 256 * 2**20


class KeyedTable(Table):
    """A table that is hash-partitioned by `keys` on update. Only buckets with updated keys are rewritten.

    `replace` and `append` write unpartitioned folders, which count as one bucket. Once the buckets
    grow beyond twice `BUCKET_BYTES`, the next update repartitions the whole table into more buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        headers: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, headers)
        self.keys = list(keys)

    def read_buckets(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the given keys hash to. `keys` must be materialized."""
        manifest = self._manifest(self.version())
        return self._read_parts(manifest, self._touched_parts(manifest, keys))

    def fold(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Upsert `rows`, using `combine` to reduce each key's new and existing rows to its final rows."""

        def apply_update(existing_df: DataFrame | None) -> DataFrame:
            return combine(
                rows
                if existing_df is None
                else existing_df.unionByName(rows, allowMissingColumns=True)
            )

        manifest = self._latest()
        rows = materialize(rows) if "buckets" in manifest else rows
        self._update(manifest, rows, apply_update, batch)

    def put(
        self, keys: DataFrame, rows: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Replace the rows matching `keys` with `rows`. `keys` must be materialized and cover every key in `rows`."""

        def apply_update(existing_df: DataFrame | None) -> DataFrame:
            return (
                rows
                if existing_df is None
                else replace_rows_by_key(
                    existing_df,
                    keys.select(self.keys),
                    rows.select(existing_df.columns),
                )
            )

        self._update(self._latest(), keys, apply_update, batch)

    def _update(
        self,
        before: dict,
        keys: DataFrame,
        apply_update: Callable[[DataFrame | None], DataFrame],
        batch: MicroBatch | None,
    ) -> None:
        affected_parts = self._touched_parts(before, keys)
        bucket_count = before.get("buckets", 1)
        if self._size_in_buckets(affected_parts) > 2 * min(
            len(affected_parts), bucket_count
        ):
            required_buckets = self._size_in_buckets(before["parts"])
            if required_buckets > 2 * bucket_count:
                affected_parts = before["parts"]
                bucket_count = required_buckets
        updated_df = apply_update(
            self._read_parts(before, affected_parts) if before["parts"] else None
        )
        if bucket_count == 1:
            part, schema = self._write_part(updated_df)
            self._publish(before, [part], schema, batch)
            return
        output_df = self._as_stored(updated_df)
        unchanged_parts = sorted(set(before["parts"]) - set(affected_parts))
        if unchanged_parts:
            self._check_columns(before, output_df.schema)
        parts = [*unchanged_parts, *self._write_buckets(output_df, bucket_count)] or [
            self._write_part(updated_df.limit(0))[0]
        ]
        self._publish(before, parts, output_df.schema, batch, buckets=bucket_count)

    def _touched_parts(self, manifest: dict, keys: DataFrame) -> list[str]:
        if "buckets" not in manifest:
            return manifest["parts"]
        key_schema = (
            self._read_parts(manifest, manifest["parts"][:1]).select(self.keys).schema
        )
        bucket_ids = (
            keys.to(key_schema)
            .select(_bucket(self.keys, manifest["buckets"]))
            .distinct()
            .collect()
        )
        partition_names = {
            f"{BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
        }
        return [
            part
            for part in manifest["parts"]
            if part.rpartition("/")[2] in partition_names
        ]

    def _write_buckets(self, df: DataFrame, buckets: int) -> list[str]:
        headers_by_column = (
            dict(zip(self.schema.names, self.headers)) if self.headers else {}
        )
        bucketed_df = df.withColumn(
            BUCKET_COLUMN,
            _bucket([headers_by_column.get(key, key) for key in self.keys], buckets),
        )
        part = self._new_part()
        bucketed_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(f"{self.path}/{part}")
        child_names = files.list_child_names(self.spark, f"{self.path}/{part}")
        return [
            f"{part}/{name}" for name in child_names if name.startswith(BUCKET_COLUMN)
        ]

    def _size_in_buckets(self, parts: Sequence[str]) -> int:
        return math.ceil(
            sum(files.total_bytes(self.spark, f"{self.path}/{part}") for part in parts)
            / BUCKET_BYTES
        )


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(buckets))
