"""Versioned tables that can be overwritten from their own data without affecting concurrent readers.

Overwriting a Parquet directory deletes it first: a job reading that directory fails, and an interrupted
write loses the table. Instead, Spark writes each change to a new directory, and the write is committed
by publishing a numbered manifest that lists the table's current directories:

    place/_versions/0000000001.json     {"parts": ["rows-9f3c..."], "schema": ...}
    place/rows-9f3c.../part-00000-....parquet

The listed directories hold fully merged rows as plain Parquet, regardless of which job wrote them. Nothing
is ever deleted. A retention job can remove `unused_folders` while no job reads or writes them, but must
keep the manifests. A table supports one writer at a time; if two writes overlap, the later commit fails.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwatch.sources import files

log = logging.getLogger(__name__)


class MicroBatch(NamedTuple):
    """Identifier of a streaming write, committed with the data so that replays can be detected."""

    stream: str
    number: int


class Table:
    """A versioned Parquet table at `path`.

    If `schema` (DDL) is given, every write is projected and cast to those columns. `headers` overrides
    the stored column names, for consumers that expect different names from those the library uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        headers: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.headers = headers

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 before the first commit."""
        # Streams create too many manifests to list. Versions are contiguous, so binary search finds the latest.
        upper_bound = 1
        while self.has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                key=lambda version: not self.has_version(version),
            )
            - 1
        )

    def has_version(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return files.exists(self.spark, self._manifest_path(version))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.has_version(0)

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        last_batch_id = self._latest()["batches"].get(batch.stream, -1)
        if batch.number < last_batch_id:
            raise ValueError(
                f"{batch} does not continue {self.path}; has the stream's checkpoint been lost?"
            )
        return batch.number == last_batch_id

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given version (default: latest). Later writes don't affect the result."""
        manifest = self._manifest(self.version() if version is None else version)
        return self._read_parts(manifest, manifest["parts"])

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [f"{self.path}/{part}" for part in self._latest()["parts"]]

    def unused_folders(self) -> list[str]:
        """Return the directories that belong only to older versions or uncommitted writes."""
        used = set(self._latest()["parts"])
        partly_used = {part.partition("/")[0] for part in used} - used
        names = {
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith("rows-")
        }
        for name in partly_used:
            children = files.list_child_names(self.spark, f"{self.path}/{name}")
            names.update(f"{name}/{child}" for child in children if "=" in child)
        return sorted(f"{self.path}/{name}" for name in names - used - partly_used)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        manifest = self._latest()
        part, schema = self._write_part(df)
        self._publish(manifest, [part], schema)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append `df`, which must match the table's schema."""
        manifest = self._latest()
        part, schema = self._write_part(df)
        if manifest["parts"]:
            self._check_columns(manifest, schema)
        self._publish(manifest, [*manifest["parts"], part], schema, batch)

    def create_view(self, name: str) -> None:
        """Register the table as a view in the session catalog. Later writes refresh it unless it has been dropped."""
        manifest = self._manifest(self.version())
        self._point_view(name, manifest["parts"])
        if name not in manifest["views"]:
            self._write_manifest(
                {
                    **manifest,
                    "version": manifest["version"] + 1,
                    "views": [*manifest["views"], name],
                }
            )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        stored = df.to(self.schema) if self.schema else df
        return stored.toDF(*self.headers) if self.headers else stored

    def _write_part(self, df: DataFrame) -> tuple[str, StructType]:
        stored = self._as_stored(df)
        part = self._new_part()
        self._save(stored, f"{self.path}/{part}")
        return part, stored.schema

    @staticmethod
    def _new_part() -> str:
        return f"rows-{uuid.uuid4().hex}"

    def _read_parts(self, manifest: dict, parts: Sequence[str]) -> DataFrame:
        stored = self._load(
            [f"{self.path}/{part}" for part in parts],
            StructType.fromJson(manifest["schema"]),
        )
        return stored.toDF(*self.schema.names) if self.headers else stored

    def _check_columns(self, manifest: dict, schema: StructType) -> None:
        stored_schema = StructType.fromJson(manifest["schema"])
        if stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.path} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )

    def _latest(self) -> dict:
        version = self.version()
        return (
            self._manifest(version)
            if version >= 0
            else {"version": -1, "parts": [], "batches": {}, "views": []}
        )

    def _manifest(self, version: int) -> dict:
        if version < 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        return {"version": version, "batches": {}, "views": [], **manifest}

    def _publish(
        self,
        base_manifest: dict,
        parts: list[str],
        schema: StructType,
        batch: MicroBatch | None = None,
        **layout: int,
    ) -> None:
        self._write_manifest(
            {
                "version": base_manifest["version"] + 1,
                "parts": parts,
                "schema": schema.jsonValue(),
                "batches": base_manifest["batches"] | dict([batch] if batch else []),
                "views": base_manifest["views"],
                **layout,
            }
        )
        for name in filter(self.spark.catalog.tableExists, base_manifest["views"]):
            self._point_view(name, parts)

    def _write_manifest(self, manifest: dict) -> None:
        files.publish_text(
            self.spark, self._manifest_path(manifest["version"]), json.dumps(manifest)
        )
        log.info("published version %d of %s", manifest["version"], self.path)

    def _point_view(self, name: str, parts: list[str]) -> None:
        escaped_path = re.sub(
            r"[][{}*?\\]", r"\\\g<0>", files.qualify_path(self.spark, self.path)
        ).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{escaped_path}/{{{','.join(parts)}}}`"
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


def find_tables(spark: SparkSession, root: str) -> list[Table]:
    """Recursively find the tables under `root`, skipping streaming checkpoint directories."""
    if Table(spark, root).exists():
        return [Table(spark, root)]
    children = (
        f"{root}/{name}"
        for name in files.list_child_names(spark, root)
        if not name.startswith("_")
    )
    return [table for child in children for table in find_tables(spark, child)]
