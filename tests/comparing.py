"""Helpers for comparing Spark results with expected rows and DuckDB results, ignoring row order."""

import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch.sources.schemas import ARCHIVED_TABLES


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the archive's tables registered as views."""
    with duckdb.connect() as connection:
        for name in ARCHIVED_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return collect_sorted_rows(df.select(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match. Doubles use a tolerance because summation order affects rounding."""
    assert actual.columns == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right and not all(map(_is_close, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} against {len(expected_rows)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override the shared Spark session's configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def traffic(spark):
    """Yield a Counter populated on exit with the block's shuffle write (`shuffled`) and task result (`returned`) bytes."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(shuffled=stage.shuffleWriteBytes(), returned=stage.resultSize())


def _row_sort_key(row: tuple) -> list:
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
