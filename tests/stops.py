"""Fault injection that fails a job after a table's rows are written but before they are published."""

from contextlib import contextmanager
from unittest.mock import patch

from stallwatch.sources import files


class Stop(Exception):
    """Simulates the job being killed."""


@contextmanager
def stop_before_publishing(table: str):
    """Raise `Stop` on any attempt to publish a version of `table` while the context is active."""
    original_publish = files.publish_text

    def publish_or_raise(spark, path, text):
        if f"/{table}/_versions/" in path:
            raise Stop(path)
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_raise):
        yield
