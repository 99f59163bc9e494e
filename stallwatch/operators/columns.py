"""Schema-agnostic column operators."""

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from stallwatch.functions.times import localize


def localize_timestamps(df: DataFrame, timezone: str) -> DataFrame:
    """Localize every TIMESTAMP_NTZ column to `timezone`, preserving wall-clock times."""
    ntz_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    )
    return df.withColumns(
        {name: localize(_quote_identifier(name), timezone) for name in ntz_columns}
    )


def header_name(column: str) -> str:
    """Convert a column name to its dashboard header, e.g. review_id to REVIEWID."""
    return column.replace("_", "").upper()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
