"""Column expressions for wall-clock timestamps (timestamp_ntz), all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    extract,
    floor,
    hour,
    lit,
    make_timestamp_ltz,
    minute,
    month,
    substring_index,
    trunc,
    when,
    year,
)

from stallwatch.functions import ColumnOrName, as_column

# yyyy-MM-ddTHH:mm:ssZ with optional milliseconds. Year 0000 is not a valid calendar year.
ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z\z"
EPOCH = date(1970, 1, 1)


def parse_reading(text: ColumnOrName) -> Column:
    """The clock reading in an ISO time such as 2022-06-01T17:30:00.123Z; null for any other text."""
    text = as_column(text)
    return when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp_ntz literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def localize(clock: ColumnOrName, time_zone: str) -> Column:
    """Convert a wall-clock timestamp in `time_zone` to an instant, using the UTC offset in effect at that time."""
    seconds = extract(lit("SECOND"), clock)
    return make_timestamp_ltz(
        year(clock),
        month(clock),
        day(clock),
        hour(clock),
        minute(clock),
        seconds,
        lit(time_zone),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("bigint")


def micros_since_epoch(clock: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(clock) - timestamp_ntz_literal(EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def timestamp_ntz_from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to timestamp_ntz."""
    return timestamp_ntz_literal(EPOCH) + micros * lit(timedelta(microseconds=1))


def time_bucket(clock: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(
        seconds_between(timestamp_ntz_literal(date.min), clock) / bucket_seconds
    )


def day_of(clock: ColumnOrName) -> Column:
    """Return the date of the timestamp."""
    return as_column(clock).cast("date")


def week_of(clock: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day_of(clock), "week")


def month_of(clock: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(clock), "month")


def format_date(clock: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return day_of(clock).cast("string")


def format_datetime(clock: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(as_column(clock).cast("string"), ".", 1)
