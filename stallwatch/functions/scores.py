"""Column expressions for star ratings and computed scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

from stallwatch.functions import ColumnOrName, as_column


def is_rated() -> Column:
    """Return whether `stars` is within the site's rating scale of 1 to 5."""
    return col("stars").between(1, 5)


def valid_rating() -> Column:
    """Return `stars` if it is in range, otherwise null so that aggregates ignore it."""
    return when(is_rated(), col("stars"))


def rating_sums() -> list[Column]:
    """Return the `ratings` and `star_sum` aggregates, which, unlike a mean, can be re-aggregated."""
    return [
        count(valid_rating()).alias("ratings"),
        coalesce(F.sum(valid_rating()), lit(0)).alias("star_sum"),
    ]


def mean_rating_from_sums() -> Column:
    """Aggregate the `rating_sums` columns into `mean_stars`, or null if there are no ratings."""
    return try_divide(F.sum("star_sum"), F.sum("ratings")).alias("mean_stars")


def is_negative_rating() -> Column:
    """Return whether the review has 1 or 2 stars."""
    return col("stars").between(1, 2)


def rating_sentiment() -> Column:
    """Classify a valid rating as 'negative', 'neutral' or 'positive'."""
    return (
        when(is_negative_rating(), "negative")
        .when(col("stars") == 3, "neutral")
        .when(is_rated(), "positive")
    )


def comparable(score: ColumnOrName) -> Column:
    """Return a sort key with nine-decimal precision, so floating-point summation order does not affect ranking."""
    return rint(as_column(score) * 1e9)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to the inclusive range [low, high], preserving nulls."""
    value = as_column(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
