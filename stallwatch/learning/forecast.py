"""One-week search interest forecasts based on each series' weekly seasonality and recent level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    row_number,
    try_divide,
    weekday,
    when,
)

from stallwatch.feeds.trends import SERIES_KEY
from stallwatch.functions.scores import clamp

SEASONAL_HALF_LIFE_POINTS = 42
LEVEL_HALF_LIFE_POINTS = 4

# When estimating the level, cap each day at this multiple of its weekday baseline to dampen spikes.
MAX_DEVIATION_FACTOR = 1.5


def backtest_forecast(
    points: DataFrame, horizon: int = 7, min_points: int = 42
) -> DataFrame:
    """Forecast each series' last `horizon` points from the earlier ones, returning forecasts and actuals.

    A forecast is the weekday's baseline interest, scaled by the ratio of recent values to their
    baselines. `last_known` is the naive benchmark. A series has one point per day, so window sizes
    are bounded by the date range. All windows share one shuffle.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    weekday_window = Window.partitionBy(*SERIES_KEY, "weekday")
    indexed = points.withColumns(
        {
            "age": row_number().over(series_window.orderBy(desc("trend_date")))
            - horizon,
            "length": count("*").over(series_window),
            "weekday": weekday("trend_date"),
        }
    ).filter(col("length") >= min_points)

    def decay_weight(half_life: float) -> Column:
        """Return a training point's exponential decay weight, or null for a held-out point so sums ignore it."""
        return when(col("age") > 0, F.pow(0.5, col("age") / half_life))

    seasonal_weight = decay_weight(SEASONAL_HALF_LIFE_POINTS)
    level_weight = decay_weight(LEVEL_HALF_LIFE_POINTS)
    interest = col("interest")
    baseline = col("usual")
    with_baseline = indexed.withColumn(
        "usual",
        try_divide(
            F.sum(seasonal_weight * interest).over(weekday_window),
            F.sum(seasonal_weight).over(weekday_window),
        ),
    )
    capped = least(interest, MAX_DEVIATION_FACTOR * baseline)
    fitted = with_baseline.withColumns(
        {
            "level": try_divide(
                F.sum(level_weight * capped).over(series_window),
                F.sum(level_weight * baseline).over(series_window),
            ),
            "last_known": F.max(when(col("age") == 1, interest)).over(series_window),
        }
    )
    forecast = clamp(coalesce(baseline * col("level"), "last_known"), 0, 100).alias(
        "forecast"
    )
    return fitted.filter(col("age") <= 0).select(
        *SERIES_KEY, "trend_date", "interest", "last_known", forecast
    )
