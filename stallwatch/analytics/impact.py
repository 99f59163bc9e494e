"""Impact of an event (the export ban by default) on ratings and prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    median,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from stallwatch.functions.scores import valid_rating
from stallwatch.functions.times import timestamp_ntz_literal
from stallwatch.settings import EVENT_START


def periods(event_date: date = EVENT_START) -> dict[str, Column]:
    """Return predicates for reviews published 'before' `event_date` and on or 'after' it. Null for undated reviews."""
    is_before = col("published_date") < timestamp_ntz_literal(event_date)
    return {"before": is_before, "after": ~is_before}


def estimate_rating_effect(
    places: DataFrame, reviews: DataFrame, event_date: date = EVENT_START
) -> DataFrame:
    """Estimate the rating change of matched places relative to all other places, per country.

    Uses difference-in-differences. Each place rated in both periods is compared with itself and weighted
    equally, so neither new places nor one heavily reviewed place can drive the `effect`. An effect
    below about twice its `standard_error` is not statistically significant.
    """
    mean_before, mean_after = (
        avg(when(in_period, valid_rating()))
        for in_period in periods(event_date).values()
    )
    changes = (
        reviews.groupBy("place_id")
        .agg((mean_after - mean_before).alias("change"))
        .filter(isnotnull("change"))
    )
    matched_change = when(col("matched"), col("change"))
    control_change = when(~col("matched"), col("change"))
    variances = [
        try_divide(var_samp(change), count(change))
        for change in (matched_change, control_change)
    ]
    return (
        changes.join(places.select("place_id", "country_code", "matched"), "place_id")
        .groupBy("country_code")
        .agg(
            count(matched_change).alias("matched_places"),
            count(control_change).alias("control_places"),
            avg(matched_change).alias("matched_change"),
            avg(control_change).alias("control_change"),
            (avg(matched_change) - avg(control_change)).alias("effect"),
            sqrt(variances[0] + variances[1]).alias("standard_error"),
        )
    )


def compute_price_changes(
    places: DataFrame, reviews_with_prices: DataFrame, event_date: date = EVENT_START
) -> DataFrame:
    """Compute each matched place's median quoted price in both periods. Expects the output of `mark_prices`.

    Only places with quotes in both periods are returned. The medians are exact, and their memory use
    depends on the number of distinct prices rather than the number of quotes.
    """
    quotes = reviews_with_prices.select(
        "place_id", "published_date", explode("prices").alias("price")
    )
    price_by_period = {
        period: when(in_period, col("price"))
        for period, in_period in periods(event_date).items()
    }
    price_stats = quotes.groupBy("place_id").agg(
        *(
            count(price).alias(f"quotes_{period}")
            for period, price in price_by_period.items()
        ),
        *(
            median(price).alias(f"price_{period}")
            for period, price in price_by_period.items()
        ),
    )
    matched_prices = (
        places.filter("matched")
        .select("place_id", "title")
        .join(price_stats.dropna(), "place_id")
    )
    return matched_prices.withColumn(
        "relative_change", col("price_after") / col("price_before") - 1
    )
