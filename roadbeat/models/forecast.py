"""Forecast next week's daily alert counts as a per-series level multiplied by weekly seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    weekday,
    when,
)

from roadbeat.workspace import materialise

# Pseudo-count, in alerts, for smoothing each type's weekly seasonality towards the global one.
PATTERN_PRIOR_ALERTS = 500


def forecast_daily_counts(
    type_counts: DataFrame,
    start: datetime.date,
    training_weeks: int = 4,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast daily counts per city and type from `start` onwards, training only on the preceding weeks.

    Each row has the `forecast`, the `actual` count (0 if missing) and the training mean as a `baseline`.
    """
    type_counts = materialise(type_counts)
    cutoff = lit(start)
    training_days = 7 * training_weeks
    training = type_counts.filter(
        col("date").between(date_sub(cutoff, training_days), date_sub(cutoff, 1))
    )
    training = training.withColumn("weekday", weekday("date"))

    # Cap outliers: a storm can triple a city's alerts for a day but does not predict the following week.
    mean = F.sum("count").over(Window.partitionBy("city", "type")) / training_days
    capped = training.withColumn(
        "calm", least("count", ceil(1.5 * mean + 3 * sqrt(mean)))
    )
    levels = capped.groupBy("city", "type").agg(
        (F.sum("count") / training_days).alias("baseline"),
        (F.sum("calm") / training_weeks).alias("per_week"),
    )

    forecast_dates = sequence(cutoff, date_add(cutoff, horizon_days - 1))
    return (
        levels.withColumn("date", explode(forecast_dates))
        .withColumn("weekday", weekday("date"))
        .join(_weekday_shares(capped), ["type", "weekday"])
        .join(type_counts, ["city", "type", "date"], "left")
        .select(
            "city",
            "type",
            "date",
            coalesce("count", lit(0)).alias("actual"),
            "baseline",
            _poisson_median(col("per_week") * col("share")).alias("forecast"),
        )
    )


def _weekday_shares(capped: DataFrame) -> DataFrame:
    """Return the smoothed `share` of each type's weekly alerts that falls on each weekday."""
    weekday_sums = (
        F.sum(when(col("weekday") == day, col("calm")).otherwise(0)) for day in range(7)
    )
    type_totals = capped.groupBy("type").agg(
        array(*weekday_sums).alias("week"), F.sum("calm").alias("of_type")
    )
    weekday_totals = type_totals.select(
        "type", "of_type", posexplode("week").alias("weekday", "alerts")
    )
    by_weekday = Window.partitionBy("weekday")
    global_share = F.sum("alerts").over(by_weekday) / F.sum("of_type").over(by_weekday)
    share = (col("alerts") + PATTERN_PRIOR_ALERTS * global_share) / (
        col("of_type") + PATTERN_PRIOR_ALERTS
    )
    return weekday_totals.select("type", "weekday", share.alias("share"))


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimises expected absolute error, using Choi's bound."""
    return floor(mean + 1 / 3).cast("double")
