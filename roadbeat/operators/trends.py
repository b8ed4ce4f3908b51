"""Time-series analysis of alerts per city.

The series are daily or hourly counts, so window partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    lit,
    median,
    row_number,
    size,
    try_divide,
    unix_date,
)

from roadbeat.functions.clock import is_weekend, weekday_name
from roadbeat.operators.counts import project_count_rows
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.workspace import materialise


def alert_timeline(alerts: DataFrame) -> DataFrame:
    """Number each city's alerts in time order and add `gap_s`, the seconds since the previous alert."""
    order_cols = ("time_stamp", "untyped", "type", "lat", "lng")
    projected = alerts.withColumn("untyped", col("type").isNull()).select(
        "city", *order_cols
    )
    numbered = with_row_numbers(
        range_partition_into_slices(projected, ("city", *order_cols)),
        ["city"],
        order_cols,
        previous="time_stamp",
    )
    gap = col("time_stamp") - col("previous_time_stamp")
    return numbered.select(
        "city", "position", "time_stamp", "type", "lat", "lng", gap.alias("gap_s")
    )


def weekday_hour_profile(alerts: DataFrame) -> DataFrame:
    """Compute the mean alert count per city, type, weekday and hour, and flag each weekday's peak hour.

    The mean only covers dates on which the city had at least one alert, so outages do not lower it.
    """
    counts = project_count_rows(alerts).groupBy("city", "type", "date", "hour").count()
    active_dates = collect_set("date").over(Window.partitionBy("city", "weekday"))
    hourly_totals = (
        counts.withColumn("weekday", weekday_name("date"))
        .withColumn("days", size(active_dates).cast("long"))
        .groupBy("city", "type", "weekday", "hour", "days")
        .agg(F.sum("count").alias("alerts"))
    )
    rank_window = Window.partitionBy("city", "type", "weekday").orderBy(
        desc("alerts"), "hour"
    )
    return hourly_totals.select(
        "city",
        "type",
        "weekday",
        "hour",
        "alerts",
        "days",
        (col("alerts") / col("days")).alias("mean_alerts"),
        (row_number().over(rank_window) == 1).alias("is_peak"),
    )


def daily_trend(type_counts: DataFrame) -> DataFrame:
    """Return daily counts with a seven-day moving average, week-over-week growth and a running total.

    The windows use date range frames rather than row frames, so a date without alerts counts as zero.
    """
    series_window = Window.partitionBy("city", "type").orderBy(unix_date("date"))
    total = F.sum("count")
    week_ago = coalesce(total.over(series_window.rangeBetween(-7, -7)), lit(0))
    return type_counts.select(
        "city",
        "type",
        "date",
        "count",
        (total.over(series_window.rangeBetween(-6, 0)) / 7).alias("week_mean"),
        week_ago.alias("week_ago"),
        try_divide(col("count") - week_ago, week_ago).alias("growth"),
        total.over(series_window).alias("running_total"),
    )


def daily_count_anomalies(type_counts: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the daily counts whose absolute robust z-score exceeds `threshold`.

    Working days and weekends are scored separately. The score uses the median and the median absolute
    deviation because the outliers being detected, such as storms, would skew a mean.
    """
    type_counts = materialise(type_counts)
    dates = type_counts.select("city", "date").distinct()
    types = type_counts.select("city", "type").distinct()
    zero_filled = (
        dates.join(types, "city")
        .join(type_counts, ["city", "type", "date"], "left")
        .fillna(0, "count")
    )
    series_window = Window.partitionBy("city", "type", "weekend")
    deviation = col("count") - col("typical")
    return (
        zero_filled.withColumn("weekend", is_weekend("date"))
        .withColumn("typical", median("count").over(series_window))
        .withColumn("spread", median(F.abs(deviation)).over(series_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(F.abs("score") > threshold)
        .drop("weekend")
    )
