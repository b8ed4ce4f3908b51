"""Rankings, drill-downs and trends of the stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import counts, trends
from roadbeat.operators.counts import count_by_subtype, count_by_type
from roadbeat.sources.dataset import read_table


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by alert count for each date and type."""
    return counts.rank_cities(
        count_by_type(read_table(spark, data_dir, "stored_alerts"))
    )


def subtype_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's daily alerts by type, with the subtype counts nested under each type."""
    return counts.subtype_drilldown(
        count_by_subtype(read_table(spark, data_dir, "stored_alerts"))
    )


def count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert counts to each drill-down level, with each count's share of its parent total."""
    return counts.count_rollup(
        count_by_subtype(read_table(spark, data_dir, "stored_alerts"))
    )


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per city, date and hour, pivoted to one column per main type."""
    return counts.hourly_type_counts(read_table(spark, data_dir, "stored_alerts"))


def marker_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's daily alerts by marker category, which distinguishes roadworks and jam severities."""
    return counts.marker_category_counts(read_table(spark, data_dir, "stored_alerts"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the city, date, type and weekday filter options from the stored alerts."""
    return counts.filter_domains(
        count_by_type(read_table(spark, data_dir, "stored_alerts"))
    )


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each city's alerts in time order for pagination, with the time since the previous alert."""
    return trends.alert_timeline(read_table(spark, data_dir, "stored_alerts"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean alert count per city, type, weekday and hour, and flag the peak hour."""
    return trends.weekday_hour_profile(read_table(spark, data_dir, "stored_alerts"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts with a seven-day moving average, week-over-week growth and a running total."""
    return trends.daily_trend(
        count_by_type(read_table(spark, data_dir, "stored_alerts"))
    )


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually high or low daily counts per type, such as those caused by storms or collector failures."""
    return trends.daily_count_anomalies(
        count_by_type(read_table(spark, data_dir, "stored_alerts"))
    )
