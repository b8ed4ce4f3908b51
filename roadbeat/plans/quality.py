"""Data quality reports for the feed and the alerts."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import alert_quality, feed_quality
from roadbeat.sources.dataset import read_table, read_tables


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's schema: field names, JSON types and frequencies."""
    return feed_quality.profile_feed_fields(read_table(spark, data_dir, "feed_lines"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's feed that exceed the live alert TTL."""
    return feed_quality.find_feed_outages(
        read_table(spark, data_dir, "archived_snapshots")
    )


def message_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure snapshot arrival lag and out-of-order delay per topic and hour."""
    return feed_quality.message_lag_report(
        read_table(spark, data_dir, "topic_messages")
    )


def live_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records accepted and rejected by the live table, per topic and rejection reason."""
    return feed_quality.live_intake_report(
        read_table(spark, data_dir, "topic_messages")
    )


def daylight_saving_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's DST-aware local time alongside the standard time used for cleaning."""
    return feed_quality.daylight_saving_local_time(
        *read_tables(spark, data_dir, "observations", "cities")
    )


def coordinate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct alerts whose coordinates collide when served as 32-bit floats."""
    return alert_quality.find_coordinate_collisions(
        read_table(spark, data_dir, "stored_alerts")
    )


def cross_city_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts reported by two cities at the same time, which national totals would double-count."""
    return alert_quality.find_cross_city_duplicates(
        read_table(spark, data_dir, "observations")
    )


def misplaced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored alerts that are far from their city or closer to another city's centre."""
    return alert_quality.find_misplaced_alerts(
        *read_tables(spark, data_dir, "stored_alerts", "cities")
    )
