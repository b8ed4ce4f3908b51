"""Plans that run a streaming job over an input table until all available data is processed.

Rerunning a plan with the same `output_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans.defaults import AS_OF
from roadbeat.sources.dataset import read_table, stream_table
from roadbeat.streaming.blockages import AccidentJamMatches
from roadbeat.streaming.health import FeedHealth
from roadbeat.streaming.history import CleanAlerts, DailyCounts
from roadbeat.streaming.lifecycle import AlertLifecycle
from roadbeat.streaming.live import LiveApi, LiveByArrival, LiveByEventTime
from roadbeat.streaming.windows import HourlyHotspots, SlidingActivity, SurgeAlarms
from roadbeat.workspace import create_work_folder


def stream_live_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the live table from the topics, with last-write-wins semantics and a 300-second TTL."""
    job = LiveByArrival(spark, output_dir or create_work_folder(spark, "live"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def topics_to_live_api(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the live table from the topics, publish each city's API documents, and return a summary of them."""
    job = LiveApi(
        spark,
        output_dir or create_work_folder(spark, "api"),
        read_table(spark, data_dir, "cities"),
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_live_by_event_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the live table by event time, so late messages never reactivate or overwrite an alert."""
    job = LiveByEventTime(spark, output_dir or create_work_folder(spark, "live"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each city's topic and flag those that are idle or deliver only invalid messages."""
    job = FeedHealth(
        spark,
        output_dir or create_work_folder(spark, "health"),
        read_table(spark, data_dir, "cities"),
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_clean_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cleaned table incrementally as hourly archive data arrives, without reprocessing history."""
    job = CleanAlerts(
        spark,
        output_dir or create_work_folder(spark, "clean"),
        read_table(spark, data_dir, "cities"),
    )
    return job.catch_up(stream_table(spark, data_dir, "archived_snapshots")).drop(
        "time_stamp", "weekday"
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily counts, reassigning an alert when a late-arriving observation has an earlier date."""
    job = DailyCounts(
        spark,
        output_dir or create_work_folder(spark, "counts"),
        read_table(spark, data_dir, "cities"),
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate activity per city and type over a 15-minute window that slides every five minutes."""
    job = SlidingActivity(spark, output_dir or create_work_folder(spark, "activity"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_hourly_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top three grid cells by activity for each city, type and hour."""
    job = HourlyHotspots(spark, output_dir or create_work_folder(spark, "hotspots"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_surge_alarms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alarm when a city's alert count for a type doubles relative to the past hour."""
    job = SurgeAlarms(spark, output_dir or create_work_folder(spark, "surges"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_alert_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: int = AS_OF,
) -> DataFrame:
    """Publish events when alerts appear on or expire from the live map, so clients can update without reloading."""
    job = AlertLifecycle(
        spark, output_dir or create_work_folder(spark, "lifecycle"), clock=as_of
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_accident_jam_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag an active accident as blocking traffic when a jam is observed nearby."""
    job = AccidentJamMatches(
        spark, output_dir or create_work_folder(spark, "blockages")
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))
