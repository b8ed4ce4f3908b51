"""Plans that clean archived snapshots into deduplicated alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadbeat.jobs.cleaning import clean_history, merge_snapshots
from roadbeat.jobs.history import HistoryBackfill
from roadbeat.operators.cleaning import dedupe_within_days, rejected_sightings
from roadbeat.operators.merging import with_utc_time
from roadbeat.schemas import ALERT_KEY
from roadbeat.sources.dataset import read_tables
from roadbeat.sources.stores import cleaned_table
from roadbeat.sources.table import Table
from roadbeat.workspace import create_work_folder


def clean_alert_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive into a new table with one row per alert, in local time, and return that table."""
    base_dir = output_dir or create_work_folder(spark, "clean")
    snapshots, cities = read_tables(spark, data_dir, "archived_snapshots", "cities")
    return clean_history(
        snapshots, cities, f"{base_dir}/alerts", f"{base_dir}/quarantine"
    ).read()


def quarantine_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid snapshots and alerts, and return them with the rejection reason."""
    quarantine = Table(spark, output_dir or create_work_folder(spark, "quarantine"))
    quarantine.replace(
        rejected_sightings(
            *read_tables(spark, data_dir, "archived_snapshots", "cities")
        )
    )
    return quarantine.read().select(
        "city", "archive_hour", "time_stamp", "position", "reason"
    )


def merge_new_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archive into the stored alerts and label each alert as added, replaced or kept."""
    base_dir = output_dir or create_work_folder(spark, "merge")
    stored, snapshots, cities = read_tables(
        spark, data_dir, "stored_alerts", "archived_snapshots", "cities"
    )
    # The initial copy of the stored alerts has no other readers, so it needs no grace period after the merge.
    table = cleaned_table(spark, f"{base_dir}/alerts", grace_s=0)
    if not table.exists():
        table.create(with_utc_time(stored, cities))
    upserts = merge_snapshots(snapshots, cities, table, f"{base_dir}/quarantine")
    change_type = when(col("replaced").isNull(), "added").otherwise("replaced")
    return (
        table.read()
        .join(
            upserts.select(*ALERT_KEY, change_type.alias("change")),
            list(ALERT_KEY),
            "left",
        )
        .select(*ALERT_KEY, "subtype", "numofthumbsup", "time_stamp", "change")
        .fillna("kept", "change")
    )


def dedupe_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each alert's first observation per local day, preserving later incidents at the same location."""
    return dedupe_within_days(*read_tables(spark, data_dir, "observations", "cities"))


def feed_to_serving_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the serving tables from collector lines via topics, archive and cleaning, and return a summary."""
    lines, cities = read_tables(spark, data_dir, "feed_lines", "cities")
    backfill = HistoryBackfill(
        lines, cities, output_dir or create_work_folder(spark, "history")
    )
    backfill.run()
    return backfill.summary()
