"""Build the cleaned table from the archive and merge new snapshots into it."""

from contextlib import nullcontext

from pyspark.sql import DataFrame

from roadbeat.jobs.serving import follow_merge
from roadbeat.operators.cleaning import split_cleaned_and_rejected
from roadbeat.operators.merging import (
    find_alert_upserts,
    find_colocated_alerts,
    apply_alert_upserts,
)
from roadbeat.schemas import ALERT_KEY
from roadbeat.sources.stores import cleaned_table, write_alerts
from roadbeat.sources.table import MicroBatch, Table
from roadbeat.workspace import materialise


def clean_history(
    snapshots: DataFrame,
    cities: DataFrame,
    alerts_path: str,
    quarantine_path: str,
    daylight_saving: bool = False,
) -> Table:
    """Clean archived snapshots into a new table, and quarantine invalid snapshots and alerts.

    Fails fast with `FileExistsError` if `alerts_path` is already in use.
    """
    table = cleaned_table(snapshots.sparkSession, alerts_path)
    table.require_absent()
    alerts, rejects = split_cleaned_and_rejected(snapshots, cities, daylight_saving)
    _quarantine_rejects(rejects, quarantine_path)
    write_alerts(alerts, alerts_path)
    return table


def merge_snapshots(
    snapshots: DataFrame,
    cities: DataFrame,
    alerts: Table,
    quarantine_path: str,
    daylight_saving: bool = False,
    serving_folder: str | None = None,
) -> DataFrame:
    """Merge snapshots into the cleaned table. An incoming record replaces an existing one only if it is earlier.

    Returns the upserts from `find_alert_upserts`. If there are any, the table is rewritten with one row
    per alert. It is committed last, so an interrupted merge can be retried and still sync the tables in
    `serving_folder`. A merge with no new data writes nothing.
    """
    candidates, rejects = split_cleaned_and_rejected(snapshots, cities, daylight_saving)
    existing = alerts.read()
    time_cols = ["seen_at", "time_stamp"]
    colocated = materialise(
        find_colocated_alerts(
            candidates, existing.select(*ALERT_KEY, "subtype", *time_cols)
        )
    )
    upserts = materialise(find_alert_upserts(candidates, colocated, time_cols))
    _quarantine_rejects(rejects, quarantine_path)
    if upserts.isEmpty():
        write_context = nullcontext(existing)
    else:
        write_context = alerts.replacing(
            apply_alert_upserts(existing, colocated, upserts), in_ranges=True
        )
    with write_context as merged:
        if serving_folder is not None:
            follow_merge(
                upserts,
                colocated,
                merged,
                serving_folder,
                MicroBatch("merge", alerts.version()),
            )
    return upserts


def _quarantine_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected rows not yet quarantined. `exceptAll` keeps reruns idempotent without losing duplicates."""
    quarantine = Table(rejects.sparkSession, path)
    if quarantine.exists():
        rejects = materialise(rejects.exceptAll(quarantine.read()))
        if rejects.isEmpty():
            return
    quarantine.append(rejects)
