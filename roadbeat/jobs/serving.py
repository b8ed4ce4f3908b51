"""Load and incrementally update the three serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadbeat.functions.clock import epoch_to_date
from roadbeat.operators.counts import count_by_subtype, count_by_type, type_totals
from roadbeat.operators.hotspots import hotspot_points
from roadbeat.operators.merging import (
    COUNT_KEY,
    compute_count_changes,
    compute_count_deltas,
    affected_count_keys,
)
from roadbeat.schemas import ALERT_KEY
from roadbeat.session import meanwhile
from roadbeat.sources.stores import serving_table
from roadbeat.sources.table import DELETED_COLUMN, MicroBatch, Table, compute_changes
from roadbeat.workspace import materialise

SERVING_TABLE_BUILDERS = {
    "date_and_type": count_by_type,
    "date_and_city": count_by_subtype,
    "hotspots": hotspot_points,
}


def upsert_serving_table(alerts: DataFrame, folder: str, name: str) -> Table:
    """Upsert the serving table `name` from cleaned alerts, creating it if it does not exist.

    Rows with matching keys are overwritten and all others are preserved, so the load is idempotent.
    """
    table = serving_table(alerts.sparkSession, folder, name)
    table.upsert(SERVING_TABLE_BUILDERS[name](alerts), in_ranges=name == "hotspots")
    return table


def rebuild_serving_table(alerts: DataFrame, folder: str, name: str) -> Table:
    """Fully rebuild the serving table `name`, which also drops stale rows for alerts moved by a merge."""
    table = serving_table(alerts.sparkSession, folder, name)
    table.replace(SERVING_TABLE_BUILDERS[name](alerts), in_ranges=name == "hotspots")
    return table


def rebuild_all_serving_tables(alerts: DataFrame, folder: str) -> None:
    """Rebuild all three tables concurrently. Type counts are rolled up from the subtype counts."""
    with meanwhile(
        alerts.sparkSession, lambda: rebuild_serving_table(alerts, folder, "hotspots")
    ):
        subtype_counts = rebuild_serving_table(alerts, folder, "date_and_city").read()
        serving_table(alerts.sparkSession, folder, "date_and_type").replace(
            type_totals(subtype_counts)
        )


def follow_merge(
    changed_alerts: DataFrame,
    colocated_alerts: DataFrame,
    merged_alerts: DataFrame,
    folder: str,
    batch: MicroBatch,
) -> None:
    """Update each serving table in `folder` to match a rebuild from `merged_alerts`, writing only changed rows.

    Counts are diffed only for the (date, city, type) keys that a changed alert enters or leaves. Hotspots
    change only at the positions of changed alerts; `colocated_alerts` contains the alerts previously stored
    there, as returned by `find_colocated_alerts`. If a table has already committed `batch`, it was updated
    by an interrupted merge that may have used different snapshots, so the whole table is diffed.
    """
    affected_keys = materialise(affected_count_keys(changed_alerts))
    for name, build in SERVING_TABLE_BUILDERS.items():
        table = serving_table(merged_alerts.sparkSession, folder, name)
        if table.holds(batch):
            table.upsert(
                compute_changes(table.read(), build(merged_alerts), table.layout.key)
            )
        elif table.exists() and not affected_keys.isEmpty():
            if name == "hotspots":
                unchanged = colocated_alerts.join(
                    changed_alerts.filter(col("replaced").isNotNull()),
                    list(ALERT_KEY),
                    "left_anti",
                )
                before = build(colocated_alerts)
                after = build(
                    unchanged.unionByName(
                        changed_alerts.select(*colocated_alerts.columns)
                    )
                )
            else:
                counts = table.read(), build(merged_alerts)
                before, after = (
                    df.join(affected_keys, list(COUNT_KEY), "left_semi")
                    for df in counts
                )
            table.upsert(compute_changes(before, after, table.layout.key), batch)


def refresh_counts(
    changed_alerts: DataFrame, counts: Table, batch: MicroBatch | None = None
) -> DataFrame:
    """Incrementally update the `date_and_type` table from changed alerts, without recounting the history.

    Rows whose count drops to zero are deleted. Returns the old and new values of the changed counts,
    or an empty DataFrame if the table has already committed `batch`.
    """
    changes = compute_count_changes(counts.read(), compute_count_deltas(changed_alerts))
    if counts.holds(batch):
        return changes.limit(0)
    new_count = col("new_count")
    with counts.staging(
        changes.withColumns({"count": new_count, DELETED_COLUMN: new_count == 0}), batch
    ) as staged:
        return staged.select(*changes.columns)
