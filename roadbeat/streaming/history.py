"""Incremental updates of the cleaned table and the daily counts.

An alert's earliest observation can arrive arbitrarily late, but its location is fixed. Each job therefore
partitions its first-seen state by area and compares a batch with the matching partitions only. History is
never reprocessed, and only changed rows are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor

from roadbeat.jobs.serving import refresh_counts
from roadbeat.operators.cleaning import (
    first_local_times,
    split_cleaned_and_rejected,
    filter_mappable,
)
from roadbeat.operators.counts import count_by_type
from roadbeat.operators.merging import find_alert_upserts
from roadbeat.schemas import ALERT_KEY
from roadbeat.sources.stores import cleaned_table, serving_table
from roadbeat.sources.table import MicroBatch, TableLayout, Table
from roadbeat.streaming.job import StreamJob
from roadbeat.workspace import materialise

# Side length of a square area, giving a few partitions per city. Smaller areas would mean more files per batch.
AREA_DEGREES = 0.5

_AREA_LAYOUT = TableLayout(key=ALERT_KEY, folders=("area",), order=("lat", "lng"))
_DEDUPE_ORDER = ("seen_at", "subtype", "numofthumbsup")


def read_matching_areas(first_seen: Table, alerts: DataFrame) -> DataFrame:
    """Read the area partitions that `alerts` fall in. The collect is bounded by the number of areas worldwide."""
    return first_seen.read(
        area=[
            row.area for row in _with_area(alerts).select("area").distinct().collect()
        ]
    )


def _with_area(alerts: DataFrame) -> DataFrame:
    lat_index, lng_index = (
        floor((col(name) + 180) / AREA_DEGREES).cast("string")
        for name in ("lat", "lng")
    )
    return alerts.withColumn("area", concat_ws("_", lat_index, lng_index))


class CleanAlerts(StreamJob):
    """Merge a stream of archived snapshots into the cleaned table, which a batch job may have initialised."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        alerts_path: str | None = None,
        daylight_saving: bool = False,
    ):
        super().__init__(spark, folder)
        self.alerts = cleaned_table(spark, alerts_path or f"{folder}/alerts")
        self.first_seen = self.table("first_seen", _AREA_LAYOUT)
        self.quarantine = self.table("quarantine")
        self._cities = cities
        self._daylight_saving = daylight_saving

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the batch's new alerts and any observations that supersede a stored row."""
        alerts, rejected = split_cleaned_and_rejected(
            df, self._cities, self._daylight_saving
        )
        self.quarantine.append(rejected, batch)
        if not self.alerts.exists():
            self.alerts.upsert(alerts, batch)
        elif not self.alerts.holds(batch):
            self._merge(alerts, batch)

    def result(self) -> DataFrame:
        """Return the cleaned table."""
        return self.alerts.read()

    def _merge(self, alerts: DataFrame, batch: MicroBatch) -> None:
        """Upsert changed alerts. `first_seen` records the table version it mirrors and is rebuilt when stale."""

        def to_first_seen(df: DataFrame) -> DataFrame:
            return _with_area(filter_mappable(df).select(*ALERT_KEY, *_DEDUPE_ORDER))

        if not self.first_seen.holds(self._alerts_version()):
            self.first_seen.replace(
                to_first_seen(self.alerts.read()), self._alerts_version()
            )
        upserts = materialise(
            find_alert_upserts(
                alerts, read_matching_areas(self.first_seen, alerts), _DEDUPE_ORDER
            )
        )
        self.alerts.upsert(upserts.drop("replaced"), batch)
        self.first_seen.upsert(to_first_seen(upserts), self._alerts_version())

    def _alerts_version(self) -> MicroBatch:
        return MicroBatch("alerts", self.alerts.version())


class DailyCounts(StreamJob):
    """Maintain `date_and_type` from a stream of observations, counting each alert on its first-seen date."""

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.counts = serving_table(spark, folder, "date_and_type")
        self.first_seen = self.table("first_seen", _AREA_LAYOUT)
        self._cities = cities

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Count new alerts, and correct the counts when late data moves an alert to an earlier date.

        `first_seen` is committed last, so a replay after an earlier failure computes the same changes.
        """
        if self.first_seen.holds(batch):
            return
        alerts = first_local_times(filter_mappable(df), self._cities)
        has_history = self.first_seen.exists()
        if has_history:
            alerts = find_alert_upserts(
                alerts,
                read_matching_areas(self.first_seen, filter_mappable(df)),
                ["time_stamp"],
            )
        with self.first_seen.staging(_with_area(alerts), batch) as upserts:
            if has_history:
                refresh_counts(upserts, self.counts, batch)
            else:
                self.counts.upsert(count_by_type(upserts), batch)

    def result(self) -> DataFrame:
        """Return the number of alerts per date, type and city."""
        return self.counts.read()
