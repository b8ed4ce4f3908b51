"""Jobs that maintain the live table of currently active alerts from the topic stream.

The table holds only the keys seen within one TTL, so each batch overwrites it with a single new version.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc_nulls_last,
    floor,
    lit,
    timestamp_micros,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

from roadbeat.functions.clock import LIVE_TTL_S
from roadbeat.operators.live import (
    LIVE_COLUMNS,
    build_api_documents,
    summarise_documents,
    flatten_live_alerts,
    normalise_live_key,
)
from roadbeat.operators.relational import first_per_key
from roadbeat.schemas import LIVE_KEY, MESSAGE_COLUMNS, MESSAGE_KEY
from roadbeat.session import meanwhile
from roadbeat.sources.table import MicroBatch, TableLayout
from roadbeat.streaming.job import StreamJob
from roadbeat.workspace import cached

_MICROS_PER_SECOND = 1_000_000

# Clock skew tolerance: how far a snapshot's event time may be ahead of its arrival time.
MAX_CLOCK_LEAD_S = 60

# Sentinel `reason` for a snapshot with no alerts. It advances the clock and is not quarantined.
_HEARTBEAT = "heartbeat"

_REJECT_COLUMNS = (*MESSAGE_COLUMNS, "position", "reason", "alert")


class _LiveTableJob(StreamJob):
    """Base class for live table jobs. A row expires once the table's clock is one TTL past the row's `clock_us`."""

    # Columns that break ties, in descending order, between rows with the same key and `clock_us`.
    tie_breakers: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, ttl_s: int = LIVE_TTL_S):
        super().__init__(spark, folder)
        self.live = self.table("live", TableLayout(key=LIVE_KEY))
        self.quarantine = self.table("quarantine")
        self._ttl_us = ttl_s * _MICROS_PER_SECOND

    @abstractmethod
    def _flatten(self, messages: DataFrame) -> DataFrame:
        """Flatten messages into validated alerts with `clock_us` and `moves_clock` columns."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode and validate the messages, retaining the raw payload only for rejected alerts."""
        return self._flatten(stream).withColumn(
            "alert", when(col("reason").isNotNull(), col("alert"))
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Upsert valid alerts and evict expired ones. Quarantine writes and maintenance run concurrently."""
        with cached(df) as alerts:
            rejected = alerts.filter(col("reason") != _HEARTBEAT).select(
                *_REJECT_COLUMNS
            )
            with meanwhile(self.spark, lambda: self.quarantine.append(rejected, batch)):
                self._write_live_table(alerts, batch)

    def _write_live_table(self, alerts: DataFrame, batch: MicroBatch) -> None:
        batch_clock_us = alerts.filter("moves_clock").agg(F.max("clock_us")).first()[0]
        clock_us = max(batch_clock_us or 0, self.live.notes().get("clock_us", 0))
        order_cols = ["clock_us", *self.tie_breakers]
        candidates = normalise_live_key(alerts.filter(col("reason").isNull())).select(
            *dict.fromkeys([*LIVE_COLUMNS, *order_cols])
        )
        if self.live.exists():
            candidates = candidates.unionByName(self.live.read())
        latest = first_per_key(
            self._unexpired(candidates, clock_us),
            LIVE_KEY,
            list(map(desc_nulls_last, order_cols)),
        )
        self.live.replace(latest, batch, clock_us=clock_us)

    def active(self, now: float | None = None, city: str | None = None) -> DataFrame:
        """Return the live alerts, optionally for one city. Pass `now` to apply the TTL even if the stream is idle."""
        df = self.live.read(city=city)
        return (
            df if now is None else self._unexpired(df, int(now * _MICROS_PER_SECOND))
        ).select(*LIVE_COLUMNS)

    def _unexpired(self, df: DataFrame, clock_us: int) -> DataFrame:
        return df.filter(col("clock_us") > clock_us - self._ttl_us)


class LiveByArrival(_LiveTableJob):
    """Keep the latest row per key by arrival time. Each write resets the row's TTL, regardless of event time."""

    tie_breakers = (*MESSAGE_KEY, "position")

    def result(self) -> DataFrame:
        """Return the live alerts, each with the arrival time of the message that last updated it."""
        return self.live.read().select(
            *LIVE_COLUMNS, timestamp_micros("clock_us").alias("written_at")
        )

    def _flatten(self, messages: DataFrame) -> DataFrame:
        alerts = flatten_live_alerts(
            messages, when(array_size("alerts") == 0, _HEARTBEAT)
        )
        return alerts.withColumns(
            {"clock_us": unix_micros("arrived_at"), "moves_clock": lit(True)}
        )


class LiveApi(LiveByArrival):
    """Maintain the live table and publish each city's JSON and GeoJSON documents after every batch.

    All documents are replaced together, so expired alerts are removed even for cities that send no new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        ttl_s: int = LIVE_TTL_S,
    ):
        super().__init__(spark, folder, ttl_s)
        self.documents = self.table("documents", TableLayout(key=("route", "city")))
        self._cities = cities

    def result(self) -> DataFrame:
        """Return a summary of each published document."""
        return summarise_documents(self.documents.read())

    def _write_live_table(self, alerts: DataFrame, batch: MicroBatch) -> None:
        super()._write_live_table(alerts, batch)
        self.documents.replace(build_api_documents(self.active(), self._cities), batch)


class LiveByEventTime(_LiveTableJob):
    """Keep the latest row per key by event time, so replayed or late messages never restore or overwrite an alert."""

    tie_breakers = ("numofthumbsup",)

    def result(self) -> DataFrame:
        """Return the live alerts, each with the event time of the latest snapshot that contained it."""
        return self.live.read().select(
            *LIVE_COLUMNS, floor(col("clock_us") / _MICROS_PER_SECOND).alias("seen_at")
        )

    def _flatten(self, messages: DataFrame) -> DataFrame:
        seen_at = floor("time_stamp")
        # Reject future-dated snapshots, since a single one would expire every other alert.
        is_future = seen_at > unix_seconds("arrived_at") + MAX_CLOCK_LEAD_S
        reject_reason = when(seen_at.isNull() | (seen_at < 0), "bad_time").when(
            is_future, "future_time"
        )
        return flatten_live_alerts(messages, reject_reason).withColumns(
            {
                "clock_us": try_multiply(seen_at, lit(_MICROS_PER_SECOND)),
                "moves_clock": col("reason").isNull(),
            }
        )
