"""Monitor topics for city feeds that are stale or send only malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from roadbeat.functions.clock import LIVE_TTL_S
from roadbeat.operators.decoding import parse_snapshots
from roadbeat.operators.time_ranges import TimeRanges
from roadbeat.schemas import MESSAGE_KEY
from roadbeat.sources.table import MicroBatch, TableLayout
from roadbeat.streaming.job import StreamJob


class FeedHealth(StreamJob):
    """Maintains one status row for every topic and every known city.

    Redeliveries are deduplicated against `ledger`, a log of processed messages. Duplicates share the
    original's arrival time, so each batch is checked only against entries in its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        cities: DataFrame,
        stale_after_s: int = LIVE_TTL_S,
    ):
        super().__init__(spark, job_dir)
        self.status = self.table("status", TableLayout(key=("topic",)))
        self.ledger = self.table("ledger", TableLayout(order=("arrived",)))
        self._cities = cities
        self._silent_after_s = stale_after_s

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Update the status table with the batch's new messages, then record them as processed."""
        if self.ledger.holds(batch):
            return
        is_valid = col("alert_count").isNotNull().alias("is_good")
        parsed_df = parse_snapshots(batch_df, "payload").select(
            *MESSAGE_KEY, "arrived_at", is_valid
        )
        messages = parsed_df.distinct().withColumn(
            "arrived", unix_seconds("arrived_at")
        )
        if self.ledger.exists():
            arrival_ranges = TimeRanges.of(
                batch_df.select(unix_seconds("arrived_at").alias("arrived")), "arrived"
            )
            processed_df = self.ledger.read().filter(arrival_ranges.hold("arrived"))
            messages = messages.join(processed_df, list(MESSAGE_KEY), "left_anti")
        with self.ledger.staging(messages, batch) as staged_df:
            self.status.replace(self._status_after(staged_df), batch)

    def result(self) -> DataFrame:
        """Return each topic's message counts, last valid message time and staleness flag."""
        return self.status.read().drop("last_at")

    def _status_after(self, messages: DataFrame) -> DataFrame:
        stats_df = messages.select(
            "topic",
            lit(1).alias("messages"),
            col("is_good").cast("int").alias("good_messages"),
            when(col("is_good"), col("arrived_at")).alias("last_good_at"),
            col("arrived_at").alias("last_at"),
        )
        if self.status.exists():
            stats_df = stats_df.unionByName(
                self.status.read().select(*stats_df.columns)
            )
        latest_arrival = stats_df.agg(F.max("last_at")).scalar()
        is_fresh = col("last_good_at") > timestamp_micros(
            unix_micros(latest_arrival) - self._silent_after_s * 1_000_000
        )
        cities = self._cities.select(
            col("city").alias("topic"), lit(True).alias("known")
        )
        return (
            stats_df.unionByName(cities, allowMissingColumns=True)
            .groupBy("topic")
            .agg(
                (count("known") > 0).alias("known"),
                *(
                    coalesce(F.sum(name), lit(0)).alias(name)
                    for name in ("messages", "good_messages")
                ),
                *(F.max(name).alias(name) for name in ("last_good_at", "last_at")),
            )
            .withColumn("silent", ~is_fresh.eqNullSafe(True))
        )
