"""A change feed recording when each alert appeared on the live map and when it expired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lag,
    lead,
    lit,
    unix_seconds,
    when,
)

from roadbeat.functions.clock import LIVE_TTL_S, period_start
from roadbeat.operators.live import to_live_sightings
from roadbeat.operators.relational import window_by
from roadbeat.schemas import LIVE_KEY
from roadbeat.streaming.windows import WindowedJob


class AlertLifecycle(WindowedJob):
    """Sessionise each alert's observations and store an 'appeared' and an 'expired' event per session.

    Expiry events are written in advance and retracted if the alert is seen again. `result` returns
    only events up to `clock` (the current time by default), so alerts expire even when the stream
    is idle.
    """

    result_key = (*LIVE_KEY, "event", "event_at")
    group = LIVE_KEY
    span_s = LIVE_TTL_S

    def __init__(self, spark: SparkSession, folder: str, clock: int | None = None):
        super().__init__(spark, folder)
        self._clock = clock

    def reduce(self, observations: DataFrame) -> DataFrame:
        """Keep only each alert's first and last timestamp per TTL-sized slot, as it cannot expire between them."""
        return (
            to_live_sightings(observations)
            .groupBy(period_start("seen_at", LIVE_TTL_S).alias("slot"), *LIVE_KEY)
            .agg(
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Emit an event at each session boundary. A gap of at least one TTL separates two sessions."""
        first_seen = col("first_seen")
        last_seen = col("last_seen")
        slots = facts.groupBy("slot", *LIVE_KEY).agg(
            F.min(first_seen).alias("first_seen"), F.max(last_seen).alias("last_seen")
        )
        alert_window = window_by(*LIVE_KEY).orderBy("slot")
        was_active = first_seen - lag(last_seen).over(alert_window) < LIVE_TTL_S
        stays_active = lead(first_seen).over(alert_window) - last_seen < LIVE_TTL_S
        events = slots.select(
            *LIVE_KEY,
            when(~was_active.eqNullSafe(True), first_seen).alias("appeared"),
            when(~stays_active.eqNullSafe(True), last_seen + LIVE_TTL_S).alias(
                "expired"
            ),
        )
        return events.unpivot(
            list(LIVE_KEY), ["appeared", "expired"], "event", "event_at"
        ).dropna(subset="event_at")

    def result(self) -> DataFrame:
        """Return the events up to `clock`, or up to the current time if it is not set."""
        cutoff = (
            unix_seconds(current_timestamp())
            if self._clock is None
            else lit(self._clock)
        )
        return super().result().filter(col("event_at") <= cutoff)
