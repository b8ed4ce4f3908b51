"""Detect accidents that block traffic, defined as active accidents with a nearby jam."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from roadbeat.functions.clock import LIVE_TTL_S, period_start
from roadbeat.operators.incidents import LOCATION_KEY, of_type
from roadbeat.operators.merging import left_join_stored
from roadbeat.operators.proximity import Measure, Reach, aggregate_neighbours
from roadbeat.operators.time_ranges import TimeRanges
from roadbeat.schemas import ALERT_KEY
from roadbeat.sources.table import MicroBatch, TableLayout
from roadbeat.streaming.job import StreamJob

JAM_NEAR_ACCIDENT_PROXIMITY = Reach(radius_m=500, window_s=LIVE_TTL_S)


class AccidentJamMatches(StreamJob):
    """Tracks each blocking accident with the first and last time a nearby jam was observed.

    Either side of a match may arrive first, so both are logged. Matches are never deleted, and each
    batch is joined only with logged observations near its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        proximity: Reach = JAM_NEAR_ACCIDENT_PROXIMITY,
    ):
        super().__init__(spark, job_dir)
        self.sightings = self.table("sightings", TableLayout(order=("first_seen",)))
        self.matches = self.table("matches", TableLayout(key=LOCATION_KEY))
        self._reach = proximity

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the batch's matches, extending the time ranges of existing ones."""
        if self.sightings.holds(batch):
            return
        with self.sightings.staging(self._reduce(batch_df), batch) as staged_df:
            if self.sightings.exists():
                in_window = (
                    TimeRanges.of(staged_df, "first_seen")
                    .widened(2 * self._reach.window_s)
                    .hold("first_seen")
                )
                matches_df = self._match(
                    self.sightings.read().filter(in_window).unionByName(staged_df)
                )
                self.matches.upsert(self._widened(matches_df), batch)
            else:
                self.matches.upsert(self._match(staged_df), batch)

    def result(self) -> DataFrame:
        """Return the accidents matched to a jam."""
        return self.matches.read()

    def _reduce(self, observations: DataFrame) -> DataFrame:
        """Aggregate jam observations per second and accident observations per time window.

        An accident remains active between observations in the same window.
        """
        bucket = when(col("type") == "JAM", col("seen_at")).otherwise(
            period_start("seen_at", self._reach.window_s)
        )
        return (
            of_type(observations, "ACCIDENT", "JAM")
            .groupBy(*ALERT_KEY, bucket.alias("slot"))
            .agg(
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
            .drop("slot")
        )

    def _match(self, observations: DataFrame) -> DataFrame:
        is_jam = col("type") == "JAM"
        active_until = col("last_seen") + self._reach.window_s - 1
        accidents = (
            observations.filter(~is_jam)
            .select(*LOCATION_KEY, "first_seen", active_until)
            .toDF(*LOCATION_KEY, "since", "until")
        )
        jams = observations.filter(is_jam).select(
            *LOCATION_KEY, col("first_seen").alias("at")
        )
        first = Measure("least", "near_at")
        last = Measure("greatest", "near_at")
        return aggregate_neighbours(
            accidents,
            jams,
            self._reach,
            LOCATION_KEY,
            first_match=first,
            last_match=last,
        )

    def _widened(self, matches_df: DataFrame) -> DataFrame:
        """Return new or extended matches, with their time ranges merged with the stored ones."""
        stored_df = self.matches.read().withColumnsRenamed(
            {"first_match": "stored_first", "last_match": "stored_last"}
        )
        is_covered = (col("stored_first") <= col("first_match")) & (
            col("stored_last") >= col("last_match")
        )
        return (
            left_join_stored(matches_df, stored_df, LOCATION_KEY)
            .filter(~is_covered.eqNullSafe(True))
            .select(
                *LOCATION_KEY,
                least("first_match", "stored_first").alias("first_match"),
                greatest("last_match", "stored_last").alias("last_match"),
            )
        )
