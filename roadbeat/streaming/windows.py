"""Event-time window aggregations that remain exact with arbitrarily late data."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from roadbeat.functions.clock import HOUR_S, LIVE_TTL_S, period_start
from roadbeat.functions.geo import grid_cell
from roadbeat.operators.cleaning import filter_mappable
from roadbeat.operators.grid import CELL_KEY
from roadbeat.operators.relational import top_per_group, window_by
from roadbeat.operators.time_ranges import TimeRanges
from roadbeat.schemas import ALERT_KEY
from roadbeat.sources.table import MicroBatch, TableLayout, compute_changes
from roadbeat.streaming.job import StreamJob


class WindowedJob(StreamJob):
    """Base class for jobs where each result depends on a short time range within one group.

    Each batch is reduced to partial aggregates (*facts*), which are appended to a log. Results are
    computed from the logged facts around the batch's time ranges, both without and with the new facts,
    and the difference is written. A late row therefore updates or retracts exactly the results it
    affects, at a cost that does not grow with the history.
    """

    result_key: tuple[str, ...]
    group: tuple[str, ...] = ("city", "type")

    # Maximum distance between the `slot`s of two facts that contribute to the same result.
    span_s: int

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.facts = self.table("facts", TableLayout(order=("slot",)))
        self.results = self.table("results", TableLayout(key=self.result_key))

    @abstractmethod
    def reduce(self, observations: DataFrame) -> DataFrame:
        """Pre-aggregate observations into facts, each with a `slot` in epoch seconds."""

    @abstractmethod
    def conclude(self, facts: DataFrame) -> DataFrame:
        """Compute the final results from the facts of any number of batches."""

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Upsert changed results before committing the batch's facts, so that a replay computes the same changes."""
        if self.facts.holds(batch):
            return
        with self.facts.staging(self.reduce(df), batch) as new_facts:
            if self.facts.exists():
                in_range = (
                    TimeRanges.of(new_facts, "slot").widened(self.span_s).hold("slot")
                )
                stored_facts = (
                    self.facts.read()
                    .filter(in_range)
                    .join(new_facts.select(*self.group).distinct(), list(self.group))
                )
                before = self.conclude(stored_facts)
                after = self.conclude(stored_facts.unionByName(new_facts))
                self.results.upsert(
                    compute_changes(before, after, self.result_key), batch
                )
            else:
                self.results.upsert(self.conclude(new_facts), batch)

    def result(self) -> DataFrame:
        """Return the stored results."""
        return self.results.read()


class SlidingActivity(WindowedJob):
    """Compute observations, distinct alerts and max votes per city and type (15-minute window, 5-minute slide)."""

    result_key = ("city", "type", "window_start")
    slide_s = LIVE_TTL_S
    span_s = 2 * slide_s

    def reduce(self, observations: DataFrame) -> DataFrame:
        """Aggregate to one fact per alert and five-minute slot."""
        return (
            filter_mappable(observations)
            .groupBy(period_start("seen_at", self.slide_s).alias("slot"), *ALERT_KEY)
            .agg(
                count("*").alias("observations"),
                F.max("numofthumbsup").alias("max_votes"),
            )
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Count each alert in its first slot per window, so slots can be aggregated before exploding into windows."""
        slot, start = col("slot"), col("window_start")
        first_window = slot - self.span_s
        uncounted_from = greatest(
            first_window, lag(slot).over(window_by(*ALERT_KEY).orderBy(slot)) + 1
        )
        agg_exprs = (
            F.sum("observations").alias("observations"),
            F.max("max_votes").alias("max_votes"),
        )
        return (
            facts.withColumn("uncounted_from", uncounted_from)
            .groupBy(*self.group, slot, "uncounted_from")
            .agg(count("*").alias("alerts"), *agg_exprs)
            .withColumn(
                "window_start", explode(sequence(first_window, slot, lit(self.slide_s)))
            )
            .groupBy(*self.result_key)
            .agg(
                F.sum(when(start >= col("uncounted_from"), col("alerts"))).alias(
                    "alerts"
                ),
                *agg_exprs
            )
            .select(*self.result_key, "observations", "alerts", "max_votes")
        )


class HourlyHotspots(WindowedJob):
    """Find the grid cells with the most distinct alerts per city, type and hour."""

    result_key = ("city", "type", "hour_start", "position")
    span_s = 0
    cells = 3

    def reduce(self, observations: DataFrame) -> DataFrame:
        """Deduplicate to one fact per alert and hour."""
        return (
            filter_mappable(observations)
            .select(period_start("seen_at", HOUR_S).alias("slot"), *ALERT_KEY)
            .distinct()
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Return the top cells by distinct alert count for each city, type and hour."""
        counts = (
            facts.withColumns(grid_cell())
            .groupBy("city", "type", col("slot").alias("hour_start"), *CELL_KEY)
            .agg(count_distinct("lat", "lng").alias("alerts"))
        )
        top_cells = top_per_group(
            counts,
            ["hour_start", "city", "type"],
            [desc("alerts"), *CELL_KEY],
            self.cells,
        )
        return top_cells.select(*self.result_key, *CELL_KEY, "alerts")


class SurgeAlarms(WindowedJob):
    """Flag 15-minute windows where the alert count for a city and type is at least twice the prior hour's average."""

    result_key = ("city", "type", "window_start")
    window_s = 900
    span_s = HOUR_S
    min_alerts = 5
    min_growth = 2

    def reduce(self, observations: DataFrame) -> DataFrame:
        """Deduplicate to one fact per alert and window."""
        return (
            filter_mappable(observations)
            .select(period_start("seen_at", self.window_s).alias("slot"), *ALERT_KEY)
            .distinct()
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Detect surges. Empty windows are treated as gaps in the feed and excluded from the baseline."""
        alert_count = col("alerts")
        prior_hour = (
            Window.partitionBy(*self.group)
            .orderBy("window_start")
            .rangeBetween(-self.span_s, -1)
        )
        return (
            facts.groupBy(*self.group, col("slot").alias("window_start"))
            .agg(count_distinct("lat", "lng").alias("alerts"))
            .withColumn("baseline", avg(alert_count).over(prior_hour))
            .filter(
                (alert_count >= self.min_alerts)
                & (alert_count >= self.min_growth * col("baseline"))
            )
        )
