"""Alert lifecycle analysis: duration, changes over time and recurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
)

from roadbeat.functions.clock import LIVE_TTL_S, period_index
from roadbeat.functions.labels import impact_scale, subtype_or_type
from roadbeat.operators.cities import with_local_date
from roadbeat.operators.cleaning import filter_mappable
from roadbeat.operators.relational import first_per_key, top_per_group, window_by
from roadbeat.operators.sequences import day_window, is_original_row, with_day_overlap
from roadbeat.schemas import ALERT_KEY

EPISODE_COLUMNS = (
    *ALERT_KEY,
    "episode",
    "first_seen",
    "last_seen",
    "sightings",
    "peak_votes",
)

_SPOT_KEY = (*ALERT_KEY, "spot")


def find_episodes(observations: DataFrame, gap_s: int = LIVE_TTL_S) -> DataFrame:
    """Sessionise each alert's sightings into episodes, splitting at gaps of `gap_s` or more.

    Besides `EPISODE_COLUMNS`, an episode has its number of `observations`, including duplicates, and
    its `first_subtype`. Spark computes only the aggregates that the caller selects.

    No such gap fits inside a time slot of `gap_s` seconds, so sightings are pre-aggregated into slots map-side.
    This limits skew: the window sees at most 288 rows per day, even for an alert with a third of all rows.
    """
    slots = (
        filter_mappable(observations)
        .groupBy(*ALERT_KEY, period_index("seen_at", gap_s).alias("slot"))
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            _count_distinct_seconds(gap_s).alias("sightings"),
            F.max("numofthumbsup").alias("peak_votes"),
            count("*").alias("observations"),
            F.min(struct("seen_at", "subtype")).alias("opening"),
        )
    )
    slot_window = window_by(*_SPOT_KEY).orderBy("slot")
    continues_episode = col("first_seen") - lag("last_seen").over(slot_window) < gap_s
    return (
        _partition_by_spot(slots)
        .withColumn("is_new", ~continues_episode.eqNullSafe(True))
        .withColumn("episode", count_if("is_new").over(slot_window).cast("int"))
        .groupBy(*_SPOT_KEY, "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.max("peak_votes").alias("peak_votes"),
            F.sum("observations").alias("observations"),
            F.min("opening")["subtype"].alias("first_subtype"),
        )
        .drop("spot")
    )


def episode_duration_stats(episodes: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile, and maximum episode duration per city and type.

    The percentiles are computed from a histogram to avoid sorting a city's episodes.
    """
    duration = col("duration")
    episode_count = col("episodes")
    histogram = episodes.groupBy(
        "city", "type", (col("last_seen") - col("first_seen")).alias("duration")
    ).agg(count("*").alias("episodes"))
    window = Window.partitionBy("city", "type")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(episode_count).over(window.orderBy(duration)),
            "total": F.sum(episode_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("so_far") >= percent * col("total"), duration)
        ).alias(f"p{percent}_s")

    return cumulative.groupBy("city", "type").agg(
        F.sum(episode_count).alias("episodes"),
        (F.sum(duration * episode_count) / F.sum(episode_count)).alias("mean_s"),
        percentile(50),
        percentile(90),
        F.max(duration).alias("max_s"),
    )


def dedupe_loss_report(episodes: DataFrame) -> DataFrame:
    """Report the counts at each stage from raw rows to alerts, and the share of episodes lost to all-time deduplication."""
    report = episodes.groupBy("city", "type").agg(
        F.sum("observations").alias("observations"),
        F.sum("sightings").alias("sightings"),
        count("*").alias("episodes"),
        count_if(col("episode") == 1).alias("alerts"),
    )
    return report.withColumn(
        "lost_share", (col("episodes") - col("alerts")) / col("episodes")
    )


def subtype_transitions(observations: DataFrame, gap_s: int = LIVE_TTL_S) -> DataFrame:
    """Count the subtype transitions of active alerts between polls."""
    sightings = (
        filter_mappable(observations)
        .groupBy("seen_at", *ALERT_KEY)
        .agg(F.max(subtype_or_type()).alias("to_subtype"))
    )
    window = day_window(ALERT_KEY)
    is_active = col("seen_at") - lag("seen_at").over(window) < gap_s
    counts = (
        with_day_overlap(sightings, gap_s)
        .withColumn("from_subtype", when(is_active, lag("to_subtype").over(window)))
        .filter(is_original_row() & (col("from_subtype") != col("to_subtype")))
        .groupBy("city", "type", "from_subtype", "to_subtype")
        .agg(
            count("*").alias("transitions"),
            count_distinct("lat", "lng").alias("alerts"),
        )
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("city", "type", "from_subtype")
    )
    return counts.withColumn("share", col("transitions") / outgoing_total)


def top_impact_alerts(
    observations: DataFrame, cities: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the highest-impact alerts per city and local date, with the time each first reached its peak."""
    with_votes = with_local_date(
        filter_mappable(observations).filter(col("numofthumbsup").isNotNull()), cities
    )
    with_impact = with_votes.select(
        *ALERT_KEY,
        "date",
        impact_scale().alias("impact"),
        col("seen_at").alias("reached_at"),
    )
    impact_order = [desc("impact"), "reached_at"]
    peaks = first_per_key(with_impact, (*ALERT_KEY, "date"), impact_order)
    top_alerts = top_per_group(
        peaks, ["date", "city"], [*impact_order, "type", "lat", "lng"], limit
    )
    return top_alerts.select(
        "city", "date", "position", "type", "lat", "lng", "impact", "reached_at"
    )


def find_recurring_spots(
    observations: DataFrame, cities: DataFrame, min_dates: int = 3
) -> DataFrame:
    """Find the exact points where a type was seen on at least `min_dates` local dates, with their longest streak."""
    days = (
        with_local_date(filter_mappable(observations), cities)
        .select(*ALERT_KEY, "date")
        .distinct()
    )
    spot_window = window_by(*_SPOT_KEY)
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_id = unix_date("date") - row_number().over(spot_window.orderBy("date"))
    streaks = (
        _partition_by_spot(days)
        .withColumns({"streak": streak_id, "dates": count("*").over(spot_window)})
        .filter(col("dates") >= min_dates)
        .groupBy(*_SPOT_KEY, "streak")
        .agg(
            count("*").alias("length"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    spots = streaks.groupBy(*_SPOT_KEY).agg(
        F.sum("length").alias("dates"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("length").alias("longest_streak"),
    )
    return spots.drop("spot")


def _partition_by_spot(df: DataFrame) -> DataFrame:
    """Repartition by a hash of the alert key. With the raw float columns, Spark would reshuffle at every step."""
    return df.withColumn(
        "spot", F.hash(col("lat") + 0.0, col("lng") + 0.0, "type", "city")
    ).repartition("spot")


def _count_distinct_seconds(slot_s: int) -> Column:
    """Count a slot's distinct `seen_at` values with a per-second bitmap, avoiding the extra shuffle of `count_distinct`."""
    offset_s = pmod("seen_at", slot_s).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), offset_s % 64)
    bitmap_words = [
        bit_or(when(offset_s.between(start, start + 63), mask).otherwise(0))
        for start in range(0, slot_s, 64)
    ]
    return sum(map(bit_count, bitmap_words))
