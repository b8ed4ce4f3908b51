"""Point-in-time reconstruction of the live map from observations.

To avoid a range join between timestamps and sightings, each sighting becomes a positive and a later negative
delta to its city's totals. A running sum of the deltas gives the state of the map at every second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from roadbeat.functions.clock import DAY_S, LIVE_TTL_S, MINUTE_S, period_index
from roadbeat.functions.labels import impact_scale
from roadbeat.operators.cities import with_local_date
from roadbeat.operators.live import to_live_sightings
from roadbeat.operators.relational import first_per_key
from roadbeat.operators.sequences import day_window, is_original_row, with_day_overlap
from roadbeat.schemas import LIVE_KEY

TOTAL_COLUMNS = ("live_alerts", "total_votes", "total_impact")


def compute_live_intervals(sightings: DataFrame, ttl_s: int = LIVE_TTL_S) -> DataFrame:
    """Return one row per live key and `seen_at` second, with the interval in which that sighting was live.

    The interval is [`seen_at`, `shown_until`) and ends at the key's next sighting or at TTL expiry.
    `opens` and `closes` flag the first and last rows of a contiguous run of sightings with equal votes.
    """
    seen_at = col("seen_at")
    votes = col("numofthumbsup")
    per_second = sightings.groupBy(*LIVE_KEY, "seen_at").agg(
        F.max(votes).alias("numofthumbsup")
    )
    window = day_window(LIVE_KEY)

    def is_run_boundary(offset_fn) -> Column:
        is_within_ttl = F.abs(offset_fn(seen_at).over(window) - seen_at) < ttl_s
        return ~(
            is_within_ttl.eqNullSafe(True)
            & offset_fn(votes).over(window).eqNullSafe(votes)
        )

    interval_cols = {
        "shown_until": least(lead(seen_at).over(window), seen_at + ttl_s),
        "opens": is_run_boundary(lag),
        "closes": is_run_boundary(lead),
    }
    return (
        with_day_overlap(per_second, ttl_s)
        .withColumns(interval_cols)
        .filter(is_original_row())
    )


def compute_live_totals(
    intervals: DataFrame, query_times: DataFrame | None = None
) -> DataFrame:
    """Compute each city's `TOTAL_COLUMNS` at every second `as_of` in which they may change.

    `is_poll` flags seconds with a sighting. The (`city`, `as_of`) rows of `query_times` are also
    included, flagged by `is_asked`. Intervals that cross midnight are split by day, so each city
    and day is summed independently, over at most one row per second.
    """
    seen_at = col("seen_at")
    until = col("shown_until")
    day = col("day")
    start_event = struct(
        greatest(seen_at, day * DAY_S).alias("as_of"), lit(1).alias("sign")
    )
    end_event = struct(until.alias("as_of"), lit(-1).alias("sign"))
    amounts = (lit(1), col("numofthumbsup").cast("long"), impact_scale())
    deltas = (
        intervals.withColumn(
            "day",
            explode(sequence(period_index(seen_at, DAY_S), period_index(until, DAY_S))),
        )
        .select("*", inline(array(start_event, end_event)))
        .filter(period_index("as_of", DAY_S) == day)
        .select(
            "city",
            "as_of",
            (col("as_of") == seen_at).alias("is_poll"),
            lit(False).alias("is_asked"),
            *(
                (col("sign") * amount).alias(total)
                for total, amount in zip(TOTAL_COLUMNS, amounts)
            ),
        )
    )
    if query_times is not None:
        query_rows = query_times.select(
            "city", "as_of", lit(False).alias("is_poll"), lit(True).alias("is_asked")
        )
        deltas = deltas.unionByName(query_rows, allowMissingColumns=True)

    per_second = deltas.groupBy("city", "as_of").agg(
        bool_or("is_poll").alias("is_poll"),
        bool_or("is_asked").alias("is_asked"),
        *(coalesce(F.sum(total), lit(0)).alias(total) for total in TOTAL_COLUMNS),
    )
    cumulative_window = _city_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        total: F.sum(total).over(cumulative_window) for total in TOTAL_COLUMNS
    }
    return per_second.withColumn("day", period_index("as_of", DAY_S)).withColumns(
        running_totals
    )


def live_map_replay(
    observations: DataFrame, ttl_minutes: int = LIVE_TTL_S // MINUTE_S
) -> DataFrame:
    """Return each city's active alert count and total impact at every minute boundary with active alerts."""

    def ceil_to_minute(epoch: Column) -> Column:
        return ceil(epoch / MINUTE_S) * MINUTE_S

    intervals = compute_live_intervals(
        to_live_sightings(observations), ttl_minutes * MINUTE_S
    )
    minute_intervals = intervals.withColumns(
        {name: ceil_to_minute(col(name)) for name in ("seen_at", "shown_until")}
    )
    next_change = coalesce(
        lead("as_of").over(_city_day_window()), (col("day") + 1) * DAY_S
    )
    minutes = sequence("as_of", col("next_change") - 1, lit(MINUTE_S))
    return (
        compute_live_totals(minute_intervals)
        .withColumn("next_change", next_change)
        .filter(col("live_alerts") > 0)
        .select("city", explode(minutes).alias("as_of"), "live_alerts", "total_impact")
    )


def peak_live_alerts(
    observations: DataFrame, cities: DataFrame, ttl_s: int = LIVE_TTL_S
) -> DataFrame:
    """Return the peak number of concurrent alerts per city and local date, and the first poll that reached it."""
    totals = compute_live_totals(
        compute_live_intervals(to_live_sightings(observations), ttl_s)
    )
    polls = with_local_date(
        totals.filter("is_poll").withColumnRenamed("as_of", "seen_at"), cities
    )
    peaks = first_per_key(polls, ["date", "city"], [desc("live_alerts"), "seen_at"])
    return peaks.select(
        "city",
        "date",
        col("live_alerts").alias("peak_alerts"),
        col("seen_at").alias("peak_at"),
    )


def live_table_history(observations: DataFrame, ttl_s: int = LIVE_TTL_S) -> DataFrame:
    """Build the SCD type 2 history of the live table: each row's votes over [`valid_from`, `valid_to`)."""
    run_start = when(col("opens"), col("seen_at"))
    intervals = compute_live_intervals(to_live_sightings(observations), ttl_s)
    with_valid_from = intervals.withColumn(
        "valid_from", F.max(run_start).over(day_window(LIVE_KEY))
    )
    is_complete = col("closes") & col("valid_from").isNotNull()

    # A version that crosses midnight is rebuilt from the last rows of its daily segments. A key has
    # at most two such rows per day, so only those go through the cross-day window.
    reaches_midnight = period_index("shown_until", DAY_S) > col("day")
    segment_ends = with_valid_from.filter(
        ~is_complete & (col("closes") | reaches_midnight)
    )
    cross_day_window = Window.partitionBy(*LIVE_KEY).orderBy("seen_at")
    cross_day_versions = segment_ends.withColumn(
        "valid_from", F.max("valid_from").over(cross_day_window)
    ).filter("closes")
    versions = with_valid_from.filter(is_complete).unionByName(cross_day_versions)
    return versions.select(
        *LIVE_KEY, "valid_from", col("shown_until").alias("valid_to"), "numofthumbsup"
    )


def _city_day_window():
    return Window.partitionBy("day", "city").orderBy("as_of")
