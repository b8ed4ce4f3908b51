"""Approximate aggregates from fixed-size, mergeable sketches, for queries that would otherwise shuffle every row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from roadbeat.functions.clock import epoch_to_date
from roadbeat.operators.cleaning import (
    filter_valid_coordinates,
    filter_has_type,
    filter_mappable,
)
from roadbeat.schemas import ALERT_KEY

# HyperLogLog with 2^14 registers: 8 kB at most, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most 1/5000 of the row count.
QUANTILE_ACCURACY = 5000


def approx_distinct_alerts(observations: DataFrame) -> DataFrame:
    """Estimate the number of distinct alerts per city and type, per city, per type and overall.

    Sketches are built once at the finest grain, then merged for the coarser levels.
    """
    base_sketches = (
        filter_mappable(observations)
        .groupBy("city", "type")
        .agg(count("*").alias("rows"), _alert_sketch())
    )
    level = lit(["city_type", "city", "type", "all"])[grouping_id().cast("int")]
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        base_sketches.cube("city", "type")
        .agg(
            level.alias("level"),
            F.sum("rows").alias("observations"),
            estimate.alias("approx_alerts"),
        )
        .select("level", "city", "type", "observations", "approx_alerts")
    )


def daily_alert_sketches(observations: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of distinct alerts per city, type and UTC date."""
    return (
        filter_mappable(observations)
        .groupBy(epoch_to_date("seen_at").alias("date"), "city", "type")
        .agg(_alert_sketch())
    )


def rolling_distinct_alerts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct alerts over a trailing window of `days` days for each date, using only the daily sketches."""
    rolling_window = (
        Window.partitionBy("city", "type")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "city",
        "type",
        "date",
        count("*").over(rolling_window).cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "approx_alerts"
        ),
    )


def approx_vote_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of votes per city and type."""
    votes = col("numofthumbsup")
    quantiles = percentile_approx(votes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        filter_has_type(observations)
        .filter(votes.isNotNull())
        .groupBy("city", "type")
        .agg(
            count("*").alias("observations"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max(votes).alias("max_votes"),
        )
    )


def approx_map_extent(
    observations: DataFrame, trim_fraction: float = 0.02
) -> DataFrame:
    """Compute a bounding box per city that excludes about `trim_fraction` of the sightings on each side."""
    lat, lng = (
        percentile_approx(axis, [trim_fraction, 1 - trim_fraction], QUANTILE_ACCURACY)
        for axis in ("lat", "lng")
    )
    bounds = {"south": lat[0], "north": lat[1], "west": lng[0], "east": lng[1]}
    return (
        filter_valid_coordinates(observations)
        .groupBy("city")
        .agg(
            count("*").alias("observations"),
            *(bound.alias(name) for name, bound in bounds.items()),
        )
    )


def _alert_sketch() -> Column:
    # The length disambiguates the boundary between city and type, and adding zero normalises -0.0 to 0.0.
    city, type_, lat, lng = map(col, ALERT_KEY)
    key_hash = xxhash64(city, length(city), type_, lat + 0.0, lng + 0.0)
    return hll_sketch_agg(key_hash, HLL_LOG_REGISTERS).alias("sketch")
