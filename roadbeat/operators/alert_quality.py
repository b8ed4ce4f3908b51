"""Data quality checks on alerts: coordinate collisions, cross-city duplicates and misplaced points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from roadbeat.functions.clock import HOUR_S, LIVE_TTL_S, period_index
from roadbeat.functions.geo import haversine_distance_m, float32_coordinates
from roadbeat.operators.cleaning import filter_mappable
from roadbeat.operators.relational import evaluate_once
from roadbeat.schemas import ALERT_KEY
from roadbeat.workspace import materialise

# Every task holds the list of all centres, so that list must stay small.
MAX_CITIES = 100_000


def find_coordinate_collisions(alerts: DataFrame) -> DataFrame:
    """Find float32 coordinates shared by several alerts, and count the alerts the hotspot map loses by merging them."""
    distinct_hours = count_distinct(period_index("time_stamp", HOUR_S))
    return (
        filter_mappable(alerts)
        .withColumns(float32_coordinates())
        .groupBy(*ALERT_KEY)
        .agg(count("*").alias("alerts"), distinct_hours.alias("served_points"))
        .filter(col("alerts") > 1)
        .withColumn("merged_away", col("alerts") - col("served_points"))
    )


def find_cross_city_duplicates(
    observations: DataFrame, within_s: int = LIVE_TTL_S
) -> DataFrame:
    """Find alerts reported by two cities less than `within_s` apart, with the smallest time difference.

    Individual sightings are never self-joined. They are aggregated to one set of timestamps per city and
    time slot, and each slot is joined only with the same and adjacent slots of other cities at that exact point.
    """
    point_key = ["lat", "lng", "type"]
    sightings = filter_mappable(observations)
    points = sightings.groupBy(*point_key).agg(
        (F.min("city") < F.max("city")).alias("is_shared")
    )
    shared_points = materialise(points.filter("is_shared"))
    slots = (
        sightings.join(shared_points, point_key, "left_semi")
        .groupBy(*point_key, "city", period_index("seen_at", within_s).alias("slot"))
        .agg(collect_set("seen_at").alias("seconds"))
    )
    slot = col("slot")
    slots_a = slots.withColumnsRenamed({"city": "city_a", "seconds": "seconds_a"})
    slots_b = slots.withColumnsRenamed({"city": "city_b", "seconds": "seconds_b"})
    return (
        slots_a.withColumn("slot", explode(array(slot - 1, slot, slot + 1)))
        .join(slots_b, [*point_key, "slot"])
        .filter(col("city_a") < col("city_b"))
        .groupBy("type", "lat", "lng", "city_a", "city_b")
        .agg(
            F.min(_min_abs_difference(col("seconds_a"), col("seconds_b"))).alias(
                "closest_s"
            )
        )
        .filter(col("closest_s") < within_s)
    )


def find_misplaced_alerts(
    alerts: DataFrame, cities: DataFrame, max_distance_m: float = 100_000
) -> DataFrame:
    """Find alerts that have an unknown city, are too far from their city's centre, or are nearer to another's."""
    centres = _city_centres_subquery(cities)

    def distances_to_centres(lat: str, lng: str) -> Column:
        def distance_to(centre: Column) -> Column:
            metres = haversine_distance_m(
                lat, lng, centre["centre_lat"], centre["centre_lng"]
            )
            return struct(metres.alias("metres"), centre["city"].alias("city"))

        return transform("centres", distance_to)

    # An alert less than halfway to the nearest other centre cannot be nearer to it. This prunes nearly all
    # alerts with one distance calculation, so only the rest are compared with every centre.
    nearest_other_centre = get(
        sort_array(distances_to_centres("centre_lat", "centre_lng")), 1
    )
    safe_radii = cities.withColumn("centres", centres).select(
        "city",
        "centre_lat",
        "centre_lng",
        least(nearest_other_centre["metres"] / 2, lit(max_distance_m)).alias("safe_m"),
    )
    own_m = col("own_m")
    candidates = (
        filter_mappable(alerts)
        .join(safe_radii, "city", "left")
        .withColumn(
            "own_m", haversine_distance_m("lat", "lng", "centre_lat", "centre_lng")
        )
        .filter(~(own_m < col("safe_m")).eqNullSafe(True))
        .withColumn("centres", centres)
    )
    nearest_m = col("nearest.metres")
    reason = (
        when(own_m.isNull(), "unknown_city")
        .when(own_m > max_distance_m, "too_far")
        .when(nearest_m < own_m, "other_city_nearer")
    )
    with_nearest = evaluate_once(
        candidates, nearest=array_min(distances_to_centres("lat", "lng"))
    )
    return with_nearest.select(
        *ALERT_KEY,
        reason.alias("reason"),
        col("nearest.city").alias("nearest_city"),
        nearest_m.alias("nearest_m"),
        own_m,
    ).filter(col("reason").isNotNull())


def _city_centres_subquery(cities: DataFrame) -> Column:
    """Build a scalar subquery of all city centres. It fails rather than send a huge array to every task."""
    centres = collect_list(struct("city", "centre_lat", "centre_lng"))
    limit_error = raise_error(
        f"cannot compare alerts with more than {MAX_CITIES} city centres"
    )
    return (
        cities.limit(MAX_CITIES + 1)
        .agg(when(count("*") > MAX_CITIES, limit_error).otherwise(centres))
        .scalar()
    )


def _min_abs_difference(left: Column, right: Column) -> Column:
    """Return the minimum absolute difference between elements of two arrays by scanning them in merged order."""

    def tag_with_side(numbers: Column, side: int) -> Column:
        return transform(
            numbers,
            lambda number: struct(number.alias("number"), lit(side).alias("side")),
        )

    def update_min(acc: Column, entry: Column) -> Column:
        previous = acc["before"]
        difference = when(
            entry["side"] != previous["side"], entry["number"] - previous["number"]
        )
        return struct(
            entry.alias("before"), least(acc["least"], difference).alias("least")
        )

    initial = lit(None).cast(
        "struct<before:struct<number:bigint,side:int>,least:bigint>"
    )
    return aggregate(
        sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        initial,
        update_min,
    )["least"]
