"""Hotspot map points: alert locations by city, type, weekday and time of day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    xxhash64,
)

from roadbeat.functions.clock import (
    date_and_hour_columns,
    day_part,
    hour_range_for_label,
    time_of_day_labels,
    weekday_name,
)
from roadbeat.functions.geo import grid_cell, float32_coordinates
from roadbeat.functions.labels import normalise_type
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.cleaning import (
    filter_valid_coordinates,
    filter_has_type,
    filter_mappable,
)
from roadbeat.operators.relational import (
    first_per_key,
    range_partition_with_bands,
    filter_by_values,
    top_per_group,
)
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices

# MAP_KEY identifies the map a user selects; POINT_KEY identifies a point within that map.
MAP_KEY = ("city", "type", "weekday")
POINT_KEY = ("date", "hour", "lat", "lng")


def project_hotspot_rows(alerts: DataFrame) -> DataFrame:
    """Return alerts that have a type, with local `date`, `hour`, `weekday` and float32 coordinates. Subtypes are unchanged."""
    typed_alerts = filter_has_type(alerts).withColumns(
        {**date_and_hour_columns("time_stamp"), **float32_coordinates()}
    )
    return typed_alerts.withColumn("weekday", weekday_name("date"))


def hotspot_points(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts to one row per map point, keeping the subtype of the latest alert.

    The output is range-partitioned by map and then by point, matching the serving table's layout.
    """
    latest_first = [desc("time_stamp"), desc_nulls_last("subtype")]
    partitioned = range_partition_with_bands(
        project_hotspot_rows(alerts), *MAP_KEY, "date", "hour"
    )
    deduplicated = first_per_key(
        partitioned, (*MAP_KEY, *POINT_KEY, "band"), latest_first
    )
    return deduplicated.select(*MAP_KEY, *POINT_KEY, "subtype")


def distinct_points(alerts: DataFrame) -> DataFrame:
    """Return the rows of `hotspot_points` without the subtype, avoiding the sort needed to select it."""
    points = project_hotspot_rows(alerts).select("city", "type", *POINT_KEY).distinct()
    return points.withColumn("weekday", weekday_name("date")).select(
        *MAP_KEY, *POINT_KEY
    )


def lookup_hotspots(
    points: DataFrame,
    city: str | None = None,
    type_: str | None = None,
    weekday: str | None = None,
) -> DataFrame:
    """Filter points by city, type and weekday across all dates. An omitted argument matches everything."""
    return filter_by_values(
        points,
        city=city,
        type=None if type_ is None else normalise_type(lit(type_)),
        weekday=weekday,
    )


def filter_time_of_day(points: DataFrame, label: str) -> DataFrame:
    """Filter points by time label: 'all day', a day part such as 'morning (6am-12pm)' or an hour such as '5pm'."""
    return points.filter(col("hour").between(*hour_range_for_label(label)))


def hotspot_map_points(alerts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the numbered points and map centre for every selectable combination of map and time of day."""
    points = distinct_points(alerts.join(cities, "city", "left_semi"))
    # A point's three time-of-day lists share a sort order, so partition before the explode triples the rows.
    sliced = range_partition_into_slices(points, (*MAP_KEY, *POINT_KEY)).repartition(
        "slice", *MAP_KEY
    )
    exploded = sliced.withColumn("time_of_day", explode(time_of_day_labels("hour")))
    numbered = with_row_numbers(exploded, (*MAP_KEY, "time_of_day"), POINT_KEY)
    return attach_city_centre(
        numbered.select(*MAP_KEY, "time_of_day", "position", "lat", "lng"), cities
    )


def hotspot_density(alerts: DataFrame) -> DataFrame:
    """Count distinct points per map, day part and grid cell."""
    points = distinct_points(filter_valid_coordinates(alerts)).withColumns(
        {"day_part": day_part("hour"), **grid_cell()}
    )
    return points.groupBy(*MAP_KEY, "day_part", "cell_y", "cell_x").agg(
        count("*").alias("points")
    )


def sample_map_points(
    alerts: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` alerts per map, weighted to represent the full population.

    The alerts with the smallest hashes are selected, so the sample is deterministic across row orders
    and retries. Each map-side task shuffles at most `sample_size` alerts per `MAP_KEY`.
    """
    points = filter_mappable(alerts).select(*MAP_KEY, "lat", "lng", "time_stamp")
    sample_hash = xxhash64(lit(seed), "city", "type", "lat", "lng")
    sampled = top_per_group(
        points, MAP_KEY, [sample_hash, "lat", "lng"], sample_size
    ).drop("position")
    populations = points.groupBy(*MAP_KEY).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(sample_size))
    return sampled.join(populations, list(MAP_KEY)).withColumn("weight", weight)
