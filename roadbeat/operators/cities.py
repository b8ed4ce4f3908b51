"""Joins with the city table.

No broadcast hints are used: Spark broadcasts the city table after checking its size, and falls
back to a shuffle join with skew handling if it ever exceeds the broadcast threshold.
"""

from pyspark.sql import DataFrame

from roadbeat.functions.clock import epoch_to_date, local_standard_epoch


def attach_time_zone(df: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Add `utc_offset_s` and `tz_name`. An inner join drops the rows of unknown cities."""
    return df.join(cities.select("city", "utc_offset_s", "tz_name"), "city", how)


def attach_city_centre(
    df: DataFrame, cities: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the map centre as `centre_lat` and `centre_lng`, null for an unknown city."""
    return df.join(cities.select("city", "centre_lat", "centre_lng"), "city", how)


def with_local_date(sightings: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the sightings of known cities, and add the `date` of `seen_at` in local standard time."""
    with_date = attach_time_zone(sightings, cities).withColumn(
        "date", epoch_to_date(local_standard_epoch("seen_at", "utc_offset_s"))
    )
    return with_date.drop("utc_offset_s", "tz_name")
