"""Built-in city table of 25 US metro areas. Any table matching `schemas.CITIES` can replace it."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadbeat import schemas

# Time zone -> (standard UTC offset in seconds, IANA name).
TIME_ZONES = {
    "eastern": (-18000, "America/New_York"),
    "central": (-21600, "America/Chicago"),
    "mountain": (-25200, "America/Denver"),
    "pacific": (-28800, "America/Los_Angeles"),
}

# Cities that do not observe their zone's daylight saving time.
TZ_NAME_OVERRIDES = {"phoenix": "America/Phoenix"}

# Metro area -> (time zone, map centre latitude, map centre longitude).
METRO_AREAS = {
    "atlanta": ("eastern", 33.748995, -84.387982),
    "austin": ("central", 30.267153, -97.743061),
    "baltimore": ("eastern", 39.290385, -76.612189),
    "boston": ("eastern", 42.360082, -71.05888),
    "chicago": ("central", 41.878114, -87.629798),
    "cincinnati": ("eastern", 39.103118, -84.51202),
    "dallas": ("central", 32.776664, -96.796988),
    "dc": ("eastern", 38.907192, -77.036871),
    "denver": ("mountain", 39.739236, -104.990251),
    "detroit": ("eastern", 42.331427, -83.045754),
    "houston": ("central", 29.760427, -95.369803),
    "kansas_city": ("central", 39.099727, -94.578567),
    "los_angeles": ("pacific", 34.052234, -118.243685),
    "miami": ("eastern", 25.76168, -80.19179),
    "minneapolis": ("central", 44.977753, -93.265011),
    "mountain_view": ("pacific", 37.386052, -122.083851),
    "nyc": ("eastern", 40.712784, -74.005941),
    "philly": ("eastern", 39.952584, -75.165222),
    "phoenix": ("mountain", 33.448377, -112.074037),
    "portland": ("pacific", 45.523062, -122.676482),
    "san_diego": ("pacific", 32.715738, -117.161084),
    "san_francisco": ("pacific", 37.774929, -122.419416),
    "seattle": ("pacific", 47.606209, -122.332071),
    "st_louis": ("central", 38.627003, -90.199404),
    "tampa": ("eastern", 27.950575, -82.457178),
}


def us_metro_areas(spark: SparkSession) -> DataFrame:
    """Return the built-in city table, created from Arrow data so Spark knows its size when planning joins."""
    rows = [
        {
            "city": city,
            "time_zone": zone,
            "utc_offset_s": TIME_ZONES[zone][0],
            "tz_name": TZ_NAME_OVERRIDES.get(city, TIME_ZONES[zone][1]),
            "centre_lat": lat,
            "centre_lng": lng,
        }
        for city, (zone, lat, lng) in METRO_AREAS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.CITIES)


def read_cities(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the city table from the Parquet file at `path`, defaulting to the built-in table."""
    return (
        spark.read.schema(schemas.CITIES).parquet(path)
        if path
        else us_metro_areas(spark)
    )
