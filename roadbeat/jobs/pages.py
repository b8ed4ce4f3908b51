"""Serving table queries for the three history pages.

An omitted filter argument matches all values. Filters are pushed down to the Parquet scan.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.functions.clock import ALL_DAY
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.counts import (
    lookup_date_city,
    lookup_date_type,
    rank_cities,
    sort_counts,
    subtype_drilldown,
)
from roadbeat.operators.hotspots import filter_time_of_day, lookup_hotspots
from roadbeat.operators.relational import union_labelled
from roadbeat.operators.requests import (
    PageDefaults,
    drilldown_entries,
    hotspot_entries,
    ranking_entries,
)
from roadbeat.sources.stores import order_by_serving_key, serving_table
from roadbeat.sources.table import Table

_LOOKUP_COLUMNS = ("route", "date_text", "city", "type", "weekday", "time_of_day")
ENTRY_COLUMNS = (*_LOOKUP_COLUMNS, "position", "subtype", "count", "hour", "lat", "lng")


class PageQueries:
    """Queries against the serving tables under `serving_folder`."""

    def __init__(self, spark: SparkSession, serving_folder: str):
        self._spark = spark
        self._folder = serving_folder

    def ranking(
        self, date: datetime.date | str | None = None, type_: str | None = None
    ) -> DataFrame:
        """Rank cities by descending alert count for a given date and type."""
        counts = self._table("date_and_type").read(
            lambda df: lookup_date_type(df, date, type_)
        )
        return rank_cities(counts).orderBy("date", "type", "position")

    def drilldown(
        self, date: datetime.date | str | None = None, city: str | None = None
    ) -> DataFrame:
        """Return alert counts by type, with nested subtypes, for a given date and city."""
        counts = self._table("date_and_city").read(
            lambda df: lookup_date_city(df, date, city)
        )
        return sort_counts(subtype_drilldown(counts))

    def hotspots(
        self,
        cities: DataFrame,
        city: str | None = None,
        type_: str | None = None,
        weekday: str | None = None,
        time_of_day: str = ALL_DAY,
    ) -> DataFrame:
        """Return the matching hotspot points across all dates, along with the map centre."""

        def apply_filters(points: DataFrame) -> DataFrame:
            return filter_time_of_day(
                lookup_hotspots(points, city, type_, weekday), time_of_day
            )

        points = self._table("hotspots").read(apply_filters, city=city)
        return order_by_serving_key(attach_city_centre(points, cities), "hotspots")

    def entries(
        self, requests: DataFrame, cities: DataFrame, defaults: PageDefaults
    ) -> DataFrame:
        """Return one row per entry, numbered in display order, for each distinct page in a request log."""
        by_route = {
            "date_and_type": ranking_entries(
                requests, self._table("date_and_type").read(), defaults
            ),
            "date_and_city": drilldown_entries(
                requests, self._table("date_and_city").read(), defaults
            ),
            "hotspots": hotspot_entries(
                requests, self._table("hotspots").read(), cities, defaults
            ),
        }
        return union_labelled(by_route, "route").select(*ENTRY_COLUMNS)

    def _table(self, name: str) -> Table:
        return serving_table(self._spark, self._folder, name)
