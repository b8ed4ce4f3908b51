"""Batch computation of responses for a log of page and API requests.

Each operator precomputes every possible response once and joins the requests to the result. A popular
request is then just a skewed key on the request side of the join, which AQE splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from roadbeat.functions.clock import (
    ALL_DAY,
    LIVE_TTL_S,
    TIMES_OF_DAY,
    WEEKDAYS,
    period_index,
    time_of_day_labels,
)
from roadbeat.functions.labels import normalise_type
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.counts import (
    DRILLDOWN,
    MAIN_TYPES,
    rank_cities,
    subtype_drilldown,
)
from roadbeat.operators.hotspots import MAP_KEY, POINT_KEY
from roadbeat.operators.live import LIVE_ROUTES, to_live_sightings
from roadbeat.operators.relational import prepare_for_skew_join
from roadbeat.operators.replay import compute_live_intervals, compute_live_totals
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.workspace import materialise


@dataclass(frozen=True)
class PageDefaults:
    """Default values for missing page arguments. An empty argument is used as is."""

    city: str
    date: str
    type: str = MAIN_TYPES[0]
    weekday: str = WEEKDAYS[0]
    time_of_day: str = ALL_DAY


def answer_ranking_requests(
    requests: DataFrame, type_counts: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the city ranking for each ranking page request. Dates are matched as 'YYYY-MM-DD' strings."""
    lookups = _ranking_lookups(requests, defaults)
    by_count_desc = sort_array(
        collect_list(struct((-col("count")).alias("rank"), "city", "count"))
    )
    responses = type_counts.groupBy("type", _date_text()).agg(
        F.sum("count").alias("total"),
        transform(by_count_desc, lambda entry: entry.dropFields("rank")).alias(
            "ranking"
        ),
    )
    return _join_answers(lookups, responses, ["type", "date_text"], "ranking")


def answer_drilldown_requests(
    requests: DataFrame, subtype_counts: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the types and subtypes for each drill-down page request. Dates are matched as 'YYYY-MM-DD' strings."""
    lookups = _drilldown_lookups(requests, defaults)
    entry = struct("type", col("total").alias("count"), "subtypes")
    responses = (
        subtype_drilldown(subtype_counts)
        .groupBy("city", _date_text())
        .agg(
            F.sum("total").alias("total"),
            sort_array(collect_list(entry)).alias("breakdown"),
        )
    )
    return _join_answers(lookups, responses, ["city", "date_text"], "breakdown")


def answer_hotspot_requests(
    requests: DataFrame, points: DataFrame, cities: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the status, point count and map centre for each hotspot page request."""
    lookups = _hotspot_lookups(requests, defaults)
    responses = (
        points.groupBy(*MAP_KEY, "hour")
        .count()
        .withColumn("time_of_day", explode(time_of_day_labels("hour")))
        .groupBy(*MAP_KEY, "time_of_day")
        .agg(F.sum("count").alias("points"))
    )
    status = (
        when(col("centre_lat").isNull(), "unknown_city")
        .when(~col("time_of_day").isin(list(TIMES_OF_DAY)), "bad_time")
        .otherwise("ok")
    )
    joined = attach_city_centre(lookups, cities).join(
        prepare_for_skew_join(responses), [*MAP_KEY, "time_of_day"], "left"
    )
    point_count = when(status == "ok", coalesce("points", lit(0)))
    return joined.select(
        "request_id",
        status.alias("status"),
        point_count.alias("points"),
        "centre_lat",
        "centre_lng",
    )


def answer_live_requests(
    requests: DataFrame, observations: DataFrame, ttl_s: int = LIVE_TTL_S
) -> DataFrame:
    """Return the alert and vote totals for each live API request, as of the second it was made."""
    lookups = _filter_by_route(requests, *LIVE_ROUTES).select(
        "request_id",
        col("city_arg").alias("city"),
        unix_seconds("requested_at").alias("as_of"),
    )
    # Only sightings in the request's TTL-sized time bucket or the previous one can be live at request time.
    slot = period_index("as_of", ttl_s)
    required_slots = materialise(
        lookups.select("city", explode(array(slot - 1, slot)).alias("slot")).distinct()
    )
    sightings = to_live_sightings(observations).withColumn(
        "slot", period_index("seen_at", ttl_s)
    )
    intervals = compute_live_intervals(
        sightings.join(required_slots, ["slot", "city"], "left_semi"), ttl_s
    )
    responses = compute_live_totals(intervals, lookups).filter("is_asked")
    return lookups.join(responses, ["city", "as_of"], "left").select(
        "request_id",
        "as_of",
        *(
            coalesce(total, lit(0)).alias(total)
            for total in ("live_alerts", "total_votes")
        )
    )


def ranking_entries(
    requests: DataFrame, type_counts: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the cities in each requested ranking, with their `position` on the page."""
    requested_counts = _filter_requested(
        type_counts.select("*", _date_text()), _ranking_lookups(requests, defaults)
    )
    return rank_cities(requested_counts).drop("date")


def drilldown_entries(
    requests: DataFrame, subtype_counts: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the subtypes in each requested drill-down, with their `position` on the page."""
    requested_counts = _filter_requested(
        subtype_counts.select("*", _date_text()), _drilldown_lookups(requests, defaults)
    )
    return with_row_numbers(
        range_partition_into_slices(requested_counts, DRILLDOWN),
        DRILLDOWN[:2],
        DRILLDOWN[2:],
    ).drop("date")


def hotspot_entries(
    requests: DataFrame, points: DataFrame, cities: DataFrame, defaults: PageDefaults
) -> DataFrame:
    """Return the points on each requested map of a known city, with their `position` in the map's list."""
    lookups = _hotspot_lookups(requests, defaults).join(cities, "city", "left_semi")
    requested_points = _filter_requested(
        points.select(*MAP_KEY, *POINT_KEY), lookups.drop("time_of_day")
    )
    entries = range_partition_into_slices(
        requested_points, (*MAP_KEY, *POINT_KEY)
    ).withColumn("time_of_day", explode(time_of_day_labels("hour")))
    numbered = with_row_numbers(
        _filter_requested(entries, lookups), (*MAP_KEY, "time_of_day"), POINT_KEY
    )
    return numbered.select("*", _date_text()).drop("date")


def _ranking_lookups(requests: DataFrame, defaults: PageDefaults) -> DataFrame:
    return _filter_by_route(requests, "date_and_type").select(
        "request_id",
        normalise_type(_argument_or_default("type_arg", defaults.type)).alias("type"),
        _argument_or_default("date_arg", defaults.date).alias("date_text"),
    )


def _drilldown_lookups(requests: DataFrame, defaults: PageDefaults) -> DataFrame:
    return _filter_by_route(requests, "date_and_city").select(
        "request_id",
        _argument_or_default("city_arg", defaults.city).alias("city"),
        _argument_or_default("date_arg", defaults.date).alias("date_text"),
    )


def _hotspot_lookups(requests: DataFrame, defaults: PageDefaults) -> DataFrame:
    return _filter_by_route(requests, "hotspots").select(
        "request_id",
        _argument_or_default("city_arg", defaults.city).alias("city"),
        normalise_type(_argument_or_default("type_arg", defaults.type)).alias("type"),
        _argument_or_default("weekday_arg", defaults.weekday).alias("weekday"),
        _argument_or_default("time_arg", defaults.time_of_day).alias("time_of_day"),
    )


def _filter_requested(df: DataFrame, lookups: DataFrame) -> DataFrame:
    keys = lookups.drop("request_id").distinct()
    return df.join(prepare_for_skew_join(keys), keys.columns, "left_semi")


def _filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    return requests.filter(col("route").isin(*routes))


def _argument_or_default(name: str, default: str) -> Column:
    return coalesce(name, lit(default))


def _date_text() -> Column:
    return col("date").cast("string").alias("date_text")


def _join_answers(
    lookups: DataFrame, responses: DataFrame, join_keys: list[str], array_col: str
) -> DataFrame:
    """Left-join each request to its `total` and `array_col`, defaulting to 0 and an empty array if unmatched."""
    return lookups.join(prepare_for_skew_join(responses), join_keys, "left").select(
        "request_id",
        *join_keys,
        coalesce("total", lit(0)).alias("total"),
        coalesce(array_col, array()).alias(array_col)
    )
