"""Live map operators: select the alerts active at a point in time and format them for the web pages and API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from roadbeat.functions.clock import LIVE_TTL_S
from roadbeat.functions.geo import float32_coordinates
from roadbeat.functions.json_values import geojson_feature, json_text
from roadbeat.functions.labels import impact_scale, marker_category, marker_title
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.cleaning import validate_alerts, filter_mappable
from roadbeat.operators.decoding import parse_snapshots
from roadbeat.operators.relational import (
    first_per_key,
    filter_by_values,
    prepare_for_skew_join,
)
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.schemas import ALERT_KEY, LIVE_KEY

LIVE_COLUMNS = (*LIVE_KEY, "numofthumbsup")

JSON_ROUTE, GEOJSON_ROUTE = LIVE_ROUTES = ("api", "api_geojson")


def flatten_live_alerts(
    messages: DataFrame, extra_reject_reason: Column | None = None
) -> DataFrame:
    """Parse messages into one row per alert using `validate_alerts`. The city is read from the payload.

    `extra_reject_reason` supplies additional reasons to reject a message. Rejected messages keep their `payload`.
    """
    reject_reason = (
        when(~col("is_object"), "not_object")
        .when(col("city").isNull(), "no_city")
        .when(col("alerts").isNull(), "no_alerts")
        .otherwise(extra_reject_reason)
    )
    snapshots = (
        parse_snapshots(messages, "payload")
        .withColumnRenamed("stated_city", "city")
        .withColumn("fault", reject_reason)
    )
    snapshots = snapshots.withColumn(
        "payload", when(col("fault").isNotNull(), col("payload"))
    )
    return validate_alerts(snapshots.drop("is_object", "alert_count"))


def normalise_live_key(sightings: DataFrame) -> DataFrame:
    """Normalise the live key columns: replace null subtypes with an empty string and cast coordinates to float32."""
    return sightings.withColumns(
        {"subtype": coalesce("subtype", lit("")), **float32_coordinates()}
    )


def to_live_sightings(observations: DataFrame) -> DataFrame:
    """Filter to mappable observations and normalise their live key."""
    return normalise_live_key(filter_mappable(observations)).select(
        *LIVE_COLUMNS, "seen_at"
    )


def latest_per_key(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting per live key, breaking ties by highest vote count."""
    return first_per_key(
        sightings, LIVE_KEY, [desc("seen_at"), desc_nulls_last("numofthumbsup")]
    )


def expire_live_alerts(
    sightings: DataFrame, now: int, ttl_s: int = LIVE_TTL_S
) -> DataFrame:
    """Drop sightings that are at least `ttl_s` seconds old at `now`."""
    return sightings.filter(col("seen_at") > now - ttl_s)


def live_snapshot(
    observations: DataFrame, as_of: int, ttl_s: int = LIVE_TTL_S
) -> DataFrame:
    """Return the alerts active at `as_of`. Both time bounds are pushed down to the scan."""
    recent = expire_live_alerts(
        observations.filter(col("seen_at") <= as_of), as_of, ttl_s
    )
    return latest_per_key(to_live_sightings(recent)).select(*LIVE_COLUMNS)


def latest_alert_state(
    observations: DataFrame, as_of: int, ttl_s: int = LIVE_TTL_S
) -> DataFrame:
    """Return the latest state per live key up to `as_of`, including expired alerts."""
    latest = latest_per_key(
        to_live_sightings(observations.filter(col("seen_at") <= as_of))
    )
    expires_at = col("seen_at") + ttl_s
    return latest.select(
        *LIVE_COLUMNS,
        col("seen_at").alias("last_seen"),
        expires_at.alias("expires_at"),
        (expires_at > as_of).alias("is_live"),
    )


def lookup_live_city(live: DataFrame, city: str | None = None) -> DataFrame:
    """Return the active alerts for `city`, or for all cities if omitted. An unknown city yields no rows."""
    return filter_by_values(live, city=city)


def with_markers(live: DataFrame) -> DataFrame:
    """Add each alert's marker `category` and `title`."""
    return live.withColumns({"category": marker_category(), "title": marker_title()})


def with_impact(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each alert's `impact` and `title`, and the centre of its city's map."""
    return attach_city_centre(
        live.withColumns({"impact": impact_scale(), "title": marker_title()}), cities
    )


def live_alerts_json(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the API's JSON document for each city. A city without active alerts gets an empty list."""
    return _collect_alerts_by_city(live, cities).select(
        "city", _alert_count("alert_count"), _alerts_document()
    )


def live_alert_pages(
    live: DataFrame, cities: DataFrame, page_size: int = 100
) -> DataFrame:
    """Paginate the API documents so that row size stays bounded however many alerts a city has.

    Each row includes its city's total page count in `pages`. A city without active alerts has one empty page.
    """
    sliced = range_partition_into_slices(live, LIVE_KEY)
    numbered = with_row_numbers(sliced, LIVE_KEY[:1], LIVE_KEY[1:]).withColumn(
        "page", ceil(col("position") / page_size)
    )
    with_all_cities = numbered.unionByName(
        cities.select("city", lit(1).alias("page")), allowMissingColumns=True
    )
    page_counts = sliced.groupBy("city").agg(
        ceil(count("*") / page_size).alias("pages")
    )
    pages = (
        with_all_cities.groupBy("city", "page")
        .agg(_collect_sorted_alerts())
        .join(prepare_for_skew_join(page_counts), "city", "left")
    )
    return pages.fillna(1, "pages").select(
        "city", "page", "pages", _alert_count("alert_count"), _alerts_document()
    )


def geojson_collection(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a GeoJSON FeatureCollection for each city. A city without active alerts gets an empty collection."""
    return _collect_alerts_by_city(live, cities).select(
        "city", _alert_count("feature_count"), _features_document()
    )


def build_api_documents(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the JSON and GeoJSON documents, with one row per city and API `route`."""
    documents = create_map(
        lit(JSON_ROUTE), _alerts_document(), lit(GEOJSON_ROUTE), _features_document()
    )
    return _collect_alerts_by_city(live, cities).select(
        "city", explode(documents).alias("route", "document")
    )


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Parse each document from `build_api_documents` and return its `alerts` count and `total_impact`."""
    entry_schema = "struct<numofthumbsup:int>"
    parsed = from_json(
        "document",
        f"alerts array<{entry_schema}>, features array<struct<properties:{entry_schema}>>",
    )
    votes = coalesce(
        parsed.alerts.numofthumbsup, parsed.features.properties.numofthumbsup
    )
    total_impact = aggregate(
        "votes",
        lit(0).cast("long"),
        lambda acc, vote_count: acc + zeroifnull(impact_scale(vote_count)),
    )
    return documents.withColumn("votes", votes).select(
        "route",
        "city",
        size("votes").cast("long").alias("alerts"),
        total_impact.alias("total_impact"),
    )


def to_geojson_features(alerts: DataFrame) -> DataFrame:
    """Serialise each mappable alert as a single-line GeoJSON `feature`, suitable for exports of any size."""
    alert = struct("type", "subtype", "numofthumbsup", "lat", "lng")
    return filter_mappable(alerts).select(
        *ALERT_KEY, json_text(geojson_feature(alert)).alias("feature")
    )


def _collect_alerts_by_city(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Collect one `alerts` array per city. The TTL bounds the array size, as historical alerts are excluded."""
    with_all_cities = live.unionByName(cities.select("city"), allowMissingColumns=True)
    return with_all_cities.groupBy("city").agg(_collect_sorted_alerts())


def _collect_sorted_alerts() -> Column:
    alert = struct("type", "subtype", "lat", "lng", "numofthumbsup")
    return sort_array(collect_list(when(col("type").isNotNull(), alert))).alias(
        "alerts"
    )


def _alert_count(output_col: str) -> Column:
    return size("alerts").cast("long").alias(output_col)


def _alerts_document() -> Column:
    def to_api_alert(alert: Column) -> Column:
        return struct(
            "city",
            *(alert[name].alias(name) for name in ("type", "subtype", "numofthumbsup")),
            *(alert[name].cast("double").alias(name) for name in ("lat", "lng")),
        )

    return json_text(struct(transform("alerts", to_api_alert).alias("alerts"))).alias(
        "document"
    )


def _features_document() -> Column:
    features = transform("alerts", geojson_feature)
    return json_text(
        struct(lit("FeatureCollection").alias("type"), features.alias("features"))
    ).alias("document")
