"""Transform snapshots into cleaned alerts: flatten, validate, deduplicate and convert to local time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from roadbeat.functions.clock import (
    wall_clock_epoch,
    epoch_to_date,
    format_minute,
    local_standard_epoch,
    poll_epoch_seconds,
    weekday_name,
)
from roadbeat.functions.geo import is_valid_latitude, is_valid_longitude
from roadbeat.functions.numbers import cast_numerics, finite_or_null
from roadbeat.operators.cities import attach_time_zone, with_local_date
from roadbeat.operators.relational import evaluate_once, first_per_key, union_all
from roadbeat.schemas import ALERT_KEY, UNPARSED_TEXT_COLUMN
from roadbeat.workspace import materialise

SIGHTING_COLUMNS = (*ALERT_KEY, "subtype", "numofthumbsup", "seen_at")
CLEANED_COLUMNS = (*SIGHTING_COLUMNS, "time_stamp", "datetime", "weekday")
REJECT_COLUMNS = (
    "city",
    "archive_hour",
    "time_stamp",
    "position",
    "reason",
    "alert",
    "rejected_list",
    UNPARSED_TEXT_COLUMN,
)


def filter_has_type(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null type. Types are an open set, so any value is accepted."""
    return df.filter(col("type").isNotNull())


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid latitude and longitude."""
    return df.filter(is_valid_latitude("lat") & is_valid_longitude("lng"))


def filter_mappable(df: DataFrame) -> DataFrame:
    """Keep rows that can be shown on a map: those with a type and valid coordinates."""
    return filter_valid_coordinates(filter_has_type(df))


def flatten_alerts(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one typed row per alert, without validation. Unparseable values become null."""
    exploded = snapshots.select(
        "city",
        poll_epoch_seconds("time_stamp").alias("seen_at"),
        posexplode("alerts").alias("position", "alert"),
    )
    sightings = (
        exploded.filter(col("alert").isNotNull())
        .withColumns(_alert_fields())
        .drop("alert")
    )
    return sightings.withColumns(
        {"lat": finite_or_null("lat"), "lng": finite_or_null("lng")}
    )


def validate_alerts(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots and add a rejection `reason`, which is null for valid rows.

    A snapshot with a `fault` produces one row, with that reason and a null `position`. Any
    other produces one row per array element, with the raw `alert` alongside its typed fields.
    """
    is_valid_snapshot = col("fault").isNull()
    exploded = (
        snapshots.select(
            "*",
            posexplode_outer(when(is_valid_snapshot, col("alerts"))).alias(
                "position", "alert"
            ),
        )
        .drop("alerts")
        .filter(~is_valid_snapshot | col("position").isNotNull())
    )
    reason = (
        when(~is_valid_snapshot, col("fault"))
        .when(col("alert").isNull(), "null_alert")
        .when(col("type").isNull(), "no_type")
        .when(~is_valid_latitude("lat").eqNullSafe(True), "bad_latitude")
        .when(~is_valid_longitude("lng").eqNullSafe(True), "bad_longitude")
    )
    fields = _alert_fields()
    with_coordinates = evaluate_once(
        exploded, lat=fields.pop("lat"), lng=fields.pop("lng")
    )
    return (
        with_coordinates.withColumns(fields).withColumn("reason", reason).drop("fault")
    )


def valid_sightings(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the sightings with a known city, a plausible timestamp, a type and valid coordinates."""
    return (
        _validate_archive(snapshots, cities)
        .filter(col("reason").isNull())
        .select(*SIGHTING_COLUMNS)
    )


def rejected_sightings(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every snapshot or alert that fails validation, with the reason and the original values."""
    return (
        _validate_archive(snapshots, cities)
        .filter(col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def dedupe_order(time_column: str = "seen_at") -> list[Column]:
    """Return the sort order for deduplication: earliest first, with ties broken by subtype and votes, nulls last."""
    return [
        asc(time_column),
        asc_nulls_last("subtype"),
        asc_nulls_last("numofthumbsup"),
    ]


def dedupe_alerts(sightings: DataFrame, key: Sequence[str] = ALERT_KEY) -> DataFrame:
    """Keep the earliest sighting of each alert. The result does not depend on input row order."""
    return first_per_key(sightings, key, dedupe_order())


def dedupe_within_days(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the earliest sighting of each alert per local date, so that later incidents are preserved."""
    key = ("city", "date", "type", "lat", "lng")
    sightings = with_local_date(filter_mappable(observations), cities)
    return dedupe_alerts(sightings, key).select(
        *key, "seen_at", "subtype", "numofthumbsup"
    )


def first_local_times(sightings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each alert of a known city with its first local `time_stamp`, which is all that counting needs."""
    earliest = sightings.groupBy(*ALERT_KEY).agg(F.min("seen_at").alias("seen_at"))
    local_epoch = local_standard_epoch("seen_at", "utc_offset_s")
    return attach_time_zone(earliest, cities).select(
        *ALERT_KEY, local_epoch.alias("time_stamp")
    )


def with_local_time(
    alerts: DataFrame, cities: DataFrame, daylight_saving: bool = False
) -> DataFrame:
    """Add the local `time_stamp`, `datetime` and `weekday`, by default in standard time all year."""
    local_epoch = (
        wall_clock_epoch("seen_at", "tz_name")
        if daylight_saving
        else local_standard_epoch("seen_at", "utc_offset_s")
    )
    localised = attach_time_zone(alerts, cities).withColumn("time_stamp", local_epoch)
    return localised.withColumns(
        {
            "datetime": format_minute("time_stamp"),
            "weekday": weekday_name(epoch_to_date("time_stamp")),
        }
    ).select(*CLEANED_COLUMNS)


def clean_alerts(
    snapshots: DataFrame, cities: DataFrame, daylight_saving: bool = False
) -> DataFrame:
    """Build the cleaned table for all cities: one row per alert, in local time. Requires one shuffle."""
    return with_local_time(
        dedupe_alerts(valid_sightings(snapshots, cities)), cities, daylight_saving
    )


def split_cleaned_and_rejected(
    snapshots: DataFrame, cities: DataFrame, daylight_saving: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `clean_alerts` and `rejected_sightings` from a single scan of the archive.

    Each reject gets a unique key so that it survives deduplication, and the much smaller result is materialised.
    """
    reject = when(col("reason").isNotNull(), struct("snapshot_no", *REJECT_COLUMNS))
    with_ids = snapshots.withColumn("snapshot_no", monotonically_increasing_id())
    validated = _validate_archive(with_ids, cities).select(
        *SIGHTING_COLUMNS, reject.alias("reject")
    )
    deduped = materialise(dedupe_alerts(validated, (*ALERT_KEY, "reject")))
    is_valid = col("reject.reason").isNull()
    rejects = deduped.filter(~is_valid).select("reject.*").drop("snapshot_no")
    return with_local_time(deduped.filter(is_valid), cities, daylight_saving), rejects


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named snapshot sources into distinct sightings, each with its number of `copies` and its `sources`."""
    names = sorted(sources)
    snapshots = union_all(
        sources[name].select(
            "city",
            poll_epoch_seconds("time_stamp").alias("seen_at"),
            "alerts",
            lit(n).alias("source"),
        )
        for n, name in enumerate(names)
    )
    validated = validate_alerts(
        snapshots.withColumn("fault", when(col("seen_at").isNull(), "bad_time"))
    )
    source_labels = [
        when(bool_or(col("source") == n), name) for n, name in enumerate(names)
    ]
    return (
        validated.filter(col("reason").isNull())
        .groupBy("city", "seen_at", "type", "lat", "lng")
        .agg(
            count("*").alias("copies"),
            array_compact(array(*source_labels)).alias("sources"),
        )
    )


def _validate_archive(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    fault = (
        when(col("utc_offset_s").isNull(), "unknown_city")
        .when(col("seen_at").isNull(), "bad_time")
        .when(col("alerts").isNull(), "no_alerts")
    )
    if UNPARSED_TEXT_COLUMN not in snapshots.columns:
        snapshots = snapshots.withColumn(UNPARSED_TEXT_COLUMN, lit(None).cast("string"))
    with_time_zone = attach_time_zone(snapshots, cities, "left")
    flagged = with_time_zone.withColumn(
        "seen_at", poll_epoch_seconds("time_stamp")
    ).withColumn("fault", fault)
    return validate_alerts(
        flagged.withColumn(
            "rejected_list", when(col("fault").isNotNull(), col("alerts"))
        )
    )


def _alert_fields() -> dict[str, Column]:
    return {
        "type": col("alert.type"),
        "subtype": col("alert.subtype"),
        **cast_numerics("alert"),
    }
