"""Data quality checks on the feed: field profiling, outages, message lag and daylight saving."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    floor,
    get,
    inline,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from roadbeat.functions.clock import (
    HOUR_S,
    LIVE_TTL_S,
    wall_clock_epoch,
    epoch_to_date,
    format_minute,
    is_valid_poll_time,
    local_standard_epoch,
    period_index,
    period_start,
    poll_epoch_seconds,
    weekday_name,
)
from roadbeat.functions.json_values import json_kind, get_parsed_field
from roadbeat.operators.cities import attach_time_zone
from roadbeat.operators.decoding import parse_objects, parse_snapshots
from roadbeat.operators.live import flatten_live_alerts
from roadbeat.operators.relational import evaluate_once
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.schemas import MESSAGE_KEY


def profile_feed_fields(lines: DataFrame) -> DataFrame:
    """Profile snapshot and alert fields, counting the occurrences and lines for each field and JSON type."""

    def describe_fields(level: str, field_map: Column) -> Column:
        def describe_entry(entry: Column) -> Column:
            kind = json_kind(entry["value"])
            return struct(
                lit(level).alias("level"),
                entry["key"].alias("field"),
                kind.alias("kind"),
            )

        return coalesce(transform(map_entries(field_map), describe_entry), array())

    alerts = get_parsed_field("document", ".alerts", "array<map<string,variant>>")
    alert_fields = coalesce(
        flatten(transform(alerts, lambda alert: describe_fields("alert", alert))),
        array(),
    )
    snapshot_fields = describe_fields(
        "snapshot", get_parsed_field("document", "", "map<string,variant>")
    )
    objects = parse_objects(lines, "line_text")

    # Flag each field's first occurrence in a line's sorted array, so counting lines needs no extra shuffle.
    def flag_first_occurrence(entry: Column, index: Column) -> Column:
        return entry.withField("is_first", ~get("fields", index - 1).eqNullSafe(entry))

    return (
        evaluate_once(objects, fields=sort_array(concat(snapshot_fields, alert_fields)))
        .select(inline(transform("fields", flag_first_occurrence)))
        .groupBy("level", "field", "kind")
        .agg(count("*").alias("occurrences"), count_if("is_first").alias("lines"))
    )


def find_feed_outages(snapshots: DataFrame, max_gap_s: int = LIVE_TTL_S) -> DataFrame:
    """Find gaps longer than `max_gap_s` between consecutive polls of a city.

    No such gap fits inside a time slot of that length, so only each slot's first and last poll are
    needed. The per-city window sees at most 288 rows per day, regardless of the city's volume.
    """
    poll_time = floor("time_stamp")
    slots = (
        snapshots.filter(is_valid_poll_time("time_stamp") & col("alerts").isNotNull())
        .groupBy("city", period_index(poll_time, max_gap_s).alias("slot"))
        .agg(F.min(poll_time).alias("next_poll"), F.max(poll_time).alias("slot_end"))
    )
    last_poll = F.lag("slot_end").over(Window.partitionBy("city").orderBy("slot"))
    gaps = slots.select("city", last_poll.alias("last_poll"), "next_poll")
    return gaps.withColumn("gap_s", col("next_poll") - col("last_poll")).filter(
        col("gap_s") > max_gap_s
    )


def message_lag_report(messages: DataFrame, stale_s: int = LIVE_TTL_S) -> DataFrame:
    """Report the late and out-of-order snapshot counts and the maximum lag per topic and arrival hour."""
    seen_at = col("seen_at")
    timestamps = parse_snapshots(messages, "payload").select(
        *MESSAGE_KEY,
        unix_seconds("arrived_at").alias("arrived"),
        poll_epoch_seconds("time_stamp").alias("seen_at")
    )
    # Sequence timestamped messages separately, so each is compared with the previous timestamped one.
    sequence_key = ("topic", "is_timed")
    partitioned = range_partition_into_slices(
        timestamps.distinct().withColumn("is_timed", seen_at.isNotNull()),
        (*sequence_key, "msg_offset"),
    )
    lag = col("arrived") - seen_at
    return (
        with_row_numbers(partitioned, sequence_key, ["msg_offset"], previous="seen_at")
        .groupBy("topic", period_start("arrived", HOUR_S).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count(seen_at).alias("timed"),
            count_if(lag >= stale_s).alias("stale"),
            count_if(seen_at < col("previous_seen_at")).alias("out_of_order"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def live_intake_report(messages: DataFrame) -> DataFrame:
    """Count, per topic, the alerts that the live table accepts and the messages or alerts it rejects for each reason.

    Redelivered messages are counted once.
    """
    level = when(col("position").isNull(), "message").otherwise("alert")
    outcome = coalesce("reason", lit("accepted"))
    validated = (
        flatten_live_alerts(messages)
        .select(*MESSAGE_KEY, "position", "reason")
        .distinct()
    )
    return validated.groupBy(
        "topic", level.alias("level"), outcome.alias("outcome")
    ).count()


def daylight_saving_local_time(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare each poll's local standard time with its wall-clock time to show the effect of daylight saving."""
    polls = observations.groupBy("city", "seen_at").agg(
        count("*").alias("observations")
    )
    local_times = attach_time_zone(polls, cities).withColumns(
        {
            "standard": local_standard_epoch("seen_at", "utc_offset_s"),
            "civil": wall_clock_epoch("seen_at", "tz_name"),
        }
    )
    return local_times.select(
        "city",
        "seen_at",
        "observations",
        format_minute("standard").alias("standard_time"),
        format_minute("civil").alias("civil_time"),
        weekday_name(epoch_to_date("civil")).alias("civil_weekday"),
        (col("civil") - col("standard")).cast("int").alias("shift_s"),
        (epoch_to_date("civil") != epoch_to_date("standard")).alias("date_differs"),
    )
