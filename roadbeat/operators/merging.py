"""Incremental updates: upsert new sightings into the cleaned table and adjust the daily counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from roadbeat.functions.clock import epoch_to_date
from roadbeat.functions.geo import float32_coordinates
from roadbeat.operators.cities import attach_time_zone
from roadbeat.operators.cleaning import CLEANED_COLUMNS
from roadbeat.operators.relational import range_partition_with_bands
from roadbeat.schemas import ALERT_KEY
from roadbeat.workspace import materialise

COUNT_KEY = ("date", "type", "city")


def with_utc_time(stored: DataFrame, cities: DataFrame) -> DataFrame:
    """Derive the UTC `seen_at` from each cleaned alert's local time; null if its city is no longer in `cities`."""
    with_time_zone = attach_time_zone(stored, cities, "left")
    return with_time_zone.withColumn(
        "seen_at", col("time_stamp") - col("utc_offset_s")
    ).select(*CLEANED_COLUMNS)


def left_join_stored(
    incoming: DataFrame, stored: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Left-join incoming rows to a stored table that may be far larger.

    A plain left join would shuffle the stored table. Materialising the incoming rows first gives Spark
    their size, so for a small batch it broadcasts the keys and only scans the stored table.
    """
    incoming = materialise(incoming)
    return incoming.join(
        stored.join(incoming, list(join_key), "left_semi"), list(join_key), "left"
    )


def find_alert_upserts(
    candidates: DataFrame, stored: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return candidates that are new or sort strictly before the stored row with the same alert key.

    Rows are compared by `order_cols`, nulls last. `replaced` holds the stored row's values for those
    columns and is null for a new alert. Both sides have one row per alert, so the join has no key skew.
    Only the key and `order_cols` are read from the stored table.
    """

    def build_sort_key(values: Column) -> Column:
        parts = (
            part
            for name in order_cols
            for part in (values[name].isNull(), values[name])
        )
        return struct(*(part.alias(f"part_{i}") for i, part in enumerate(parts)))

    values = struct(*order_cols)
    replaced = col("replaced")
    joined = left_join_stored(
        candidates, stored.select(*ALERT_KEY, values.alias("replaced")), ALERT_KEY
    )
    return joined.filter(
        replaced.isNull() | (build_sort_key(values) < build_sort_key(replaced))
    )


def find_colocated_alerts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored alerts a candidate may replace or share a map point with (same city, type and float32 position)."""
    key_cols = [col("city"), col("type"), *float32_coordinates().values()]
    candidate_keys = materialise(
        candidates.select(
            *(key_col.alias(f"wanted_{i}") for i, key_col in enumerate(key_cols))
        )
    )
    return stored.join(
        candidate_keys,
        [
            key_col == col(name)
            for key_col, name in zip(key_cols, candidate_keys.columns)
        ],
        "left_semi",
    )


def apply_alert_upserts(
    stored: DataFrame, colocated: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Apply the output of `find_alert_upserts` to the stored alerts, range-partitioning by city, time and latitude.

    `colocated` must include every row being replaced. Each replaced row emits a tombstone to its own partition,
    so the single shuffle that orders the table also handles any number of deletes.
    """
    replaced = colocated.join(
        upserts.filter(col("replaced").isNotNull()), list(ALERT_KEY), "left_semi"
    )
    tombstones = replaced.select(*ALERT_KEY, "time_stamp", lit(True).alias("withdrawn"))
    combined = stored.unionByName(upserts.select(*stored.columns)).unionByName(
        tombstones, allowMissingColumns=True
    )
    has_tombstone = F.max("withdrawn").over(
        Window.partitionBy("city", "time_stamp", "band", "lat", "lng", "type")
    )
    flagged = range_partition_with_bands(combined, "city", "time_stamp").withColumn(
        "withdrawn", has_tombstone
    )
    return flagged.filter(col("withdrawn").isNull()).select(*stored.columns)


def affected_count_keys(upserts: DataFrame) -> DataFrame:
    """Return the distinct old and new (date, type, city) keys of the rows from `find_alert_upserts`."""
    dates = array_compact(
        array(epoch_to_date("time_stamp"), epoch_to_date("replaced.time_stamp"))
    )
    return upserts.select(explode(dates).alias("date"), "type", "city").distinct()


def compute_count_deltas(upserts: DataFrame) -> DataFrame:
    """Compute the net change to each daily count from the output of `find_alert_upserts`.

    Each upsert contributes +1 to its new date and -1 to the date of the row it replaces, if any.
    """
    deltas = array(
        struct(epoch_to_date("time_stamp").alias("date"), lit(1).alias("shift")),
        struct(
            epoch_to_date("replaced.time_stamp").alias("date"), lit(-1).alias("shift")
        ),
    )
    return (
        upserts.select("type", "city", inline(deltas))
        .filter(col("date").isNotNull())
        .groupBy(*COUNT_KEY)
        .agg(F.sum("shift").alias("shift"))
        .filter(col("shift") != 0)
    )


def compute_count_changes(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the old and new count for each delta, with the `action` (insert, update or delete) to apply."""
    old_count = col("old_count")
    new_count = col("new_count")
    return (
        deltas.join(counts, list(COUNT_KEY), "left")
        .withColumn("old_count", coalesce("count", lit(0)))
        .withColumn("new_count", old_count + col("shift"))
        .withColumn(
            "action",
            when(old_count == 0, "insert")
            .when(new_count == 0, "delete")
            .otherwise("update"),
        )
        .select(*COUNT_KEY, old_count, new_count, "action")
    )
