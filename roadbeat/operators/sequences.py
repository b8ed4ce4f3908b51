"""Row numbering and lag/lead for groups that are too large for a single task.

A window partitioned by city, topic or alert would process an entire group in one task. These operators
split each group into slices, apply the window per slice, and pass only boundary values between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from roadbeat.functions.clock import DAY_S, period_index
from roadbeat.operators.relational import window_by
from roadbeat.workspace import materialise


def range_partition_into_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols` into roughly equal partitions, adding the partition ID as `slice`.

    Range boundaries are sampled, so the result is materialised to give every consumer the same slices.
    """
    return materialise(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )


def with_row_numbers(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    previous: str | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number per group across the slices from `range_partition_into_slices`.

    If `previous` names a column, its value in the preceding row is added as `previous_<column>`.
    Group columns must not be null.
    """
    lag_col = col(previous) if previous else lit(None).cast("long")
    last_value = max_by(lag_col, struct(*order_cols)) if previous else F.max(lag_col)
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    # Only groups that span a slice boundary have rows here, so the size of this table scales
    # with the number of tasks rather than the data volume.
    slice_offsets = (
        sliced.groupBy(*group_cols, "slice")
        .agg(count("*").alias("rows"), last_value.alias("last_value"))
        .select(
            *group_cols,
            "slice",
            (F.sum("rows").over(group_window) - col("rows")).alias("rows_before"),
            lag("last_value").over(group_window).alias("value_before"),
        )
        .filter(col("rows_before") > 0)
    )
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    numbered = sliced.withColumns(
        {
            "place": row_number().over(slice_window),
            "value_above": lag(lag_col).over(slice_window),
        }
    ).join(broadcast(slice_offsets), [*group_cols, "slice"], "left")

    new_cols = {"position": coalesce("rows_before", lit(0)) + col("place")}
    if previous:
        is_first = col("place") == 1
        new_cols[f"previous_{previous}"] = when(
            is_first, col("value_before")
        ).otherwise(col("value_above"))
    return numbered.withColumns(new_cols).drop(
        "slice", "place", "rows_before", "value_before", "value_above"
    )


def with_day_overlap(sightings: DataFrame, overlap_s: int) -> DataFrame:
    """Assign each sighting to its own `day` and replicate it to any other day within `overlap_s`.

    In `day_window`, each original row can then access all neighbours up to `overlap_s` away. The
    caller applies its window functions and then filters on `is_original_row`.
    """
    seen_at = col("seen_at")
    days = sequence(
        period_index(seen_at - overlap_s, DAY_S),
        period_index(seen_at + overlap_s, DAY_S),
    )
    return sightings.withColumn("day", explode(days))


def day_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a time-ordered window per key and day. At one row per second, it stays small even for a hot key."""
    return window_by(*key_cols, "day").orderBy("seen_at")


def is_original_row() -> Column:
    """Return whether a row from `with_day_overlap` is the original rather than a copy in another day."""
    return period_index("seen_at", DAY_S) == col("day")
