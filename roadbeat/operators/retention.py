"""Raw archive maintenance: snapshot deduplication and retention checks for archived hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex, unix_millis, when

from roadbeat.functions.clock import HOUR_S
from roadbeat.functions.json_values import json_text
from roadbeat.operators.relational import first_per_key, prepare_for_skew_join
from roadbeat.schemas import UNPARSED_TEXT_COLUMN

# Topic retention period: 36 hours minus one millisecond.
RETENTION_MS = 129_599_999


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by content, keeping the earliest `archive_hour`. No validation is applied."""
    hashed = snapshots.withColumn("content", _content_hash(snapshots))
    return first_per_key(hashed, ["content"], ["archive_hour"]).drop("content")


def is_compaction_valid(snapshots: DataFrame, compacted: DataFrame) -> bool:
    """Return whether `compacted` exactly matches the output of `deduplicate_snapshots`."""
    expected = snapshots.groupBy(_content_hash(snapshots)).agg(F.min("archive_hour"))
    actual = compacted.select(_content_hash(compacted), "archive_hour")
    return expected.exceptAll(actual).union(actual.exceptAll(expected)).isEmpty()


def flag_removable_hours(
    hourly: DataFrame,
    compacted: DataFrame,
    as_of: int,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Flag whether each city and hour in the `hourly` archive is `removable` at epoch second `as_of`.

    An hour is removable if it has `expired` (it ended more than `retention_ms` ago) and none of its
    `snapshots` is `uncovered` (each exists unchanged in the `compacted` archive, under any hour).
    """
    snapshot_counts = hourly.groupBy(
        _content_hash(hourly).alias("content"), "city", "archive_hour"
    ).count()
    compacted_hashes = (
        compacted.select(_content_hash(compacted).alias("content"))
        .distinct()
        .withColumn("is_kept", lit(True))
    )
    hours = (
        snapshot_counts.join(prepare_for_skew_join(compacted_hashes), "content", "left")
        .groupBy("city", "archive_hour")
        .agg(
            F.sum("count").alias("snapshots"),
            F.sum(when(col("is_kept"), 0).otherwise(col("count"))).alias("uncovered"),
        )
    )
    expired = unix_millis("archive_hour") < 1000 * (as_of - HOUR_S) - retention_ms
    return hours.withColumns(
        {"expired": expired, "removable": expired & (col("uncovered") == 0)}
    )


def _content_hash(snapshots: DataFrame) -> Column:
    """Hash each snapshot's content, so that duplicates can be found without comparing or shuffling alert arrays."""
    text = (
        col(UNPARSED_TEXT_COLUMN)
        if UNPARSED_TEXT_COLUMN in snapshots.columns
        else lit(None).cast("string")
    )
    # Adding zero normalises -0.0 to 0.0.
    values = struct(
        "city", (col("time_stamp") + 0.0).alias("time"), "alerts", text.alias("text")
    )
    return unhex(sha2(json_text(values), 256))
