"""Raw archive of snapshots as received, partitioned by city and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    split,
    timestamp_seconds,
    try_element_at,
    try_make_timestamp,
    unix_seconds,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from roadbeat import schemas
from roadbeat.functions.clock import (
    HOUR_S,
    format_hour,
    period_start,
    poll_epoch_seconds,
)
from roadbeat.functions.numbers import any_double
from roadbeat.operators.decoding import parse_snapshots
from roadbeat.operators.time_ranges import TimeRanges
from roadbeat.sources.filesystem import Location
from roadbeat.sources.folders import (
    append_partitioned,
    partition_and_sort,
    folder_name,
    read_partitioned,
    stream_partitioned,
)
from roadbeat.workspace import cached


class MessageArchive:
    """Parquet archive of raw topic messages, partitioned as `topic_dir=<topic>/hour_dir=<YYYY-MM-DDTHH>`.

    Messages are partitioned by the UTC hour of their snapshot. Those without a valid timestamp
    fall back to their arrival hour and have `timed` set to false.
    """

    _FOLDERS = ("topic", "hour")
    _SCHEMA = f"{schemas.TOPIC_MESSAGES}, hour_start bigint, timed boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)

    def add(self, messages: DataFrame) -> None:
        """Append messages idempotently, skipping those already archived.

        Duplicates of a message always map to the same partition, so deduplication reads only the
        offsets in the affected hourly partitions, regardless of the archive's size.
        """
        self.add_timed(parse_snapshots(messages, "payload"))

    def add_timed(self, messages: DataFrame) -> None:
        """Like `add`, but skip payload parsing for messages that already have a `time_stamp` column."""
        poll_time = poll_epoch_seconds("time_stamp")
        hour_start = period_start(
            coalesce(poll_time, unix_seconds("arrived_at")), HOUR_S
        )
        hourly_df = messages.select(
            *schemas.MESSAGE_COLUMNS,
            hour_start.alias("hour_start"),
            poll_time.isNotNull().alias("timed"),
        )
        if not self._root.exists():
            self._append(hourly_df)
            return
        with cached(hourly_df) as incoming_df:
            archived_df = self.read(TimeRanges.of(incoming_df, "hour_start"))
            self._append(
                incoming_df.join(archived_df, list(schemas.MESSAGE_KEY), "left_anti")
            )

    def read(self, hours: TimeRanges | None = None) -> DataFrame:
        """Read archived messages, optionally filtering `hour_start` to the given ranges."""
        schema = StructType.fromDDL(self._SCHEMA)
        patterns = (
            None
            if hours is None
            else [f"*/hour_dir={date}T*" for date in hours.dates()]
        )
        df = read_partitioned(
            self.spark, self._root.path, schema, self._FOLDERS, patterns=patterns
        )
        return df if hours is None else df.filter(hours.hold("hour_start"))

    def snapshots(self) -> DataFrame:
        """Parse archived messages into the `scan_snapshots` schema, using the topic as the city."""
        return _parse_archived_messages(self.read())

    def stream_snapshots(self) -> DataFrame:
        """Stream parsed snapshots, processing each file once regardless of its hourly partition."""
        return _parse_archived_messages(
            stream_partitioned(self.spark, self._root.path, self._SCHEMA)
        )

    def _append(self, df: DataFrame) -> None:
        with_hour_df = df.withColumn("hour", format_hour("hour_start", "T"))
        sorted_df = partition_and_sort(
            with_hour_df, self._FOLDERS, ["msg_offset"], distinct=True
        )
        append_partitioned(sorted_df.drop("hour"), self._root.path, self._FOLDERS)


def scan_snapshots(
    spark: SparkSession, root: str, cities: Sequence[str] = ()
) -> DataFrame:
    """Read JSON lines under `<root>/<city>/hourly/YYYY/MM/DD/HH` for `cities` (default: all).

    The result follows `schemas.ARCHIVED_SNAPSHOTS`. An unparseable timestamp or alert list becomes
    null, and the raw line is kept in `unread_text`. The city comes from the directory name, or from
    the line itself if that name is the hash that `folder_name` produces for an unsafe name.
    """
    if not Location(spark, root).exists():
        raise FileNotFoundError(f"there is no archive at {root}")
    city_dirs = (Location(spark, f"{root}/{city}/hourly") for city in cities or ["*"])
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines_df = reader.text(
        [city_dir.path for city_dir in city_dirs if city_dir.last_match()]
    )
    path_segments = split("_metadata.file_path", "/")
    year, month, day, hour = (
        try_element_at(path_segments, lit(i)).try_cast("int") for i in range(-5, -1)
    )
    city = url_decode(
        replace(try_element_at(path_segments, lit(-7)), lit("+"), lit("%2B"))
    )
    archive_hour = try_make_timestamp(
        year, month, day, hour, lit(0), lit(0), lit("UTC")
    )
    raw_df = lines_df.select(
        "value", city.alias("city"), archive_hour.alias("archive_hour")
    )
    is_hashed = col("city") == folder_name("stated_city")
    resolved_city = when(is_hashed, col("stated_city")).otherwise(col("city"))
    return _with_unparsed_text(
        parse_snapshots(raw_df, "value", any_double).withColumn("city", resolved_city),
        "value",
    )


def _parse_archived_messages(archived_df: DataFrame) -> DataFrame:
    raw_df = archived_df.withColumns(
        {"city": col("topic"), "archive_hour": timestamp_seconds("hour_start")}
    )
    return _with_unparsed_text(parse_snapshots(raw_df, "payload"), "payload")


def _with_unparsed_text(df: DataFrame, text_col: str) -> DataFrame:
    is_unparsed = col("time_stamp").isNull() | col("alert_count").isNull()
    return df.select(
        *schemas.SNAPSHOT_COLUMNS,
        when(is_unparsed, col(text_col)).alias(schemas.UNPARSED_TEXT_COLUMN),
    )
