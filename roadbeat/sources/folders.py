"""Readers and writers for datasets partitioned by city, topic, date or hour.

Partition values come from the feed and may be empty, very long or non-ASCII. A column such as `city` is
therefore partitioned as `city_dir=<safe name>` and also kept in the data to preserve its original value.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha1, when
from pyspark.sql.types import StringType, StructField, StructType

from roadbeat.functions import ColumnOrName, as_column
from roadbeat.session import core_count, session_setting
from roadbeat.sources.filesystem import Location

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"


def folder_name(value: ColumnOrName) -> Column:
    """Return `value` if it is a safe directory name on any file system, else `~` plus its SHA-1 hash."""
    text = as_column(value).cast("string")
    return when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(
        concat(lit("~"), sha1(text))
    )


def partition_columns(columns: Sequence[str]) -> list[str]:
    """Return the partition column names derived from `columns`."""
    return [f"{column}_dir" for column in columns]


def partition_and_sort(
    df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    distinct: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Add the partition columns, then sort by those columns and `sort_by`.

    Range partitioning spreads a large output partition over many tasks, while a small one still
    gets a single file. File names within a directory also follow the sort order. Duplicates fall
    in the same range, so `distinct` needs no extra shuffle. Set `in_ranges` to skip the shuffle
    if the input is already range-partitioned in this order.
    """
    partition_cols = partition_columns(partition_by)
    partitioned_df = df.withColumns(
        dict(zip(partition_cols, map(folder_name, partition_by)))
    )
    if not in_ranges:
        partitioned_df = partitioned_df.repartitionByRange(*partition_cols, *sort_by)
    return (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*partition_cols, *sort_by)


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append the output of `partition_and_sort` to the partitioned Parquet dataset at `path`."""
    # Jobs stage their files by attempt ID. A unique ID prevents this job from committing
    # files left behind by a killed job, which would write duplicate rows.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )
    # Opening files is slow, so even a small write benefits from all cores if it spans many partitions.
    with session_setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k"
    ):
        writer.mode("append").partitionBy(*partition_columns(partition_by)).parquet(
            path
        )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    filters: Mapping[str, object] | None = None,
    patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a partitioned Parquet dataset, pruning partitions that cannot match `filters`.

    `patterns` restricts file listing to subdirectories that match one of the globs. Filtering the
    first `partition_by` column by a list of path-safe names has the same effect.
    """
    paths = [path]
    partition_cols = partition_columns(partition_by)
    filters = dict(filters or {})
    if partition_by and isinstance(filters.get(partition_by[0]), list):
        patterns = [f"{partition_cols[0]}={{{','.join(filters.pop(partition_by[0]))}}}"]
    if patterns is not None:
        candidates = (Location(spark, path) / pattern for pattern in patterns)
        paths = [candidate.path for candidate in candidates if candidate.last_match()]
    read_schema = StructType(
        [*schema.fields, *(StructField(name, StringType()) for name in partition_cols)]
    )
    # Cap listing parallelism; by default Spark starts one task per directory.
    with session_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        core_count(spark),
    ):
        df = spark.read.schema(read_schema).option("basePath", path).parquet(*paths)
    for column, partition_col in zip(partition_by, partition_cols):
        if column in filters:
            df = df.filter(col(partition_col) == folder_name(lit(filters[column])))
    return df.drop(*partition_cols)


def stream_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under `path` as a stream."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=default_batch_bytes(spark)
    )
    return reader.schema(schema).parquet(path)


def default_batch_bytes(spark: SparkSession) -> int:
    """Return 128 MB per core, so a large backlog is processed in batches that a restart need not repeat."""
    return core_count(spark) * (128 << 20)
