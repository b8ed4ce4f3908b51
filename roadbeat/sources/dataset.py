"""Readers for a data directory with one `<table>.parquet` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat import schemas
from roadbeat.sources.folders import default_batch_bytes

TABLE_SCHEMAS = {
    "cities": schemas.CITIES,
    "feed_lines": schemas.FEED_LINES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "archived_snapshots": schemas.ARCHIVED_SNAPSHOTS,
    "compacted_snapshots": schemas.ARCHIVED_SNAPSHOTS,
    "observations": schemas.OBSERVATIONS,
    "stored_alerts": schemas.STORED_ALERTS,
    "page_requests": schemas.PAGE_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read one input table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option(
        "maxBytesPerTrigger", batch_bytes or default_batch_bytes(spark)
    )
    # A glob pattern allows the path to be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
