"""Streaming job that copies topic messages into the hourly archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from roadbeat.functions.clock import date_and_hour_columns
from roadbeat.sources.archive import MessageArchive
from roadbeat.sources.table import MicroBatch
from roadbeat.streaming.job import StreamJob


class HourlyArchiveJob(StreamJob):
    """Archives each topic message exactly once. Schedule `catch_up` to run hourly."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.archive = MessageArchive(spark, f"{job_dir}/archive")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Archive the batch. The archive deduplicates both replayed batches and redelivered messages."""
        self.archive.add(batch_df)

    def result(self) -> DataFrame:
        """Return message counts, payload sizes and offset ranges per topic and hour."""
        return (
            self.archive.read()
            .withColumns(date_and_hour_columns("hour_start"))
            .groupBy("topic", "date", "hour")
            .agg(
                count("*").alias("messages"),
                count_if(~col("timed")).alias("untimed"),
                coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
