"""Per-city topics backed by Kafka or the file system.

Both backends publish tagged collector lines and expose a stream matching `schemas.TOPIC_MESSAGES`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from roadbeat import schemas
from roadbeat.session import core_count
from roadbeat.sources.filesystem import Location
from roadbeat.sources.folders import (
    append_partitioned,
    partition_and_sort,
    read_partitioned,
    stream_partitioned,
)

LINE_ORDER = ("file_path", "line_no")

# Maximum number of Kafka messages per core in one micro-batch.
_MESSAGES_PER_CORE = 200_000


class FolderTopics:
    """Topics stored as Parquet, partitioned by topic. Each message records its source line and poll time."""

    _FOLDERS = ("topic",)
    _ORIGIN = "file_path string, line_no bigint, replaced_city string, time_stamp double, hash bigint"
    _SCHEMA = f"{schemas.TOPIC_MESSAGES}, {_ORIGIN}"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)

    def publish(self, tagged_df: DataFrame) -> None:
        """Append unpublished lines to their topics. Offsets increase in line order but are not contiguous.

        Lines are deduplicated by file path, line number and payload hash. A rerun therefore reads no stored
        payloads and appends nothing, while a file that has grown contributes only its new lines.
        """
        messages = tagged_df.select(
            "topic",
            col("message").alias("payload"),
            *LINE_ORDER,
            "replaced_city",
            "time_stamp",
        )
        messages = messages.withColumn("hash", xxhash64("payload"))
        first_offset = 0
        if self._root.exists():
            published_df = self.read()
            first_offset = published_df.agg(
                zeroifnull(F.max("msg_offset") + 1)
            ).first()[0]
            messages = messages.join(published_df, [*LINE_ORDER, "hash"], "left_anti")
        with_offsets_df = partition_and_sort(
            messages, self._FOLDERS, LINE_ORDER
        ).withColumns(
            {
                "msg_offset": monotonically_increasing_id() + first_offset,
                "arrived_at": current_timestamp(),
            }
        )
        append_partitioned(with_offsets_df, self._root.path, self._FOLDERS)

    def read(self) -> DataFrame:
        """Read all published messages."""
        return read_partitioned(
            self.spark, self._root.path, StructType.fromDDL(self._SCHEMA), self._FOLDERS
        )

    def stream(self) -> DataFrame:
        """Read messages from all topics as a single stream."""
        return stream_partitioned(self.spark, self._root.path, schemas.TOPIC_MESSAGES)


class KafkaTopics:
    """Topics on a Kafka cluster. Requires the spark-sql-kafka connector."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, topics: Sequence[str]
    ):
        self.spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._topics = topics

    def publish(self, tagged_df: DataFrame) -> None:
        """Publish lines to their topics. Task retries may produce duplicates, which the cleaning step removes."""
        to_kafka_records(tagged_df).write.format("kafka").options(
            **self._connection
        ).save()

    def stream(self) -> DataFrame:
        """Read messages from all topics as a single stream."""
        options = {
            **self._connection,
            "subscribe": ",".join(self._topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": _MESSAGES_PER_CORE * core_count(self.spark),
            # A city's topic usually has one partition, which would otherwise be read by a single task.
            "minPartitions": core_count(self.spark),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


Topics = FolderTopics | KafkaTopics


def to_kafka_records(tagged_df: DataFrame) -> DataFrame:
    """Convert tagged lines to the Kafka sink schema.

    Kafka guarantees ordering only per producer and key, so each file must be sent by a single task.
    """
    sorted_df = tagged_df.repartition("file_path").sortWithinPartitions(*LINE_ORDER)
    return sorted_df.select(
        "topic", col("file_path").alias("key"), col("message").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages, encoding the partition in the offset's high bits for uniqueness."""
    return records.select(
        "topic",
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "msg_offset"
        ),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
