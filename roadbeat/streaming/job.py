"""Base class for streaming jobs, providing table storage, checkpointing and exactly-once micro-batches."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadbeat.sources.filesystem import Location
from roadbeat.sources.table import LOG_LAYOUT, MicroBatch, TableLayout, Table
from roadbeat.workspace import work_scope

DEFAULT_INTERVAL_S = 2


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checkpoint = Location(spark, folder) / "checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations before `process`. As part of the streaming plan, they are built only once."""
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def follow(
        self, stream: DataFrame, interval_s: float = DEFAULT_INTERVAL_S
    ) -> StreamingQuery:
        """Start processing `stream` every `interval_s` seconds, until the returned query is stopped."""
        return self._start(stream, processingTime=f"{interval_s} seconds")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._start(stream, availableNow=True).awaitTermination()
        if not (self._checkpoint / "commits/*").last_match():
            # No input file has arrived yet. Process an empty batch to create the tables so they can be read.
            self.process(
                self.prepare(self.spark.createDataFrame([], stream.schema)),
                MicroBatch(self.folder, 0),
            )
        return self.result()

    def table(self, name: str, layout: TableLayout = LOG_LAYOUT) -> Table:
        """Return the named table in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        writer = self.prepare(stream).writeStream.foreachBatch(self._handle)
        return (
            writer.option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it distinguishes a restart from a new stream.
        query_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        with work_scope():
            self.process(df, MicroBatch(query_id, batch_id))
