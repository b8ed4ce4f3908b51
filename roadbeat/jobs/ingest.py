"""Snapshot ingestion from the collectors to the topics, and archive compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, unix_seconds, when

from roadbeat.functions.clock import epoch_to_date
from roadbeat.operators.decoding import tag_city
from roadbeat.operators.retention import deduplicate_snapshots, is_compaction_valid
from roadbeat.sources.stores import DAILY_ARCHIVE_LAYOUT
from roadbeat.sources.table import TableLayout, Table
from roadbeat.sources.topics import LINE_ORDER, Topics
from roadbeat.workspace import materialise

REJECTED_LINES_LAYOUT = TableLayout(key=LINE_ORDER, is_sparse=True)


def publish_snapshots(lines: DataFrame, topics: Topics, quarantine_path: str) -> None:
    """Tag collector lines with their city and publish them. Quarantine lines that are not valid JSON objects."""
    is_object = col("message").isNotNull()
    tagged = materialise(
        tag_city(lines).withColumn("line_text", when(~is_object, col("line_text")))
    )
    rejected = tagged.filter(~is_object).select(
        *LINE_ORDER, lit("not_object").alias("reason"), "line_text"
    )
    quarantine = Table(lines.sparkSession, quarantine_path, REJECTED_LINES_LAYOUT)
    quarantine.upsert(
        rejected.subtract(quarantine.read()) if quarantine.exists() else rejected
    )
    topics.publish(tagged.filter(is_object))


def compact_archive(snapshots: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated snapshots partitioned by city and date, overwriting any previous output.

    Skips the write if the output already contains exactly these snapshots. Returns compaction metrics
    per city and date: the input row count, and the output row and alert counts.
    """
    date = epoch_to_date(unix_seconds("archive_hour"))
    table = Table(snapshots.sparkSession, output_path, DAILY_ARCHIVE_LAYOUT)
    if not (table.exists() and is_compaction_valid(snapshots, table.read())):
        table.replace(deduplicate_snapshots(snapshots).withColumn("date", date))

    input_counts = snapshots.groupBy("city", date.alias("date")).agg(
        count("*").alias("rows_in")
    )
    output_counts = (
        table.read()
        .groupBy("city", "date")
        .agg(
            count("*").alias("rows_kept"),
            F.sum(array_size("alerts")).alias("alerts_kept"),
        )
    )
    return input_counts.join(output_counts, ["city", "date"], "left").fillna(0)
