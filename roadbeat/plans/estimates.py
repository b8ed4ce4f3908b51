"""Sketch-based approximate aggregations over the observations."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import sketches
from roadbeat.sources.dataset import read_table, stream_table
from roadbeat.sources.table import TableLayout, Table
from roadbeat.streaming.heavy_cells import HeavyCells
from roadbeat.workspace import create_work_folder

DAILY_SKETCHES_LAYOUT = TableLayout(key=("date", "city", "type"), order=("date",))


def approx_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct alert count after cleaning: by city, by type and overall."""
    return sketches.approx_distinct_alerts(read_table(spark, data_dir, "observations"))


def approx_weekly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a sketch per city, type and date, and use them to estimate rolling weekly distinct alert counts."""
    table = Table(
        spark,
        output_dir or create_work_folder(spark, "sketches"),
        DAILY_SKETCHES_LAYOUT,
    )
    table.upsert(
        sketches.daily_alert_sketches(read_table(spark, data_dir, "observations"))
    )
    return sketches.rolling_distinct_alerts(table.read())


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote quantiles per city and type to identify unusual impact sizes."""
    return sketches.approx_vote_quantiles(read_table(spark, data_dir, "observations"))


def approx_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a bounding box per city that covers nearly all observations and excludes outliers."""
    return sketches.approx_map_extent(read_table(spark, data_dir, "observations"))


def approx_heavy_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the stream's heavy hitters: grid cells that account for a large share of all observations."""
    job = HeavyCells(spark, output_dir or create_work_folder(spark, "heavy-cells"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))
