"""Current and historical live map state, derived from the observations table."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import live, replay
from roadbeat.plans.defaults import AS_OF
from roadbeat.sources.dataset import read_table, read_tables


def live_alerts_json(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Build the API's JSON document of active alerts for each city."""
    return live.live_alerts_json(
        _read_active_alerts(spark, data_dir, as_of),
        read_table(spark, data_dir, "cities"),
    )


def live_alert_pages(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Build the API's documents in pages of 100 alerts, for cities with too many alerts for a single document."""
    return live.live_alert_pages(
        _read_active_alerts(spark, data_dir, as_of),
        read_table(spark, data_dir, "cities"),
    )


def live_geojson(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Build a GeoJSON feature collection of the active alerts for each city."""
    return live.geojson_collection(
        _read_active_alerts(spark, data_dir, as_of),
        read_table(spark, data_dir, "cities"),
    )


def live_markers(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Add a marker category and title to each active alert."""
    return live.with_markers(_read_active_alerts(spark, data_dir, as_of))


def live_impact(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Compute each active alert's size on the impact map from its vote count."""
    return live.with_impact(
        _read_active_alerts(spark, data_dir, as_of),
        read_table(spark, data_dir, "cities"),
    )


def latest_alert_state(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Reconstruct the latest state and expiry time of every alert that was ever live."""
    return live.latest_alert_state(read_table(spark, data_dir, "observations"), as_of)


def live_map_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full live map history, returning active alerts and total impact per city and minute."""
    return replay.live_map_replay(read_table(spark, data_dir, "observations"))


def peak_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's daily peak of concurrently active alerts, at one-second resolution."""
    return replay.peak_live_alerts(
        *read_tables(spark, data_dir, "observations", "cities")
    )


def live_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every row version of the live table with its validity interval (SCD Type 2)."""
    return replay.live_table_history(read_table(spark, data_dir, "observations"))


def _read_active_alerts(spark: SparkSession, data_dir: str, as_of: int) -> DataFrame:
    return live.live_snapshot(read_table(spark, data_dir, "observations"), as_of)
