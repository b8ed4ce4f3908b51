"""Plans that link and cluster stored alerts by spatial and temporal proximity."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import cascades, incidents
from roadbeat.sources.dataset import read_table


def accident_jam_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jams reported within 500 m of each accident in the following 30 minutes."""
    return incidents.accident_jam_links(read_table(spark, data_dir, "stored_alerts"))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate reports of the same incident that deduplication on exact coordinates misses."""
    return incidents.incident_groups(read_table(spark, data_dir, "stored_alerts"))


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's accidents by density into black spots of arbitrary shape."""
    return incidents.accident_black_spots(read_table(spark, data_dir, "stored_alerts"))


def jam_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace jam propagation from accidents, hop by hop, and attribute each jam reached to an accident."""
    return cascades.jam_cascades(read_table(spark, data_dir, "stored_alerts"))
