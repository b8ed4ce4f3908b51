"""Alert durations, transitions and recurrence, derived from the observations table."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import episodes
from roadbeat.operators.episodes import EPISODE_COLUMNS, find_episodes
from roadbeat.sources.dataset import read_table, read_tables


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise observations into alert episodes with a start time, duration and maximum vote count."""
    return find_episodes(read_table(spark, data_dir, "observations")).select(
        *EPISODE_COLUMNS
    )


def episode_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute episode duration statistics per city and type."""
    return episodes.episode_duration_stats(
        find_episodes(read_table(spark, data_dir, "observations"))
    )


def dedupe_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much deduplication reduces the feed and how many distinct incidents it drops."""
    return episodes.dedupe_loss_report(
        find_episodes(read_table(spark, data_dir, "observations"))
    )


def subtype_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subtype transitions of active alerts between polls, such as changes in jam severity."""
    return episodes.subtype_transitions(read_table(spark, data_dir, "observations"))


def top_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten alerts with the highest impact for each city and day."""
    return episodes.top_impact_alerts(
        *read_tables(spark, data_dir, "observations", "cities")
    )


def recurring_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact locations where the same type is reported on many days, such as speed traps and long closures."""
    return episodes.find_recurring_spots(
        *read_tables(spark, data_dir, "observations", "cities")
    )
