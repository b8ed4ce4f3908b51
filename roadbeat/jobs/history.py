"""End-to-end backfill from collector lines through topics, archive and cleaned alerts to the serving tables."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from roadbeat.jobs.cleaning import clean_history
from roadbeat.jobs.ingest import publish_snapshots
from roadbeat.jobs.serving import SERVING_TABLE_BUILDERS, upsert_serving_table
from roadbeat.sources.archive import MessageArchive
from roadbeat.sources.filesystem import Location
from roadbeat.sources.stores import cleaned_table, serving_table
from roadbeat.sources.topics import FolderTopics

_log = logging.getLogger(__name__)


class HistoryBackfill:
    """A resumable backfill that writes all outputs under `output_dir`.

    Each stage reads persisted upstream output and writes a completion marker. A rerun with the
    same directory resumes after the last completed stage.
    """

    def __init__(self, lines: DataFrame, cities: DataFrame, output_dir: str):
        self._spark = lines.sparkSession
        self._lines = lines
        self._cities = cities
        self._folder = output_dir
        self.topics = FolderTopics(self._spark, f"{output_dir}/topics")
        self.archive = MessageArchive(self._spark, f"{output_dir}/archive")
        self.alerts = cleaned_table(self._spark, f"{output_dir}/alerts")

    def stages(self) -> dict[str, Callable[[], None]]:
        """Return the stages by name, in execution order. Each is safe to retry if interrupted."""
        load_stages = {
            name: functools.partial(self._load, name) for name in SERVING_TABLE_BUILDERS
        }
        return {
            "publish": self._publish,
            "archive": self._archive,
            "clean": self._clean,
            **load_stages,
        }

    def run(self) -> list[str]:
        """Run the pending stages and return their names."""
        executed_stages = []
        for name, stage in self.stages().items():
            marker = Location(self._spark, f"{self._folder}/_finished/{name}")
            if marker.exists():
                _log.info("stage %s is done already", name)
                continue
            _log.info("running stage %s", name)
            stage()
            marker.create_text("")
            executed_stages.append(name)
        return executed_stages

    def summary(self) -> DataFrame:
        """Summarise the serving tables as `count`, `subtypes` and `points` per date, city and type."""
        join_keys = ["date", "city", "type"]
        counts, subtypes, points = (
            serving_table(self._spark, f"{self._folder}/serving", name).read()
            for name in ("date_and_type", "date_and_city", "hotspots")
        )
        return counts.join(
            subtypes.groupBy(*join_keys).agg(count("*").alias("subtypes")), join_keys
        ).join(points.groupBy(*join_keys).agg(count("*").alias("points")), join_keys)

    def _publish(self) -> None:
        publish_snapshots(self._lines, self.topics, f"{self._folder}/quarantine/lines")

    def _archive(self) -> None:
        self.archive.add_timed(self.topics.read())

    def _clean(self) -> None:
        if not self.alerts.exists():
            paths = f"{self._folder}/alerts", f"{self._folder}/quarantine/alerts"
            clean_history(self.archive.snapshots(), self._cities, *paths)

    def _load(self, name: str) -> None:
        upsert_serving_table(self.alerts.read(), f"{self._folder}/serving", name)
