"""Test that reports are grouped per time range and only groups at a range boundary are merged."""

import pytest

from roadbeat.operators import incidents
from roadbeat.sources.dataset import read_table
from tests.comparing import assert_matches_sql
from tests.metrics import measure_job_shuffles
from tests.test_proximity import generate_alerts


@pytest.mark.parametrize("size", [1000, 5000])
def test_most_reports_are_shuffled_only_once(spark, tmp_path, size):
    generate_alerts(spark, size, 400_000, 0.003).write.parquet(
        str(tmp_path / "stored_alerts.parquet")
    )
    alerts = read_table(spark, str(tmp_path), "stored_alerts")
    actual, shuffled_rows = measure_job_shuffles(
        lambda: incidents.incident_groups(alerts)
    )
    assert_matches_sql(actual, tmp_path, "incident_groups")
    assert shuffled_rows < 2 * size


@pytest.mark.parametrize(
    ("operator", "degrees"),
    [(incidents.incident_groups, 0.01), (incidents.accident_black_spots, 0.007)],
)
def test_groups_spanning_many_partitions_are_merged(
    spark, tmp_path, monkeypatch, operator, degrees
):
    monkeypatch.setattr(incidents, "BLOCK_EDGES", 25)
    generate_alerts(spark, 600, 3000, degrees).write.parquet(
        str(tmp_path / "stored_alerts.parquet")
    )
    assert_matches_sql(
        operator(read_table(spark, str(tmp_path), "stored_alerts")),
        tmp_path,
        operator.__name__,
    )
