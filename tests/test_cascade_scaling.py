"""Test that cascades are traced within time blocks and only alerts near a block boundary are joined."""

import pytest

from roadbeat import schemas
from roadbeat.operators.cascades import jam_cascades
from roadbeat.session import session_setting
from roadbeat.sources.dataset import read_table
from tests.comparing import assert_matches_sql
from tests.frames import make_df
from tests.metrics import measure_job_shuffles
from tests.odd_data import make_stored_alert
from tests.test_proximity import generate_alerts


@pytest.mark.parametrize("size", [1000, 2500])
def test_shuffled_rows_per_alert_stay_bounded_as_density_grows(spark, tmp_path, size):
    generate_alerts(spark, size, 200_000, 0.008).write.parquet(
        str(tmp_path / "stored_alerts.parquet")
    )
    cascades, shuffled_rows = measure_job_shuffles(
        lambda: jam_cascades(read_table(spark, str(tmp_path), "stored_alerts"))
    )
    assert_matches_sql(cascades, tmp_path, "jam_cascades")
    assert shuffled_rows < 4 * size


def test_deduplicates_jams_across_block_boundaries(spark):
    chain = [
        make_stored_alert("a", "JAM" if n else "ACCIDENT", 0.004 * n, 0.0, 900 * n)
        for n in range(3)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        cascades = jam_cascades(
            make_df(spark, schemas.STORED_ALERTS, chain * 50), block_edges=10
        )
    assert cascades.orderBy("lat").select("hops", "origin_time_stamp").collect() == [
        (1, 0),
        (2, 0),
    ]
