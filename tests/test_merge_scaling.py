"""Test that a merge shuffles the stored history only a few times, however many alerts it replaces."""

import pytest

from roadbeat import schemas
from roadbeat.plans import serving
from roadbeat.session import session_setting
from roadbeat.sources.table import Table
from tests.comparing import assert_matches_sql
from tests.frames import make_df
from tests.metrics import measure_job_shuffles
from tests.odd_data import to_utc_datetime, make_stored_alert


def test_refresh_shuffle_volume_is_bounded(spark, tmp_path):
    # Synthetic alert pairs that share a map point. The snapshot moves the later alert of some pairs to another day.
    size, seconds_per_day = 4000, 86400
    lats = [41 + n // 2 / 1000 + n % 2 / 10**9 for n in range(size + 20)]
    stored = [
        make_stored_alert(
            "a", "JAM", lats[n], -74.9, seconds_per_day + 10 * n, f"kind {n % 3}"
        )
        for n in range(size)
    ]
    snapshot_alerts = [
        ("JAM", "early", repr(lat), "-74.9", "0") for lat in lats[-79::2]
    ]
    tables = {
        "stored_alerts": (schemas.STORED_ALERTS, stored),
        "archived_snapshots": (
            schemas.ARCHIVED_SNAPSHOTS,
            [("a", to_utc_datetime(0), 5.0, snapshot_alerts)],
        ),
        "cities": (schemas.CITIES, [("a", "eastern", 0, "UTC", 41.0, -74.9)]),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(str(tmp_path / f"{name}.parquet"))

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        refreshed, shuffled_rows = measure_job_shuffles(
            lambda: serving.refresh_serving_after_merge(spark, str(tmp_path))
        )
    assert_matches_sql(refreshed, tmp_path, "refresh_serving_after_merge")
    assert shuffled_rows < 7 * size


def test_table_replacement_commits_on_exit_and_rolls_back_on_error(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(1))
    with pytest.raises(RuntimeError), table.replacing(spark.range(2)):
        raise RuntimeError("stopped on purpose")
    assert (table.read().count(), table.unused_parts()) == (1, [])
    with table.replacing(spark.range(3)) as staged:
        assert (staged.count(), table.read().count()) == (3, 1)
    assert table.read().count() == 3
