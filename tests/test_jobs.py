"""What the batch jobs leave on disk, and how they behave when they are stopped or repeated."""

import json
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, unix_seconds

from roadbeat import schemas
from roadbeat.jobs import cleaning as cleaning_jobs
from roadbeat.jobs.serving import SERVING_TABLE_BUILDERS, upsert_serving_table
from roadbeat.operators.cleaning import rejected_sightings, split_cleaned_and_rejected
from roadbeat.operators.counts import count_by_type
from roadbeat.operators.merging import with_utc_time
from roadbeat.plans import cleaning, serving
from roadbeat.sources.archive import MessageArchive, scan_snapshots
from roadbeat.sources.cities import us_metro_areas
from roadbeat.sources.dataset import read_table, read_tables
from roadbeat.sources.stores import (
    cleaned_table,
    scan_alerts,
    serving_table,
    write_alerts,
)
from roadbeat.sources.table import Table
from tests.comparing import assert_matches_sql, assert_frames_equal
from tests.frames import make_df
from tests.odd_data import to_utc_datetime
from tests.stopping import stop_after


def read_column_in_file_order(folder, name):
    files = map(pq.ParquetFile, sorted(folder.glob("*.parquet")))
    return [value for file in files for value in file.read()[name].to_pylist()]


def test_the_archive_ignores_what_a_killed_job_left_behind(spark, tmp_path):
    messages = make_df(
        spark,
        schemas.TOPIC_MESSAGES,
        [("a", 1, to_utc_datetime(7200), '{"time_stamp": "3601"}')],
    )
    MessageArchive(spark, str(tmp_path / "killed")).add(messages)
    shutil.copytree(
        tmp_path / "killed",
        tmp_path / "archive" / "_temporary" / "0" / "task_1_0001_m_000000",
    )

    archive = MessageArchive(spark, str(tmp_path / "archive"))
    archive.add(messages)
    archive.add(messages)
    assert archive.read().count() == 1
    archive.add(
        make_df(
            spark, schemas.TOPIC_MESSAGES, [("a", 2, to_utc_datetime(9 * 86400), None)]
        )
    )
    hours = sorted(folder.name for folder in tmp_path.glob("archive/topic_dir=a/*"))
    assert hours == ["hour_dir=1970-01-01T01", "hour_dir=1970-01-10T00"]


def test_a_json_archive_is_read_by_city_and_hour(spark, tmp_path):
    # The second and third lines are made-up junk.
    alert = {"type": "JAM", "latitude": 1.5, "longitude": "2"}
    text = (
        json.dumps({"city": "stale", "time_stamp": "5.5", "alerts": [alert]})
        + '\n{"ti\nbusy\n'
    )
    for city in ("new york", "dc"):
        folder = tmp_path / city / "hourly" / "2016" / "03" / "13" / "02"
        folder.mkdir(parents=True)
        (folder / "part-0").write_text(text)

    snapshots = scan_snapshots(spark, str(tmp_path), ["new york"])
    assert snapshots.withColumn(
        "archive_hour", unix_seconds("archive_hour")
    ).collect() == [
        ("new york", 1457834400, 5.5, [("JAM", None, "1.5", "2", None)], None),
        ("new york", 1457834400, None, None, '{"ti'),
        ("new york", 1457834400, None, None, "busy"),
    ]
    assert scan_snapshots(spark, str(tmp_path)).count() == 6
    assert scan_snapshots(spark, str(tmp_path), ["nowhere"]).count() == 0

    _, rejects = split_cleaned_and_rejected(
        scan_snapshots(spark, str(tmp_path), ["dc"]), us_metro_areas(spark)
    )
    assert sorted(row.unread_text for row in rejects.collect()) == ["busy", '{"ti']


def test_the_cleaned_table_is_filed_by_city_in_time_order_and_never_overwritten(
    spark, odd_dir, tmp_path
):
    cleaning.clean_alert_history(spark, str(odd_dir), str(tmp_path))
    (folder,) = tmp_path.glob("alerts/*/city_dir=port_averlin")
    times = read_column_in_file_order(folder, "time_stamp")
    assert len(times) > 20 and times == sorted(times)

    rejected = Table(spark, str(tmp_path / "quarantine")).read()
    snapshots, cities = read_tables(spark, str(odd_dir), "archived_snapshots", "cities")
    assert_frames_equal(rejected, rejected_sightings(snapshots, cities))
    assert "unknown" in {
        row.latitude for row in rejected.select("alert.latitude").collect()
    }
    with pytest.raises(FileExistsError):
        cleaning.clean_alert_history(spark, str(odd_dir), str(tmp_path))


def test_merging_again_changes_nothing_and_the_counts_follow(spark, odd_dir, tmp_path):
    first = cleaning.merge_new_snapshots(spark, str(odd_dir), str(tmp_path))
    again = cleaning.merge_new_snapshots(spark, str(odd_dir), str(tmp_path))
    assert_frames_equal(again, first.withColumn("change", lit("kept")))

    merged = scan_alerts(spark, str(tmp_path / "alerts"))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == merged.count()
    rejects = rejected_sightings(
        *read_tables(spark, str(odd_dir), "archived_snapshots", "cities")
    )
    assert_frames_equal(Table(spark, str(tmp_path / "quarantine")).read(), rejects)
    for row in merged.collect():
        assert (
            f"{row.datetime} {row.weekday}"
            == f"{to_utc_datetime(row.time_stamp):%Y-%m-%d %H:%M %A}"
        )
    actions = {
        row.action
        for row in serving.refresh_counts_after_merge(
            spark, str(odd_dir), str(tmp_path)
        ).collect()
    }
    assert actions == {"insert", "update", "delete"}
    assert_frames_equal(
        serving_table(spark, str(tmp_path), "date_and_type").read(),
        count_by_type(merged),
    )


def test_a_stopped_merge_leaves_the_old_table_and_can_be_repeated(
    spark, odd_dir, tmp_path, monkeypatch
):
    stored, snapshots, cities = read_tables(
        spark, str(odd_dir), "stored_alerts", "archived_snapshots", "cities"
    )
    alerts_path = str(tmp_path / "alerts")
    write_alerts(with_utc_time(stored, cities), alerts_path)
    tables = {
        name: upsert_serving_table(stored, str(tmp_path), name)
        for name in SERVING_TABLE_BUILDERS
    }

    def merge(new):
        alerts = cleaned_table(spark, alerts_path)
        cleaning_jobs.merge_snapshots(
            new,
            cities,
            alerts,
            str(tmp_path / "quarantine"),
            serving_folder=str(tmp_path),
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_after(patch, cleaning_jobs, "follow_merge")
        merge(snapshots.filter("city = 'next_door'"))
    assert_frames_equal(scan_alerts(spark, alerts_path).select(*stored.columns), stored)
    merge(snapshots.filter("city != 'next_door'"))
    for name, table in tables.items():
        assert_frames_equal(
            table.read(), SERVING_TABLE_BUILDERS[name](scan_alerts(spark, alerts_path))
        )


@pytest.mark.parametrize(
    "plan",
    [serving.load_date_and_type, serving.load_date_and_city, serving.load_hotspots],
)
def test_loading_twice_is_loading_once(spark, odd_dir, tmp_path, plan):
    plan(spark, str(odd_dir), str(tmp_path))
    assert_matches_sql(plan(spark, str(odd_dir), str(tmp_path)), odd_dir, plan.__name__)


def test_plain_parquet_alerts_can_be_read_but_are_never_written_over(
    spark, odd_dir, tmp_path
):
    stored = read_table(spark, str(odd_dir), "stored_alerts")
    stored.write.parquet(str(tmp_path / "some_city"))
    assert_frames_equal(scan_alerts(spark, str(tmp_path)), stored)
    with pytest.raises(FileExistsError):
        write_alerts(stored, str(tmp_path))


def test_an_unknown_serving_table_is_refused(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown serving table"):
        upsert_serving_table(
            read_table(spark, str(odd_dir), "stored_alerts"), str(tmp_path), "hourly"
        )
