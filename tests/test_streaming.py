"""Test that streaming jobs produce the same final result regardless of batching, input order or interruptions."""

import json
import random

import pyarrow.parquet as pq
import pytest

from roadbeat import schemas
from roadbeat.operators.cleaning import rejected_sightings
from roadbeat.plans.catalogue import all_plans
from roadbeat.sources.dataset import read_table, read_tables, stream_table
from roadbeat.sources.table import MicroBatch, Table
from roadbeat.streaming.history import CleanAlerts, DailyCounts, read_matching_areas
from roadbeat.streaming.lifecycle import AlertLifecycle
from roadbeat.streaming.live import LiveApi, LiveByArrival, LiveByEventTime
from roadbeat.streaming.windows import SurgeAlarms
from tests.comparing import assert_matches_sql, assert_frames_equal
from tests.frames import make_df
from tests.odd_data import to_utc_datetime, write_tables


def write_micro_batches(tables, source, data_dir, num_batches):
    """Write the other tables to `data_dir`, then write one shuffled batch of `source` per iteration."""
    (data_dir / f"{source}.parquet").mkdir(parents=True)
    write_tables(
        {name: table for name, table in tables.items() if name != source}, data_dir
    )
    shuffled_indices = random.Random(3).sample(
        range(len(tables[source])), len(tables[source])
    )
    for batch_id in range(num_batches):
        pq.write_table(
            tables[source].take(shuffled_indices[batch_id::num_batches]),
            data_dir / f"{source}.parquet" / f"{batch_id}.parquet",
        )
        yield


def test_follow_processes_new_files_as_they_arrive(
    spark, odd_tables, odd_dir, tmp_path
):
    batch_writer = write_micro_batches(
        odd_tables, "topic_messages", tmp_path / "data", 3
    )
    next(batch_writer)
    job = LiveByArrival(spark, str(tmp_path / "job"))
    query = job.follow(
        stream_table(spark, str(tmp_path / "data"), "topic_messages", batch_bytes=1),
        interval_s=0.1,
    )
    try:
        for _ in batch_writer:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), odd_dir, "stream_live_table")


def test_cleaning_stream_quarantines_all_rejected_records(spark, odd_dir, tmp_path):
    snapshots, cities = read_tables(spark, str(odd_dir), "archived_snapshots", "cities")
    job = CleanAlerts(spark, str(tmp_path), cities)
    job.catch_up(stream_table(spark, str(odd_dir), "archived_snapshots"))
    assert_frames_equal(job.quarantine.read(), rejected_sightings(snapshots, cities))


def feed(job, schema, *batches):
    """Process each list of rows as a micro-batch and yield the job's sorted result after each."""
    for batch_id, rows in enumerate(batches):
        job.process(
            job.prepare(make_df(job.spark, schema, rows)), MicroBatch("test", batch_id)
        )
        yield sorted(job.result().collect())


def make_jam_row(seen_at, lat=41.25):
    return "port_averlin", seen_at, "JAM", "", lat, -74.5, 0


def test_late_observation_retracts_invalidated_lifecycle_events(spark, tmp_path):
    job = AlertLifecycle(spark, str(tmp_path), clock=10_000)
    before, after = feed(
        job,
        schemas.OBSERVATIONS,
        [make_jam_row(1000), make_jam_row(1300)],
        [make_jam_row(1100)],
    )
    two_session_events = [
        ("appeared", 1000),
        ("appeared", 1300),
        ("expired", 1300),
        ("expired", 1600),
    ]
    assert [row[-2:] for row in before] == two_session_events
    assert [row[-2:] for row in after] == [("appeared", 1000), ("expired", 1600)]


def test_late_observations_that_raise_baseline_retract_surge_alarm(spark, tmp_path):
    surge_rows = [make_jam_row(0), *(make_jam_row(3600, lat=n) for n in range(6))]
    late_rows = [make_jam_row(5, lat=n) for n in range(3)]
    before, after = feed(
        SurgeAlarms(spark, str(tmp_path)), schemas.OBSERVATIONS, surge_rows, late_rows
    )
    assert before == [("port_averlin", "JAM", 3600, 6, 1.0)]
    assert after == []


def test_earlier_observation_reassigns_daily_count_without_leaving_zero_count_row(
    spark, odd_dir, tmp_path
):
    job = DailyCounts(spark, str(tmp_path), read_table(spark, str(odd_dir), "cities"))
    results = feed(
        job,
        schemas.OBSERVATIONS,
        [make_jam_row(10 * 86400 + 18000)],
        [make_jam_row(10 * 86400 + 17999)],
        [make_jam_row(99 * 86400)],
    )
    assert [[(row.date.day, row["count"]) for row in rows] for rows in results] == [
        [(11, 1)],
        [(10, 1)],
        [(10, 1)],
    ]


def test_single_area_batch_reads_only_matching_partitions(spark, odd_dir, tmp_path):
    cities = read_table(spark, str(odd_dir), "cities")
    multi_area_rows = [make_jam_row(1000, lat) for lat in range(30, 40)]
    snapshots = [
        (
            "port_averlin",
            to_utc_datetime(0),
            1000.0,
            [("JAM", "", str(row[4]), "-74.5", "0")],
        )
        for row in multi_area_rows
    ]
    for job, schema, rows in [
        (
            DailyCounts(spark, str(tmp_path / "counts"), cities),
            schemas.OBSERVATIONS,
            multi_area_rows,
        ),
        (
            CleanAlerts(spark, str(tmp_path / "clean"), cities),
            schemas.ARCHIVED_SNAPSHOTS,
            snapshots,
        ),
    ]:
        list(feed(job, schema, rows[:5], rows[5:], []))
        assert len(job.first_seen.read().inputFiles()) == 10
        (scanned_file,) = read_matching_areas(
            job.first_seen,
            make_df(spark, schemas.OBSERVATIONS, [make_jam_row(5, 33.1)]),
        ).inputFiles()
        assert [row.lat for row in spark.read.parquet(scanned_file).collect()] == [33]


def test_alert_expires_from_api_documents_when_its_city_has_no_new_messages(
    spark, odd_dir, tmp_path
):
    alert_payload = '{"city": "a", "alerts": [{"type": "JAM", "latitude": 1, "longitude": 2, "numOfThumbsUp": 3}]}'
    job = LiveApi(
        spark,
        str(tmp_path),
        read_table(spark, str(odd_dir), "cities").replace("silent", "a"),
    )
    batches = [
        [("a", 1, to_utc_datetime(1000), alert_payload)],
        [("b", 1, to_utc_datetime(1300), "made-up junk")],
    ]
    before, after = (
        {
            row.route: json.loads(row.document)
            for row in job.documents.read(city="a").collect()
        }
        for _ in feed(job, schemas.TOPIC_MESSAGES, *batches)
    )
    properties = {"numofthumbsup": 3, "type": "JAM", "subtype": ""}
    feature = {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [2, 1]},
        "properties": properties,
    }
    assert before["api"] == {
        "alerts": [{"city": "a", "lat": 1, "lng": 2, **properties}]
    }
    assert before["api_geojson"] == {"type": "FeatureCollection", "features": [feature]}
    assert after == {
        "api": {"alerts": []},
        "api_geojson": {"type": "FeatureCollection", "features": []},
    }


def test_live_table_quarantines_with_reason_and_expires_alerts_on_read(spark, tmp_path):
    # Synthetic data: one valid message, plus one for each rejection reason.
    alerts = '[{"type": "JAM", "latitude": 1, "longitude": 2}, 7, {"latitude": 1}, {"type": "JAM", "latitude": 91}]'
    payloads = [
        f'{{"city": "a", "time_stamp": 1000, "alerts": {alerts}}}',
        None,
        '{"alerts": []}',
        '{"city": "a"}',
        '{"city": "a", "time_stamp": "soon", "alerts": []}',
        f'{{"city": "a", "time_stamp": 1061, "alerts": {alerts}}}',
    ]
    job = LiveByEventTime(spark, str(tmp_path))
    (live_rows,) = feed(
        job,
        schemas.TOPIC_MESSAGES,
        [
            ("a", offset, to_utc_datetime(1000), payload)
            for offset, payload in enumerate(payloads)
        ],
    )

    assert live_rows == [("a", "JAM", "", 1.0, 2.0, None, 1000)]
    rejected_rows = job.quarantine.read().orderBy("msg_offset", "position").collect()
    assert [row.reason for row in rejected_rows] == [
        *("null_alert", "no_type", "bad_latitude"),
        *("not_object", "no_city", "no_alerts", "bad_time", "future_time"),
    ]
    assert [row.payload for row in rejected_rows[3:]] == payloads[1:]
    assert [job.active(now).count() for now in (1299.9, 1300)] == [1, 0]


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "observations.parquet").mkdir()
    assert all_plans()["stream_surge_alarms"](spark, str(tmp_path)).collect() == []


def test_empty_snapshot_lets_alerts_expire_and_is_not_quarantined(spark, tmp_path):
    alert_payload = (
        '{"city": "a", "alerts": [{"type": "JAM", "latitude": 1, "longitude": 2}]}'
    )
    payloads_by_time = {
        1000: alert_payload,
        1299: '{"city": "a", "alerts": []}',
        1300: '{"city": "a", "alerts": []}',
    }
    job = LiveByArrival(spark, str(tmp_path))
    results = feed(
        job,
        schemas.TOPIC_MESSAGES,
        *(
            [("a", time, to_utc_datetime(time), payload)]
            for time, payload in payloads_by_time.items()
        ),
    )
    assert list(map(len, results)) == [1, 1, 0]
    assert job.quarantine.read().isEmpty()
