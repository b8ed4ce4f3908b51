"""Test JSON parsing and serialisation against Python's `json` module."""

import collections
import json

import pyarrow.parquet as pq

from roadbeat import schemas
from roadbeat.operators.feed_quality import profile_feed_fields, live_intake_report
from roadbeat.plans import hotspots, live, sql
from roadbeat.sources.table import Table
from tests.comparing import run_sql
from tests.frames import make_df
from tests.odd_data import to_utc_datetime

# Synthetic lines that lenient parsers handle incorrectly.
EDGE_CASE_LINES = [
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1}, 5]',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    '"{}"',
    "{}",
    " { \t} ",
    '\f{"city": null}\v',
    '{"city": "first", "city": "last", "alerts": [{"k": 1, "k": "text"}]}',
    '{"\\u0063ity": "escaped", "": [null, {"city": "inner"}], "quoted": "1.50"}',
    '{"city": 7, "big": 12345678901234567890123, "small": 1.5e-300}',
    '{"huge": 1234567890123456789012345678901234567890123, "emoji": "\\ud83d\\udea7"}',
    '{"city": {"a": [1, {"b": "},"}]}}',
    '{"a": [1, {"city": 2}] , "\\"city\\\\": "x,\\"y\\\\", "city" : [3, 4] ,"cit\\u0079":0, "🚧": "]"}',
]


def parse_strict_json_object(text):
    """Parse `text` as a strict JSON object, returning None if it is malformed or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text.strip(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_message(file_path, line_text):
    """Return the expected topic, message and original city for a line, or None if it is rejected."""
    snapshot = parse_strict_json_object(line_text)
    if snapshot is None:
        return None
    topic = file_path.split("/")[-1].removesuffix(".txt")
    return (
        topic,
        snapshot | {"city": topic},
        snapshot["city"] if isinstance(snapshot.get("city"), str) else None,
    )


def make_edge_case_lines_df(spark):
    return spark.createDataFrame(
        [('c/to "wn.txt', n, text) for n, text in enumerate(EDGE_CASE_LINES)],
        schemas.FEED_LINES,
    )


def test_intake_report_deduplicates_redelivered_messages(spark):
    payload = '{"city": "a", "alerts": [{"type": "JAM", "latitude": 1, "longitude": 2}, null, null]}'
    messages = make_df(
        spark,
        schemas.TOPIC_MESSAGES,
        [("a", offset, to_utc_datetime(0), payload) for offset in (1, 1, 2)],
    )
    report = sorted(live_intake_report(messages).collect())
    assert report == [("a", "alert", "accepted", 2), ("a", "alert", "null_alert", 4)]


def feature(alert):
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [alert["lng"], alert["lat"]]},
        "properties": {
            name: alert[name] for name in ("numofthumbsup", "type", "subtype")
        },
    }


def query_active_alerts_by_city(data_dir):
    """Return each city's active alerts in API response order, using the reference SQL."""
    by_city = {
        city: []
        for city in pq.read_table(data_dir / "cities.parquet")["city"].to_pylist()
    }
    columns = "city, type, subtype, lat, lng, numofthumbsup"
    for alert in run_sql(
        data_dir,
        f"SELECT {columns} FROM ({sql.load_statement('live_markers')}) ORDER BY ALL",
    ).to_pylist():
        by_city.setdefault(alert["city"], []).append(alert)
    return by_city


def test_api_documents(spark, data_dir):
    rows = live.live_alerts_json(spark, str(data_dir)).collect()
    assert {row.city: (row.alert_count, json.loads(row.document)) for row in rows} == {
        city: (len(alerts), {"alerts": alerts})
        for city, alerts in query_active_alerts_by_city(data_dir).items()
    }


def test_pagination_covers_all_active_alerts(spark, data_dir):
    rows = live.live_alert_pages(spark, str(data_dir)).collect()
    assert {
        (row.city, row.page): (row.alert_count, json.loads(row.document))
        for row in rows
    } == {
        (city, offset // 100 + 1): (
            len(alerts[offset : offset + 100]),
            {"alerts": alerts[offset : offset + 100]},
        )
        for city, alerts in query_active_alerts_by_city(data_dir).items()
        for offset in range(0, len(alerts) or 1, 100)
    }
    assert {(row.city, row.pages) for row in rows} == collections.Counter(
        row.city for row in rows
    ).items()
    assert '{"alerts":[]}' in {row.document for row in rows}


def test_geojson_collections(spark, data_dir):
    rows = live.live_geojson(spark, str(data_dir)).collect()
    assert {
        row.city: (row.feature_count, json.loads(row.document)) for row in rows
    } == {
        city: (
            len(alerts),
            {"type": "FeatureCollection", "features": list(map(feature, alerts))},
        )
        for city, alerts in query_active_alerts_by_city(data_dir).items()
    }


def test_geojson_feature_export_round_trips(spark, data_dir, tmp_path):
    alerts = run_sql(
        data_dir,
        "FROM stored_alerts WHERE type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180",
    )
    rows = hotspots.geojson_feature_export(
        spark, str(data_dir), str(tmp_path)
    ).collect()
    assert {row[:4]: json.loads(row.feature) for row in rows} == {
        tuple(alert[name] for name in schemas.ALERT_KEY): feature(alert)
        for alert in alerts.to_pylist()
    }
    files = (tmp_path / "features" / "city_dir=port_averlin").glob("*.txt")
    written_lines = collections.Counter(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )
    assert written_lines == collections.Counter(
        row.feature for row in rows if row.city == "port_averlin"
    )
