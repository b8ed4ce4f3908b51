import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.functions import clock, geo, labels, numbers


def evaluate(spark, expressions, **columns):
    """Evaluate expressions over columns given as lists and return one tuple per row."""
    return [
        tuple(row)
        for row in spark.createDataFrame(pa.table(columns))
        .select(*expressions)
        .collect()
    ]


def test_numeric_parsing_accepts_only_decimal_strings(spark):
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1.5d",
        "0x1p3",
        "1 2",
        "1.2.3",
        "--1",
        "e",
        "1\n",
    ]
    cases = {
        "1.5": (1.5, 1),
        "  -2.9 ": (-2.9, -2),
        "+.5": (0.5, 0),
        "1e2": (100.0, 100),
        "2147483647.9": (2147483647.9, 2147483647),
        "-2147483648.9": (-2147483648.9, -2147483648),
        "2147483648": (2147483648.0, None),
        **dict.fromkeys(invalid_inputs, (None, None)),
    }
    expressions = [
        numbers.finite_or_null(numbers.parse_double("text")),
        numbers.parse_int("text"),
    ]
    assert evaluate(spark, expressions, text=list(cases)) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-30000, clock.MAX_EPOCH_S), min_size=1, max_size=50))
def test_calendar_arithmetic_matches_python_datetime(spark, epochs):
    # Add 02:30 on a date when that time falls in the session time zone's DST gap.
    epochs = [*epochs, 1457836200]
    datetimes = [
        datetime.datetime.fromtimestamp(epoch, datetime.UTC) for epoch in epochs
    ]
    date = clock.epoch_to_date("epoch")
    date_expressions = [date, clock.weekday_name(date), clock.is_weekend(date)]
    expressions = [
        *date_expressions,
        clock.epoch_to_hour("epoch"),
        clock.format_minute("epoch"),
    ]
    assert evaluate(spark, expressions, epoch=epochs) == [
        (dt.date(), f"{dt:%A}", dt.weekday() > 4, dt.hour, f"{dt:%Y-%m-%d %H:%M}")
        for dt in datetimes
    ]


def test_time_of_day_labels_match_hour_ranges(spark):
    rows = evaluate(spark, [clock.time_of_day_labels("hour")], hour=list(range(24)))
    for hour, (actual,) in enumerate(rows):
        assert actual == [
            label
            for label, (first, last) in clock.TIMES_OF_DAY.items()
            if first <= hour <= last
        ]
    assert [
        clock.hour_range_for_label(label)[0]
        for label in ("12am", "1am", "12pm", "11pm")
    ] == [0, 1, 12, 23]
    assert clock.hour_range_for_label("afternoon (12pm-6pm)") == (12, 17)


def test_marker_categories(spark):
    cases = [
        ("POLICE", "POLICE_CONSTRUCTION", "police"),
        ("ACCIDENT", "ACCIDENT_CONSTRUCTION", "accident"),
        ("HAZARD", "HAZARD_ON_ROAD_CONSTRUCTION", "construction"),
        ("HAZARD", "HAZARD_RECONSTRUCTION", "hazard"),
        ("ROAD_CLOSED", "CONSTRUCTION", "construction"),
        ("ROAD_CLOSED", "ROAD_CLOSED_CONSTRUCTION_", "road_closed"),
        ("ROAD_CLOSED", None, "road_closed"),
        ("JAM", "JAM_HEAVY_TRAFFIC", "jam_heavy"),
        ("JAM", "JAM_STAND_STILL_TRAFFIC", "jam_stand_still"),
        ("JAM", "", "jam_moderate"),
        ("MISC", "MISC_CONSTRUCTION", "hazard"),
        ("CHIT_CHAT", "", "chit_chat"),
        ("jam", "JAM_HEAVY_TRAFFIC", None),
    ]
    types, subtypes, expected = map(list, zip(*cases))
    assert evaluate(
        spark, [labels.marker_category()], type=types, subtype=subtypes
    ) == list(zip(expected))


def test_marker_title_and_impact_scale(spark):
    expressions = [labels.marker_title(), labels.impact_scale()]
    assert evaluate(
        spark,
        expressions,
        type=["JAM", "JAM"],
        subtype=["", "X"],
        numofthumbsup=[3, None],
    ) == [
        ("JAM - thumbs up: 3", 13),
        (None, None),
    ]


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    distance = geo.haversine_distance_m("a", "b", "c", "d").cast("long")
    starts = {"a": [0.0, 41.2, 1.0], "b": [179.5, -74.9, 1.0]}
    ends = {"c": [0.0, -41.2, None], "d": [-179.5, 105.1, 1]}
    actual = evaluate(spark, [distance], **starts, **ends)
    assert actual == [(111194,), (20015086,), (None,)]
