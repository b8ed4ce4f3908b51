"""Small input tables covering edge cases that can break a plan.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

import datetime
import json
import random

import pyarrow.parquet as pq

from roadbeat.plans.defaults import AS_OF
from roadbeat.sources.dataset import TABLE_SCHEMAS
from tests.frames import make_arrow_table

NAN = float("nan")

CITIES = [
    ("port_averlin", "eastern", -18000, "America/New_York", 41.2, -74.9),
    ("next_door", "eastern", -18000, "America/New_York", 41.3, -74.8),
    ("dry_wells", "mountain", -25200, "America/Phoenix", 34.3, -111.2),
    ("île nord=1", "pacific", -28800, "America/Los_Angeles", 52.0, 179.99),
    ("silent", "central", -21600, "America/Chicago", 40.0, -90.0),
]
CITY_NAMES = ["port_averlin"] * 8 + [
    "next_door",
    "next_door",
    "dry_wells",
    "île nord=1",
    "Unknown",
    "",
    "x" * 300,
]
TYPES = (
    ["JAM"] * 5
    + ["ACCIDENT"] * 4
    + ["HAZARD", "ROAD_CLOSED", "MISC", "accident", "JAM ", "", None, "DÉTOUR"]
)
SUBTYPES = [
    *("", "", None, " ", "JAM", "JAM_HEAVY_TRAFFIC", "JAM_STAND_STILL_TRAFFIC"),
    *("X_CONSTRUCTION", "X_RECONSTRUCTION", "CONSTRUCTION", 'say "hi"\n', "～", "🚧"),
]
VOTES = [0, 0, 1, 1, 2, 7, None, -1, 65535, 2**31 - 1, -(2**31)]

# Includes points that are equal at float32 precision, boundary coordinates and invalid coordinates.
POINTS = [
    *[(41.2, -74.9)] * 8,
    *(
        (41.2000001, -74.9),
        (41.2005, -74.9005),
        (41.203, -74.9),
        (41.29, -74.81),
        (34.3, -111.2),
    ),
    *((0.0, 0.0), (-0.0, 0.0), (-1e-60, 0.0)),
    *(
        (52.0, 180.0),
        (52.0, -179.9999),
        (90.0, 10.0),
        (89.9999, -170.0),
        (-85.0, -180.0),
    ),
    *(
        (-74.9, 41.2),
        (-111.2, 34.3),
        (41.2, 285.1),
        (1e30, float("-inf")),
        (NAN, -74.9),
    ),
]

# UTC midnight, local midnight, the start of daylight saving, the as-of time, and both ends of the valid range.
BASE_TIMESTAMPS = [
    1709251200,
    1709251200,
    1709269200,
    1709337600,
    1709424000,
    1710054000,
    AS_OF,
    AS_OF,
    900,
    4 * 10**9 - 900,
]
OFFSETS = [
    -900,
    -601,
    -600,
    -301,
    -300,
    -299,
    -150,
    -61,
    -60,
    -1,
    0,
    1,
    59,
    60,
    299,
    300,
    301,
    600,
    900,
]


def build_tables(seed=7):
    """Build all input tables as a dict of Arrow tables keyed by name."""
    rng = random.Random(seed)
    rows = {
        "cities": CITIES,
        "feed_lines": _generate_feed_lines(rng),
        "topic_messages": _generate_topic_messages(rng),
        "archived_snapshots": _generate_archived_snapshots(rng),
        "observations": _generate_observations(rng),
        "stored_alerts": _generate_stored_alerts(rng),
        "page_requests": _generate_page_requests(rng),
    }
    rows["compacted_snapshots"] = _generate_compacted_snapshots(
        rows["archived_snapshots"]
    )
    return {
        name: make_arrow_table(TABLE_SCHEMAS[name], table_rows)
        for name, table_rows in rows.items()
    }


def write_tables(tables, data_dir):
    """Write each table to a Parquet file in `data_dir`."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def make_stored_alert(city, type_, lat, lng, time_stamp, subtype="", votes=0):
    """Build a `stored_alerts` row with date and weekday strings derived from its timestamp."""
    alert_time = to_utc_datetime(time_stamp)
    return (
        city,
        f"{alert_time:%Y-%m-%d %H:%M}",
        lat,
        lng,
        votes,
        subtype,
        time_stamp,
        type_,
        f"{alert_time:%A}",
    )


def to_utc_datetime(epoch):
    """Convert epoch seconds to a UTC datetime."""
    return datetime.datetime.fromtimestamp(epoch, datetime.UTC)


def _random_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_observations(rng):
    rows = [
        (
            rng.choice(CITY_NAMES),
            _random_timestamp(rng),
            rng.choice(TYPES),
            rng.choice(SUBTYPES[:7]),
            *point,
            rng.choice(VOTES),
        )
        for point in rng.choices([*POINTS, (None, -74.9), (41.2, None)], k=2500)
    ]
    rows += [
        ("next_door", AS_OF, type_, subtype, 41.3, -74.8, 3)
        for type_ in TYPES[8:]
        for subtype in SUBTYPES
    ]
    # A road closure present in every poll for several days, and a sudden burst of jams.
    rows += [
        (
            "port_averlin",
            1709200000 + 290 * poll,
            "ROAD_CLOSED",
            "",
            41.21,
            -74.91,
            poll // 700,
        )
        for poll in range(1100)
    ]
    rows += [
        (
            "dry_wells",
            AS_OF - (2000 if n else 3000),
            "JAM",
            "",
            34.3 + n / 999,
            -111.2,
            n,
        )
        for n in range(12)
    ]
    return _with_duplicates(rng, rows)


def _generate_stored_alerts(rng):
    alerts = {}
    for _ in range(500):
        key = (rng.choice(CITY_NAMES), rng.choice(TYPES), *rng.choice(POINTS))
        alerts[key] = _random_timestamp(rng)
    # Junctions with many reports, one on the antimeridian, spread over five weeks with a 90-minute spike.
    for city, lat, lng in [
        ("port_averlin", 41.2, -74.9),
        ("port_averlin", 41.22, -74.88),
        ("île nord=1", 52.0, 180.0),
    ]:
        for _ in range(330):
            stddev = rng.choice([0.001, 0.004, 0.02])
            point = (rng.gauss(lat, stddev), (rng.gauss(lng, stddev) + 180) % 360 - 180)
            time = rng.choice(
                [
                    1707696000 + rng.randrange(35 * 86400),
                    1709594000 + 60 * rng.randrange(90),
                ]
            )
            alerts[city, rng.choice(TYPES[:11]), *point] = time
    # A construction site that first appears in the last week.
    alerts |= {
        ("port_averlin", "HAZARD", 41.5 + n / 10**5, -74.5): 1710400000 + n
        for n in range(8)
    }
    return [
        make_stored_alert(*key, time, rng.choice(SUBTYPES), rng.choice(VOTES))
        for key, time in alerts.items()
    ]


def _random_number_string(rng, number):
    return rng.choice(
        [
            *[repr(number)] * 16,
            f" {number} ",
            f"{number:e}",
            "",
            "NaN",
            "unknown",
            None,
            "1e999",
            "4f",
        ]
    )


def _random_votes_string(rng):
    return rng.choice(
        [
            "0",
            "1",
            "2",
            "3.0",
            "-2.9",
            "n/a",
            None,
            " 4 ",
            "2147483647.5",
            "2147483648",
            "1e2",
        ]
    )


def _random_poll_time(rng):
    return rng.choice(
        [
            *[_random_timestamp(rng) + rng.choice([0, 0.75])] * 20,
            None,
            -0.5,
            1709251200000,
            0,
            4e9,
        ]
    )


def _generate_archived_snapshots(rng):
    def generate_alert():
        lat, lng = (
            _random_number_string(rng, coordinate)
            for coordinate in rng.choice(POINTS[:-1])
        )
        return (
            None
            if rng.random() < 0.03
            else (
                rng.choice(TYPES),
                rng.choice(SUBTYPES),
                lat,
                lng,
                _random_votes_string(rng),
            )
        )

    rows = []
    for _ in range(300):
        alerts = (
            None
            if rng.random() < 0.05
            else [generate_alert() for _ in range(rng.randrange(7))]
        )
        time = NAN if rng.random() < 0.02 else _random_poll_time(rng)
        rows.append(
            (
                rng.choice(CITY_NAMES),
                to_utc_datetime(rng.choice(BASE_TIMESTAMPS[:5])),
                time,
                alerts,
            )
        )
    late_duplicates = [
        (city, hour + datetime.timedelta(days=40), time, alerts)
        for city, hour, time, alerts in rows[:25]
    ]
    return _with_duplicates(rng, rows + late_duplicates)


def _generate_compacted_snapshots(archived):
    """Copy most archived snapshots, with some duplicated, assigned to another hour or subtly corrupted."""
    rng, rows = random.Random(0), []
    for city, hour, time, alerts in archived:
        corrupted_variants = [
            (time, [] if alerts is None else alerts[::-1]),
            (None, alerts),
        ]
        row = (
            city,
            rng.choice([hour, to_utc_datetime(0)]),
            *rng.choice([*[(time, alerts)] * 30, *corrupted_variants]),
        )
        rows += [row] * rng.choice([*[1] * 20, 0, 2])
    return rows


def _random_snapshot_json(rng, city, time):
    def generate_alert():
        lat, lng = (
            rng.choice([coordinate, _random_number_string(rng, coordinate)])
            for coordinate in rng.choice(POINTS[:-1])
        )
        fields = {
            "type": rng.choice([*TYPES, 5]),
            "subType": rng.choice([*SUBTYPES, 5, ["x"]]),
            "latitude": rng.choice([*[lat] * 20, True, [41.2]]),
            "longitude": lng,
            "numOfThumbsUp": rng.choice(
                [_random_votes_string(rng), rng.choice(VOTES), 2.9, True]
            ),
            "a/b": {"deeper": None},
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.97
        }
        return rng.choice([*[sampled_fields] * 20, None, 7, [sampled_fields]])

    fields = {
        "city": rng.choice([*[city] * 12, "stale", None, 7]),
        "time_stamp": rng.choice([*[time] * 12, f" {time} ", "pending", True]),
        "alerts": rng.choice(
            [
                *[[generate_alert() for _ in range(rng.randrange(7))]] * 20,
                None,
                "[]",
                {},
            ]
        ),
        "City": "decoy",
    }
    sampled_fields = [field for field in fields.items() if rng.random() < 0.93]
    text = json.dumps(
        dict(rng.sample(sampled_fields, len(sampled_fields))),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_payloads = [
        text[:-3],
        text + text,
        text + " x",
        f"{text},{text}",
        f"[{text}]",
        "",
        "null",
        "{}",
        "<html>busy</html>",
    ]
    return rng.choice([*[text] * 40, f"\t{text} \r", *malformed_payloads])


def _generate_feed_lines(rng):
    paths = [f"collector-{n % 2}/{city}.txt" for n, city in enumerate(CITY_NAMES)] + [
        "c/next_door.txt.txt"
    ]
    times = [
        *(
            base_time + offset
            for base_time in BASE_TIMESTAMPS[1:3]
            for offset in OFFSETS
        ),
        900,
        -1,
        1709251200000,
    ]
    return [
        (rng.choice(paths), n, _random_snapshot_json(rng, "stale", rng.choice(times)))
        for n in range(300)
    ]


def _generate_topic_messages(rng):
    rows = []
    for n in range(400):
        topic = rng.choice(CITY_NAMES)
        arrival_time = (
            AS_OF
            - rng.choice([0, 0, 0.5, 60, 61, 299, 299.5, 300, 301, 4000])
            - 300 * (topic == "dry_wells")
        )
        event_time = rng.choice(
            [
                *[arrival_time - rng.choice([0, 1, 240, 299, 300, 7200, -60, -61])]
                * 12,
                -1,
                1e12,
                1930000000,
            ]
        )
        rows.append(
            (
                topic,
                n * 3,
                to_utc_datetime(arrival_time),
                (
                    None
                    if rng.random() < 0.02
                    else _random_snapshot_json(rng, topic, event_time)
                ),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_page_requests(rng):
    return [
        (
            request_id,
            to_utc_datetime(_random_timestamp(rng) + rng.choice([0, 0.9])),
            rng.choice(
                [
                    "date_and_type",
                    "date_and_city",
                    "hotspots",
                    "api",
                    "api_geojson",
                    "index",
                ]
            ),
            rng.choice([*CITY_NAMES, None, None, "PORT_AVERLIN", "silent"]),
            rng.choice(["jam", "jam", "Accident", None, "détour", "jam ", ""]),
            rng.choice(
                ["2024-03-01", "2024-02-29", "2024-03-04", None, "2024-3-1", ""]
            ),
            rng.choice(["Friday", "Monday", None, "monday"]),
            rng.choice(
                [
                    None,
                    "all day",
                    "12am",
                    "11pm",
                    "night (12am-6am)",
                    "evening (6pm-12am)",
                    "13pm",
                    "",
                ]
            ),
        )
        for request_id in range(600)
    ]
