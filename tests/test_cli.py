import json

import pytest

from roadbeat.cli import main


def make_snapshot_line(time_stamp, *points):
    alerts = [
        {
            "type": "ACCIDENT",
            "subType": "",
            "latitude": lat,
            "longitude": lng,
            "numOfThumbsUp": 2,
        }
        for lat, lng in points
    ]
    return json.dumps({"time_stamp": time_stamp, "alerts": alerts}) + "\n"


@pytest.fixture
def roadbeat(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns the printed rows."""
    for name, text in {
        "monday/atlanta.txt": make_snapshot_line(
            1453728945, (33.75, -84.39), (33.76, -84.4)
        )
        + "made-up junk\n",
        "monday/seattle.txt": make_snapshot_line(1453729145, (47.61, -122.33)),
        "sunday/seattle.txt": make_snapshot_line(1453708799, (47.61, -122.33)),
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return [json.loads(row) for row in capsys.readouterr().out.splitlines()]

    return run_cli


def test_history_pipeline_step_by_step(roadbeat):
    def get_ranking():
        rows = roadbeat("ranking --serving @s --date 2016-01-25 --type accident")
        return [(row["city"], row["count"]) for row in rows]

    roadbeat("publish --files @monday --topics @topics --quarantine @bad-lines")
    roadbeat("archive --topics @topics --output @raw")
    roadbeat("clean --archive @raw/archive --alerts @alerts --quarantine @bad-alerts")
    roadbeat("load date_and_type --alerts @alerts --serving @s")
    assert get_ranking() == [("atlanta", 2), ("seattle", 1)]

    roadbeat(
        "publish --files @sunday --city seattle --topics @topics --quarantine @bad-lines"
    )
    roadbeat("archive --topics @topics --output @raw")
    roadbeat(
        "merge --archive @raw/archive --alerts @alerts --quarantine @bad-alerts --serving @s"
    )
    assert get_ranking() == [("atlanta", 2)]
    assert (
        sum(
            row["rows_kept"]
            for row in roadbeat("compact --archive @raw/archive --output @daily")
        )
        == 3
    )
    hours = roadbeat(
        "expiring --archive @raw/archive --compacted @daily --now 1453850000"
    )
    assert sorted((row["city"], row["removable"]) for row in hours) == [
        ("atlanta", False),
        ("seattle", False),
        ("seattle", True),
    ]
    assert len(roadbeat("unused --table @alerts")) == 1


def test_history_pipeline_as_single_command(roadbeat):
    roadbeat("history --files @monday --output @run")
    (accidents,) = roadbeat(
        "drilldown --serving @run/serving --date 2016-01-25 --city atlanta"
    )
    assert accidents["subtypes"] == [{"subtype": "ACCIDENT", "count": 2}]
    (point,) = roadbeat(
        "hotspots --serving @run/serving --city seattle --weekday Monday --time 5am"
    )
    assert (point["lat"], point["centre_lat"]) == (47.61, 47.606209)
    assert len(roadbeat("hotspots --serving @run/serving")) == 3

    roadbeat("publish --files @sunday --topics @later --quarantine @bad-lines")
    roadbeat("archive --topics @later --output @run")
    roadbeat("update --archive @run/archive --alerts @run/alerts --output @updates")
    roadbeat("load date_and_city --rebuild --alerts @run/alerts --serving @run/serving")
    assert [
        row["date"]
        for row in roadbeat("drilldown --serving @run/serving --city seattle")
    ] == ["2016-01-24"]


def test_live_pipeline(roadbeat):
    roadbeat("publish --files @monday --topics @topics --quarantine @bad-lines")
    roadbeat("live --topics @topics --output @live --once")
    (collection,) = roadbeat("active --live @live --city atlanta --view geojson")
    assert len(json.loads(collection["document"])["features"]) == 2
    assert [row["impact"] for row in roadbeat("active --live @live --view impact")] == [
        12,
        12,
        12,
    ]
    assert roadbeat("active --live @live --view markers --now 4e9") == []
    roadbeat("api --topics @topics --output @api --once")
    assert len(roadbeat("active --live @api --view markers")) == 3


def test_run_command_prints_or_saves_plan_result(spark, roadbeat, odd_dir, tmp_path):
    printed_rows = roadbeat(f"run filter_domains --data {odd_dir}")
    roadbeat(f"run filter_domains --data {odd_dir} --save @menus")
    assert spark.read.parquet(str(tmp_path / "menus")).count() == len(printed_rows) > 0


@pytest.mark.parametrize(
    "line",
    [
        "load hourly --alerts @alerts --serving @s",
        "load hotspots --alerts @nowhere --serving @s",
        "run rank_cities --data @ --output @out",
        "hotspots --serving @s --time 13pm",
    ],
)
def test_invalid_arguments_exit_with_nonzero_status(roadbeat, line):
    with pytest.raises(SystemExit) as exc_info:
        roadbeat(line)
    assert exc_info.value.code != 0
