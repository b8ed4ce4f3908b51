"""Run the road-alert jobs and look up their results."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from roadbeat.functions.clock import ALL_DAY, LIVE_TTL_S, TIMES_OF_DAY, WEEKDAYS
from roadbeat.functions.json_values import json_text
from roadbeat.jobs.cleaning import clean_history, merge_snapshots
from roadbeat.jobs.history import HistoryBackfill
from roadbeat.jobs.ingest import compact_archive, publish_snapshots
from roadbeat.jobs.pages import PageQueries
from roadbeat.jobs.serving import (
    SERVING_TABLE_BUILDERS,
    rebuild_serving_table,
    upsert_serving_table,
)
from roadbeat.operators.live import (
    geojson_collection,
    live_alerts_json,
    lookup_live_city,
    with_impact,
    with_markers,
)
from roadbeat.operators.retention import RETENTION_MS, flag_removable_hours
from roadbeat.plans.catalogue import all_plans
from roadbeat.session import build_session
from roadbeat.sources.archive import MessageArchive, scan_snapshots
from roadbeat.sources.cities import read_cities
from roadbeat.sources.collectors import scan_raw_lines
from roadbeat.sources.stores import DAILY_ARCHIVE_LAYOUT, cleaned_table, scan_alerts
from roadbeat.sources.table import Table
from roadbeat.sources.topics import FolderTopics, KafkaTopics, Topics
from roadbeat.streaming.archive import HourlyArchiveJob
from roadbeat.streaming.history import CleanAlerts
from roadbeat.streaming.job import DEFAULT_INTERVAL_S, StreamJob
from roadbeat.streaming.live import LiveApi, LiveByArrival, LiveByEventTime

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

LIVE_CLOCKS = {"arrival": LiveByArrival, "event": LiveByEventTime}
LIVE_VIEWS = {
    "json": live_alerts_json,
    "geojson": geojson_collection,
    "markers": lambda live, cities: with_markers(live),
    "impact": with_impact,
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the collectors' files to the city topics."""
    publish_snapshots(
        scan_raw_lines(spark, args.files, args.city),
        _topics(spark, args),
        args.quarantine,
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive what has arrived on the topics into OUTPUT/archive, then end."""
    HourlyArchiveJob(spark, args.output).catch_up(_topics(spark, args).stream())


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite an archive as daily folders without repeated snapshots."""
    return compact_archive(_load_snapshots(spark, args), args.output)


def expiring(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the archive's hours, and which of them are old and compacted enough to be removed."""
    compacted = Table(spark, args.compacted, DAILY_ARCHIVE_LAYOUT).read()
    return flag_removable_hours(
        _load_snapshots(spark, args), compacted, int(_resolve_now(args)), args.retention
    )


def unused(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders of a stored table that earlier runs have left and that it no longer needs."""
    return spark.createDataFrame(
        zip(Table(spark, args.table).unused_parts()), "folder string"
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean an archive into a new table of alerts."""
    cities = read_cities(spark, args.cities)
    clean_history(
        _load_snapshots(spark, args),
        cities,
        args.alerts,
        args.quarantine,
        args.daylight_saving,
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an archive into an existing table of alerts."""
    alerts = cleaned_table(spark, args.alerts)
    cities = read_cities(spark, args.cities)
    merge_snapshots(
        _load_snapshots(spark, args),
        cities,
        alerts,
        args.quarantine,
        args.daylight_saving,
        args.serving,
    )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the archive's files that are new since the last update into the table of alerts."""
    job = CleanAlerts(
        spark,
        args.output,
        read_cities(spark, args.cities),
        args.alerts,
        args.daylight_saving,
    )
    job.catch_up(MessageArchive(spark, args.archive).stream_snapshots())


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a serving table from the cleaned alerts."""
    write = rebuild_serving_table if args.rebuild else upsert_serving_table
    write(scan_alerts(spark, args.alerts), args.serving, args.table)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the collectors' files all the way to the serving tables."""
    HistoryBackfill(
        scan_raw_lines(spark, args.files, args.city),
        read_cities(spark, args.cities),
        args.output,
    ).run()


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live table from the topics."""
    _run_stream(LIVE_CLOCKS[args.clock](spark, args.output, args.ttl), args)


def api(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live table, and every city's JSON and GeoJSON document in OUTPUT/documents."""
    _run_stream(
        LiveApi(spark, args.output, read_cities(spark, args.cities), args.ttl), args
    )


def ranking(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the cities by their alerts of one type on one date."""
    return PageQueries(spark, args.serving).ranking(args.date, args.type)


def drilldown(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split one city's alerts of one date by type and subtype."""
    return PageQueries(spark, args.serving).drilldown(args.date, args.city)


def hotspots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the points of a hotspot map."""
    cities = read_cities(spark, args.cities)
    return PageQueries(spark, args.serving).hotspots(
        cities, args.city, args.type, args.weekday, args.time
    )


def active(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the alerts that are active in the live table."""
    alerts = LiveByArrival(spark, args.live, args.ttl).active(_resolve_now(args))
    cities = read_cities(spark, args.cities)
    return LIVE_VIEWS[args.view](
        lookup_live_city(alerts, args.city), lookup_live_city(cities, args.city)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan over a data folder."""
    plan = all_plans()[args.plan]
    if args.output is None:
        return plan(spark, args.data)
    if "output_dir" not in inspect.signature(plan).parameters:
        raise ValueError(f"{args.plan} stores no tables; use --save to keep its result")
    return plan(spark, args.data, output_dir=args.output)


def build_parser() -> argparse.ArgumentParser:
    """The command line, with one subcommand per function above."""
    parser = argparse.ArgumentParser(prog="roadbeat", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *folders: str, **settings: object
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **settings,
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if command not in (compact, expiring, unused, load, ranking, drilldown, run):
            options.add_argument(
                "--cities",
                metavar="PARQUET",
                help="a city table to use instead of the built-in one",
            )
        if inspect.signature(command).return_annotation is DataFrame:
            options.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result as Parquet instead of printing it",
            )
        return options

    _add_city_list_arg(_add_topic_args(add(publish, "files", "quarantine")))
    _add_topic_args(add(archive, "output"))
    _add_archive_args(add(compact, "output"))
    options = _add_now_arg(_add_archive_args(add(expiring, "compacted")))
    options.add_argument(
        "--retention", type=int, default=RETENTION_MS, metavar="MILLISECONDS"
    )
    add(unused, "table")
    _add_clock_args(_add_archive_args(add(clean, "alerts", "quarantine")))
    options = _add_clock_args(_add_archive_args(add(merge, "alerts", "quarantine")))
    options.add_argument(
        "--serving",
        metavar="FOLDER",
        help="also refresh the serving tables in this folder",
    )
    _add_clock_args(add(update, "archive", "alerts", "output"))
    options = add(load, "alerts", "serving")
    options.add_argument("table", choices=SERVING_TABLE_BUILDERS)
    options.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the table instead of upserting into it",
    )
    _add_city_list_arg(add(history, "files", "output"))

    _add_trigger_args(_add_topic_args(add(live, "output"))).add_argument(
        "--clock", choices=LIVE_CLOCKS, default="arrival"
    )
    _add_trigger_args(_add_topic_args(add(api, "output")))

    _add_value_args(add(ranking, "serving"), "date", "type")
    _add_value_args(add(drilldown, "serving"), "date", "city")
    options = _add_value_args(add(hotspots, "serving"), "city", "type")
    options.add_argument("--weekday", choices=WEEKDAYS)
    options.add_argument(
        "--time",
        choices=TIMES_OF_DAY,
        default=ALL_DAY,
        metavar="LABEL",
        help="one of %(choices)s",
    )
    options = _add_now_arg(_add_value_args(add(active, "live"), "city"))
    options.add_argument("--view", choices=LIVE_VIEWS, default="json")
    options.add_argument("--ttl", type=int, default=LIVE_TTL_S, metavar="SECONDS")

    plans = all_plans()
    listing = "plans:\n" + "\n".join(
        f"  {name}\n      {plan.__doc__}" for name, plan in plans.items()
    )
    options = add(
        run,
        "data",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument("plan", choices=plans, metavar="PLAN")
    options.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the plan keeps its tables and its checkpoint",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A result is printed as JSON lines, one partition at a time, unless it is saved."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadbeat").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"roadbeat {args.command.__name__}"
    )
    try:
        result = args.command(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"roadbeat: {error}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        for (line,) in result.select(json_text(struct("*"))).toLocalIterator():
            print(line)


def _add_value_args(
    options: argparse.ArgumentParser, *names: str
) -> argparse.ArgumentParser:
    for name in names:
        options.add_argument(f"--{name}", help=f"one {name}; by default all")
    return options


def _add_city_list_arg(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--city", action="append", default=[], help="only this city; may be repeated"
    )
    return options


def _add_clock_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--daylight-saving",
        action="store_true",
        help="the table is in civil, not standard time",
    )
    return options


def _add_now_arg(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--now",
        type=float,
        metavar="EPOCH",
        help="the time to judge by; by default the present",
    )
    return options


def _add_trigger_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument("--ttl", type=int, default=LIVE_TTL_S, metavar="SECONDS")
    options.add_argument(
        "--interval", type=float, default=DEFAULT_INTERVAL_S, metavar="SECONDS"
    )
    options.add_argument(
        "--once", action="store_true", help="take in what has arrived, then end"
    )
    return options


def _add_topic_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument("--topics", metavar="FOLDER", help="topics kept in a folder")
    place.add_argument("--kafka", metavar="SERVERS", help="topics on a Kafka cluster")
    return options


def _add_archive_args(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--archive", metavar="FOLDER", help="an archive written by the archive command"
    )
    place.add_argument(
        "--json-archive",
        metavar="FOLDER",
        help="JSON lines under <city>/hourly/YYYY/MM/DD/HH",
    )
    return _add_city_list_arg(options)


def _resolve_now(args: argparse.Namespace) -> float:
    return time.time() if args.now is None else args.now


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    stream = _topics(job.spark, args).stream()
    if args.once:
        job.catch_up(stream)
    else:
        job.follow(stream, args.interval).awaitTermination()


def _topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.topics:
        return FolderTopics(spark, args.topics)
    return KafkaTopics(
        spark,
        args.kafka,
        [row.city for row in read_cities(spark, args.cities).collect()],
    )


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.json_archive:
        return scan_snapshots(spark, args.json_archive, args.city)
    snapshots = MessageArchive(spark, args.archive).snapshots()
    return snapshots.filter(col("city").isin(args.city)) if args.city else snapshots
