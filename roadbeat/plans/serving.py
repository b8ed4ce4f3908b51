"""Plans that load the serving tables and compute responses to logged page requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadbeat.jobs.cleaning import merge_snapshots
from roadbeat.jobs.pages import PageQueries
from roadbeat.jobs.serving import (
    SERVING_TABLE_BUILDERS,
    rebuild_all_serving_tables,
    refresh_counts,
    upsert_serving_table,
)
from roadbeat.operators import requests
from roadbeat.operators.cleaning import (
    first_local_times,
    filter_mappable,
    valid_sightings,
)
from roadbeat.operators.counts import count_by_subtype, count_by_type
from roadbeat.operators.hotspots import distinct_points
from roadbeat.operators.merging import find_alert_upserts, with_utc_time
from roadbeat.operators.relational import union_labelled
from roadbeat.operators.requests import PageDefaults
from roadbeat.plans.defaults import PAGE_DEFAULTS
from roadbeat.sources.dataset import read_table, read_tables
from roadbeat.sources.stores import cleaned_table, serving_table
from roadbeat.workspace import create_work_folder


def load_date_and_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the serving table of daily counts per type and city, and return it."""
    return _load(spark, data_dir, output_dir, "date_and_type")


def load_date_and_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the serving table of daily counts per city, type and subtype, and return it."""
    return _load(spark, data_dir, output_dir, "date_and_city")


def load_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the serving table of hotspot points, and return it."""
    return _load(spark, data_dir, output_dir, "hotspots")


def upsert_serving_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily counts from stored alerts, then from observations; `load_no` records which load wrote a row."""
    stored, observations, cities = read_tables(
        spark, data_dir, "stored_alerts", "observations", "cities"
    )
    table = serving_table(
        spark, output_dir or create_work_folder(spark, "upsert"), "date_and_type"
    )
    for load_no, alerts in enumerate(
        [stored, first_local_times(filter_mappable(observations), cities)], start=1
    ):
        table.upsert(count_by_type(alerts).withColumn("load_no", lit(load_no)))
    return table.read()


def refresh_counts_after_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily counts, refresh them incrementally from the archive, and return the changed counts."""
    stored, snapshots, cities = read_tables(
        spark, data_dir, "stored_alerts", "archived_snapshots", "cities"
    )
    counts_table = serving_table(
        spark, output_dir or create_work_folder(spark, "refresh"), "date_and_type"
    )
    counts_table.replace(count_by_type(stored))
    candidates = first_local_times(valid_sightings(snapshots, cities), cities)
    return refresh_counts(
        find_alert_upserts(candidates, stored, ["time_stamp"]), counts_table
    )


def refresh_serving_after_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archive into the stored alerts, refresh all three serving tables, and return their union."""
    base_dir = output_dir or create_work_folder(spark, "refresh")
    stored, snapshots, cities = read_tables(
        spark, data_dir, "stored_alerts", "archived_snapshots", "cities"
    )
    alerts_table = cleaned_table(spark, f"{base_dir}/alerts", grace_s=0)
    if not alerts_table.exists():
        rebuild_all_serving_tables(stored, f"{base_dir}/serving")
        alerts_table.create(with_utc_time(stored, cities))
    merge_snapshots(
        snapshots,
        cities,
        alerts_table,
        f"{base_dir}/quarantine",
        serving_folder=f"{base_dir}/serving",
    )
    tables = {
        name: serving_table(spark, f"{base_dir}/serving", name).read()
        for name in SERVING_TABLE_BUILDERS
    }
    combined = union_labelled(tables, "table_name")
    return combined.select(
        "table_name",
        "date",
        "city",
        "type",
        "subtype",
        "weekday",
        "hour",
        "lat",
        "lng",
        "count",
    )


def serve_stored_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    defaults: PageDefaults = PAGE_DEFAULTS,
) -> DataFrame:
    """Rebuild the serving tables and return the entries of each requested page using only those tables."""
    serving_dir = output_dir or create_work_folder(spark, "serving")
    request_log, alerts, cities = read_tables(
        spark, data_dir, "page_requests", "stored_alerts", "cities"
    )
    rebuild_all_serving_tables(alerts, serving_dir)
    return PageQueries(spark, serving_dir).entries(request_log, cities, defaults)


def answer_ranking_requests(
    spark: SparkSession, data_dir: str, defaults: PageDefaults = PAGE_DEFAULTS
) -> DataFrame:
    """Compute the response to each logged city ranking request."""
    request_log, alerts = read_tables(spark, data_dir, "page_requests", "stored_alerts")
    return requests.answer_ranking_requests(
        request_log, count_by_type(alerts), defaults
    )


def answer_drilldown_requests(
    spark: SparkSession, data_dir: str, defaults: PageDefaults = PAGE_DEFAULTS
) -> DataFrame:
    """Compute the response to each logged request for a city's type and subtype drill-down."""
    request_log, alerts = read_tables(spark, data_dir, "page_requests", "stored_alerts")
    return requests.answer_drilldown_requests(
        request_log, count_by_subtype(alerts), defaults
    )


def answer_hotspot_requests(
    spark: SparkSession, data_dir: str, defaults: PageDefaults = PAGE_DEFAULTS
) -> DataFrame:
    """Validate each logged hotspot map request and return its point count and map centre."""
    request_log, alerts, cities = read_tables(
        spark, data_dir, "page_requests", "stored_alerts", "cities"
    )
    return requests.answer_hotspot_requests(
        request_log, distinct_points(alerts), cities, defaults
    )


def answer_live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the active alerts and votes as of each logged live API request."""
    return requests.answer_live_requests(
        *read_tables(spark, data_dir, "page_requests", "observations")
    )


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    alerts = read_table(spark, data_dir, "stored_alerts")
    return upsert_serving_table(
        alerts, output_dir or create_work_folder(spark, "serving"), name
    ).read()
