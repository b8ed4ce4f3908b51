"""Tables and storage layouts for the historical pipeline."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators.relational import filter_by_values
from roadbeat.schemas import ALERT_KEY, STORED_ALERTS
from roadbeat.sources.table import READER_GRACE_S, TableLayout, Table

CLEANED_ALERTS_LAYOUT = TableLayout(
    key=ALERT_KEY, folders=("city",), order=("time_stamp", "lat", "lng")
)

DAILY_ARCHIVE_LAYOUT = TableLayout(
    folders=("city", "date"), order=("archive_hour", "time_stamp")
)

# Rows are sorted by key, and each key starts with the columns its page filters on. Lookups can
# therefore skip most of a table using Parquet statistics and read rows in display order.
_DATE_AND_TYPE_KEY = ("type", "date", "city")
_DATE_AND_CITY_KEY = ("date", "city", "type", "subtype")
_HOTSPOTS_KEY = ("city", "type", "weekday", "date", "hour", "lat", "lng")
SERVING_LAYOUTS = {
    "date_and_type": TableLayout(key=_DATE_AND_TYPE_KEY, order=_DATE_AND_TYPE_KEY),
    "date_and_city": TableLayout(key=_DATE_AND_CITY_KEY, order=_DATE_AND_CITY_KEY),
    "hotspots": TableLayout(
        key=_HOTSPOTS_KEY, folders=_HOTSPOTS_KEY[:1], order=_HOTSPOTS_KEY[1:]
    ),
}


def cleaned_table(
    spark: SparkSession, path: str, grace_s: float = READER_GRACE_S
) -> Table:
    """Return the cleaned alerts table, partitioned by city and sorted by time."""
    return Table(spark, path, CLEANED_ALERTS_LAYOUT, grace_s)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Write cleaned alerts to a new table, failing if one already exists at `path`."""
    cleaned_table(alerts.sparkSession, path).create(alerts)


def scan_alerts(spark: SparkSession, path: str, city: str | None = None) -> DataFrame:
    """Read cleaned alerts from a versioned table or plain Parquet files, optionally filtered by city."""
    table = cleaned_table(spark, path)
    if table.exists() or not table.has_other_content():
        return table.read(city=city)
    return filter_by_values(
        spark.read.schema(STORED_ALERTS).parquet(path, recursiveFileLookup=True),
        city=city,
    )


def serving_table(spark: SparkSession, base_dir: str, name: str) -> Table:
    """Return the serving table `name` under `base_dir`. Raise `ValueError` for an unknown name."""
    if name not in SERVING_LAYOUTS:
        raise ValueError(
            f"unknown serving table {name!r}; choose from {', '.join(SERVING_LAYOUTS)}"
        )
    return Table(spark, f"{base_dir}/{name}", SERVING_LAYOUTS[name])


def order_by_serving_key(df: DataFrame, name: str) -> DataFrame:
    """Sort rows by the serving table's key, which is also its page's display order."""
    return df.orderBy(*SERVING_LAYOUTS[name].key)
