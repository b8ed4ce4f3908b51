"""Daily counts of cleaned alerts for the ranking and drill-down pages.

Every operator first reduces the alerts to counts, using Spark's map-side aggregation. Later steps
work on a table whose size depends on the number of dates and categories, not on the number of alerts.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from roadbeat.functions.clock import (
    WEEKDAYS,
    date_and_hour_columns,
    epoch_to_date,
    hour_label,
    weekday_name,
)
from roadbeat.functions.labels import (
    impact_scale,
    marker_category,
    normalise_type,
    subtype_or_type,
)
from roadbeat.operators.cleaning import filter_has_type
from roadbeat.operators.relational import filter_by_values

# The alert types available on the history pages, spelled as in their menus.
MAIN_TYPES = ("accident", "police", "road_closed", "hazard", "jam")

# The drill-down levels, from coarsest to finest.
DRILLDOWN = ("date", "city", "type", "subtype")


def project_count_rows(alerts: DataFrame) -> DataFrame:
    """Keep alerts with a type, add the local `date` and `hour`, and fill missing subtypes with the type."""
    return filter_has_type(alerts).withColumns(
        {**date_and_hour_columns("time_stamp"), "subtype": subtype_or_type()}
    )


def count_by_type(alerts: DataFrame) -> DataFrame:
    """Count alerts per date, type and city."""
    return (
        filter_has_type(alerts)
        .groupBy(epoch_to_date("time_stamp").alias("date"), "type", "city")
        .count()
    )


def count_by_subtype(alerts: DataFrame) -> DataFrame:
    """Count alerts per date, city, type and subtype."""
    return project_count_rows(alerts).groupBy(*DRILLDOWN).count()


def type_totals(subtype_counts: DataFrame) -> DataFrame:
    """Roll subtype counts up to their type. Equivalent to `count_by_type`, without a second scan."""
    return subtype_counts.groupBy("date", "type", "city").agg(
        F.sum("count").alias("count")
    )


def sort_counts(counts: DataFrame) -> DataFrame:
    """Sort counts in ascending order of date, city, type and, if present, subtype."""
    return counts.orderBy(*(column for column in DRILLDOWN if column in counts.columns))


def parse_date(date: datetime.date | str | None) -> datetime.date | None:
    """Parse a date argument. An invalid string raises `ValueError` instead of silently matching no rows."""
    return (
        datetime.datetime.strptime(date, "%Y-%m-%d").date()
        if isinstance(date, str)
        else date
    )


def lookup_date_type(
    counts: DataFrame, date: datetime.date | str | None = None, type_: str | None = None
) -> DataFrame:
    """Filter counts by date and case-insensitive type. An omitted argument matches all rows."""
    return filter_by_values(
        counts,
        date=parse_date(date),
        type=None if type_ is None else normalise_type(lit(type_)),
    )


def lookup_date_city(
    counts: DataFrame, date: datetime.date | str | None = None, city: str | None = None
) -> DataFrame:
    """Filter counts by date and city. An omitted argument matches all rows."""
    return filter_by_values(counts, date=parse_date(date), city=city)


def rank_cities(type_counts: DataFrame) -> DataFrame:
    """Rank cities within each date and type as `position`, by descending count and then by name."""
    rank_window = Window.partitionBy("date", "type").orderBy(desc("count"), "city")
    return type_counts.withColumn("position", row_number().over(rank_window))


def subtype_drilldown(subtype_counts: DataFrame) -> DataFrame:
    """Return each type's `total` per date and city, with a nested array of its `subtypes` and their counts."""
    return subtype_counts.groupBy("date", "city", "type").agg(
        F.sum("count").alias("total"),
        sort_array(collect_list(struct("subtype", "count"))).alias("subtypes"),
    )


def count_rollup(subtype_counts: DataFrame) -> DataFrame:
    """Roll counts up to every drill-down `level`, each with its `share` of the parent level."""
    depth = col("depth")
    levels = subtype_counts.rollup(*DRILLDOWN).agg(
        F.sum("count").alias("count"),
        (len(DRILLDOWN) - bit_count(grouping_id())).alias("depth"),
    )
    parent_key = [
        when(depth > index + 1, col(column))
        for index, column in enumerate(DRILLDOWN[:-1])
    ]
    parent_count = F.sum("count").over(Window.partitionBy(depth, *parent_key))
    return levels.select(
        lit(["all", *DRILLDOWN])[depth].alias("level"),
        *DRILLDOWN,
        "count",
        when(depth > 0, col("count") / parent_count).alias("share"),
    )


def hourly_type_counts(alerts: DataFrame) -> DataFrame:
    """Count alerts for all 24 hours of each city and date, with one column per main type and one for the rest."""
    type_ = col("type")
    predicates = {name: type_ == name.upper() for name in MAIN_TYPES}
    predicates["other"] = ~type_.isin([name.upper() for name in MAIN_TYPES])
    sparse_counts = (
        project_count_rows(alerts)
        .groupBy("city", "date", "hour")
        .agg(
            struct(
                *(
                    count_if(predicate).alias(name)
                    for name, predicate in predicates.items()
                )
            ).alias("counts")
        )
    )
    days = sparse_counts.groupBy("city", "date").agg(
        map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour")
    )
    all_hours = days.withColumn("hour", explode(sequence(lit(0), lit(23))))
    counts = try_element_at("by_hour", col("hour"))
    return all_hours.select(
        "city",
        "date",
        "hour",
        hour_label("hour").alias("hour_label"),
        *(coalesce(counts[name], lit(0)).alias(name) for name in predicates),
    )


def marker_category_counts(alerts: DataFrame) -> DataFrame:
    """Count alerts and sum their impact per date, city and marker category ('none' if there is no marker)."""
    by_subtype = (
        project_count_rows(alerts)
        .groupBy(*DRILLDOWN)
        .agg(count("*").alias("alerts"), F.sum(impact_scale()).alias("impact"))
    )
    category = coalesce(marker_category(), lit("none")).alias("category")
    return by_subtype.groupBy("date", "city", category).agg(
        F.sum("alerts").alias("alerts"),
        coalesce(F.sum("impact"), lit(0)).alias("total_impact"),
    )


def filter_domains(type_counts: DataFrame) -> DataFrame:
    """List the options of the city, date, type and weekday filters in menu order, with their alert counts."""
    dimensions = {
        "city": col("city"),
        "date": col("date").cast("string"),
        "type": col("type"),
        "weekday": weekday_name("date"),
    }
    options = (
        type_counts.withColumns(dimensions)
        .unpivot("count", list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(F.sum("count").alias("alerts"))
    )
    day_of_week = when(
        col("dimension") == "weekday", array_position(lit(list(WEEKDAYS)), col("value"))
    )
    dimension_window = Window.partitionBy("dimension").orderBy(day_of_week, "value")
    return options.select(
        "dimension",
        "value",
        row_number().over(dimension_window).alias("position"),
        "alerts",
    )
