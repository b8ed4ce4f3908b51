"""Grid-based hotspot analysis.

Alerts are counted per cell with map-side aggregation, so even a junction with a third of all alerts
reduces to one row and causes no skew. Cell counts that are reused are materialised, so the alerts are
scanned only once.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadbeat.functions.clock import epoch_to_date
from roadbeat.functions.geo import haversine_distance_m, grid_cell
from roadbeat.operators.cities import attach_city_centre
from roadbeat.operators.cleaning import filter_mappable
from roadbeat.operators.graph import with_component
from roadbeat.operators.relational import top_per_group, with_group_totals
from roadbeat.workspace import materialise

CELL_KEY = ("cell_y", "cell_x")

# A map layer shows one alert type for one city.
LAYER_KEY = ("city", "type")


def assign_grid_cells(alerts: DataFrame) -> DataFrame:
    """Filter to mappable alerts and add their grid cell."""
    return filter_mappable(alerts).withColumns(grid_cell())


def count_alerts_per_cell(alerts: DataFrame) -> DataFrame:
    """Count `alerts` per city, type and non-empty cell."""
    return (
        assign_grid_cells(alerts)
        .groupBy(*LAYER_KEY, *CELL_KEY)
        .agg(F.count("*").alias("alerts"))
    )


def top_hotspot_cells(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cells by alert count per city and type, with their distinct date count and share of alerts."""
    cells = materialise(
        assign_grid_cells(alerts)
        .groupBy(*LAYER_KEY, *CELL_KEY)
        .agg(
            F.count("*").alias("alerts"),
            count_distinct(epoch_to_date("time_stamp")).alias("dates"),
        )
    )
    top_cells = top_per_group(
        with_group_totals(cells, LAYER_KEY, total=F.sum("alerts")),
        LAYER_KEY,
        [desc("alerts"), *CELL_KEY],
        limit,
    )
    return top_cells.select(
        *LAYER_KEY,
        "position",
        *CELL_KEY,
        "alerts",
        "dates",
        (col("alerts") / col("total")).alias("share")
    )


def significant_hotspots(alerts: DataFrame, min_z: float = 2.58) -> DataFrame:
    """Return, per type, the cells whose Getis-Ord Gi* z-score over a 3x3 neighbourhood exceeds `min_z`.

    A city's study area is the set of cells with an alert of any type, which approximates its road network.
    """
    cells = materialise(count_alerts_per_cell(alerts))
    study_area = cells.select("city", *CELL_KEY).distinct()
    block_sizes = (
        _explode_to_neighbours(study_area)
        .groupBy("city", *CELL_KEY)
        .agg(F.count("*").alias("block_cells"), bool_or("is_centre").alias("in_area"))
        .filter("in_area")
    )
    block_totals = (
        _explode_to_neighbours(cells)
        .groupBy(*LAYER_KEY, *CELL_KEY)
        .agg(
            F.sum(when(col("is_centre"), col("alerts")).otherwise(0)).alias("alerts"),
            F.sum("alerts").alias("block_alerts"),
        )
    )

    # Exact integer sums keep the standard deviation at exactly zero when all cells have the same count.
    count = col("alerts").cast("decimal(18,0)")
    n = col("area_cells")
    w = col("block_cells")
    moments = (
        cells.groupBy("city", "type")
        .agg(F.sum(count).alias("total"), F.sum(count * count).alias("squares"))
        .join(study_area.groupBy("city").agg(F.count("*").alias("area_cells")), "city")
        .withColumn("mean", col("total").cast("double") / n)
        .withColumn(
            "deviation", sqrt(n * col("squares") - col("total") * col("total")) / n
        )
    )
    excess = col("block_alerts") - w * col("mean")
    z = try_divide(excess, col("deviation") * sqrt(try_divide(w * (n - w), n - 1)))
    return (
        block_totals.join(block_sizes, ["city", *CELL_KEY])
        .join(moments, ["city", "type"])
        .select(*LAYER_KEY, *CELL_KEY, "alerts", "block_alerts", z.alias("z"))
        .filter(col("z") > min_z)
    )


def emerging_hotspots(
    alerts: DataFrame,
    recent_from: datetime.date,
    min_recent: int = 3,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return cells whose share of their city's alerts grew by a factor of at least `min_lift` since `recent_from`."""
    is_recent = epoch_to_date("time_stamp") >= lit(recent_from)
    cells = materialise(
        assign_grid_cells(alerts)
        .groupBy("city", *CELL_KEY)
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    earlier = col("earlier").cast("double")
    recent = col("recent").cast("double")
    # Add-one smoothing keeps the lift finite for cells with no earlier alerts.
    lift = try_divide(recent * col("all_earlier"), (earlier + 1) * col("all_recent"))
    return (
        with_group_totals(
            cells, ["city"], all_earlier=F.sum("earlier"), all_recent=F.sum("recent")
        )
        .select(*cells.columns, lift.alias("lift"))
        .filter((col("recent") >= min_recent) & (col("lift") >= min_lift))
    )


def hotspot_regions(
    alerts: DataFrame, min_alerts: int = 3, min_ratio_to_mean: int = 2
) -> DataFrame:
    """Group adjacent dense cells into connected regions and return each dense cell with its region."""
    count = col("alerts")
    node = struct(*LAYER_KEY, *CELL_KEY)
    dense_cells = materialise(
        with_group_totals(
            materialise(count_alerts_per_cell(alerts)),
            LAYER_KEY,
            occupied=F.count("*"),
            total=F.sum(count),
        )
        .filter(
            (count >= min_alerts)
            & (count * col("occupied") >= min_ratio_to_mean * col("total"))
        )
        .select(*LAYER_KEY, *CELL_KEY, count)
    ).withColumn("node", node)
    adjacency_edges = (
        _explode_to_neighbours(dense_cells)
        .filter(col("node") < node)
        .join(dense_cells, [*CELL_KEY, *LAYER_KEY], "left_semi")
        .select(col("node").alias("src"), node.alias("dst"))
    )
    regions = with_group_totals(
        with_component(dense_cells, "node", adjacency_edges),
        ["component"],
        name=F.min(
            struct(col("cell_y").alias("region_y"), col("cell_x").alias("region_x"))
        ),
        region_cells=F.count("*"),
        region_alerts=F.sum(count),
    )
    return regions.select(
        *LAYER_KEY, *CELL_KEY, count, "name.*", "region_cells", "region_alerts"
    )


def distance_rings(
    alerts: DataFrame, cities: DataFrame, max_ring: int = 50
) -> DataFrame:
    """Count alerts in 1 km rings around each city centre, with the cumulative share up to each ring."""
    distance_km = floor(
        haversine_distance_m("lat", "lng", "centre_lat", "centre_lng") / 1000
    )
    rings = (
        attach_city_centre(filter_mappable(alerts), cities, "inner")
        .groupBy(
            "city", "type", least(distance_km, lit(max_ring)).cast("int").alias("ring")
        )
        .agg(F.count("*").alias("alerts"))
    )
    by_layer = Window.partitionBy("city", "type")
    return rings.withColumn(
        "share_within",
        F.sum("alerts").over(by_layer.orderBy("ring")) / F.sum("alerts").over(by_layer),
    )


def _explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Replicate each row across its 3x3 neighbourhood; `is_centre` marks the original cell."""
    offsets = explode(lit([-1, 0, 1]))
    dy, dx = col("north"), col("east")
    neighbour_cols = {
        "cell_y": col("cell_y") + dy,
        "cell_x": col("cell_x") + dx,
        "is_centre": (dy == 0) & (dx == 0),
    }
    return (
        cells.withColumn("north", offsets)
        .withColumn("east", offsets)
        .withColumns(neighbour_cols)
        .drop("north", "east")
    )
