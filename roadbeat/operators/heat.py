"""Web map views of historical alerts: tile aggregates, smoothed heatmaps and pre-rendered tile images."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    when,
)

from roadbeat.functions.geo import MAX_MAP_LATITUDE, web_mercator_position
from roadbeat.kernels.tile_image import TILE_PX, render_tiles
from roadbeat.operators.cleaning import filter_mappable
from roadbeat.operators.grid import LAYER_KEY
from roadbeat.session import shuffle_partition_count
from roadbeat.workspace import materialise

# Initial zoom level of the hotspot map, and the smoothing kernel radius in pixels.
MAP_ZOOM = 13
HEAT_RADIUS_PX = 25


def map_tile_pyramid(alerts: DataFrame, max_zoom: int = MAP_ZOOM) -> DataFrame:
    """Compute the alert count and mean position per type and tile at every zoom level up to `max_zoom`.

    Only the `max_zoom` tiles are aggregated from the alerts; lower zoom levels are rolled up from them.
    """
    mercator_x, mercator_y = web_mercator_position()
    tiles_per_side = 2**max_zoom
    base_tiles = (
        _filter_to_map_bounds(alerts)
        .groupBy(
            least(floor(mercator_x * tiles_per_side), lit(tiles_per_side - 1)).alias(
                "x"
            ),
            floor(mercator_y * tiles_per_side).alias("y"),
            "type",
        )
        .agg(
            count("*").alias("alerts"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lng").alias("lng_sum"),
        )
    )
    scale_factor = F.pow(lit(2), max_zoom - col("zoom"))
    return (
        base_tiles.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .withColumns(
            {f"tile_{axis}": (col(axis) / scale_factor).cast("int") for axis in "xy"}
        )
        .groupBy("zoom", "tile_x", "tile_y", "type")
        .agg(
            F.sum("alerts").alias("alerts"),
            (F.sum("lat_sum") / F.sum("alerts")).alias("mean_lat"),
            (F.sum("lng_sum") / F.sum("alerts")).alias("mean_lng"),
        )
    )


def count_alerts_per_pixel(alerts: DataFrame, zoom: int = MAP_ZOOM) -> DataFrame:
    """Count `alerts` per city, type and non-empty map pixel (`x`, `y`)."""
    mercator_x, mercator_y = web_mercator_position()
    map_size_px = TILE_PX * 2**zoom
    pixel_cols = [
        floor(mercator_x * map_size_px).cast("int").alias("x"),
        floor(mercator_y * map_size_px).cast("int").alias("y"),
    ]
    return (
        _filter_to_map_bounds(alerts)
        .groupBy(*LAYER_KEY, *pixel_cols)
        .agg(count("*").alias("alerts"))
    )


def compute_smoothed_heat(
    pixels: DataFrame, radius_px: int = HEAT_RADIUS_PX, step_px: int = 16
) -> DataFrame:
    """Compute heat every `step_px` pixels. An alert's weight decays from 1 at its position to 0 at `radius_px`."""
    radius_sq = radius_px**2
    grid_points = pixels.withColumn(
        "pixel_x", explode(_multiples_within_radius("x", radius_px, step_px))
    ).withColumn("pixel_y", explode(_multiples_within_radius("y", radius_px, step_px)))
    dx = col("pixel_x") - col("x")
    dy = col("pixel_y") - col("y")
    weight = radius_sq - (dx * dx + dy * dy)
    return (
        grid_points.where(weight > 0)
        .groupBy(*LAYER_KEY, "pixel_x", "pixel_y")
        .agg(
            F.sum("alerts").alias("alerts"),
            (F.sum(col("alerts") * weight) / radius_sq).alias("heat"),
        )
    )


def render_heat_tiles(
    alerts: DataFrame, zoom: int = MAP_ZOOM, radius_px: int = HEAT_RADIUS_PX
) -> DataFrame:
    """Render a PNG overlay for every tile covered by the heatmap of a city and type.

    Tiles are rendered from per-pixel counts, so the input per tile is bounded regardless of alert
    volume. All tiles in a layer share one colour scale, up to `peak_heat`, to avoid visible seams.
    """
    pixels = materialise(count_alerts_per_pixel(alerts, zoom))
    heat = compute_smoothed_heat(pixels, radius_px, step_px=max(1, radius_px * 2 // 3))
    peaks = heat.groupBy(*LAYER_KEY).agg(F.max("heat").alias("peak_heat"))

    tile_pixels = pixels
    for axis in "xy":
        first_tile, last_tile = (
            floor((col(axis) + offset) / TILE_PX).cast("int")
            for offset in (1 - radius_px, radius_px - 1)
        )
        tile_pixels = tile_pixels.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
        tile_pixels = tile_pixels.withColumn(
            axis, col(axis) - col(f"tile_{axis}") * TILE_PX
        )
    # The map wraps around at the antimeridian, but not at the poles.
    tile_pixels = tile_pixels.withColumn("tile_x", pmod("tile_x", 2**zoom)).where(
        col("tile_y").between(0, 2**zoom - 1)
    )

    is_on_tile = col("x").between(0, TILE_PX - 1) & col("y").between(0, TILE_PX - 1)
    tile_key = (*LAYER_KEY, "tile_x", "tile_y")
    # Rendering is expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
    tiles = (
        tile_pixels.join(peaks, list(LAYER_KEY))
        .repartition(shuffle_partition_count(alerts.sparkSession), *tile_key)
        .groupBy(*tile_key, "peak_heat")
        .agg(
            F.sum(when(is_on_tile, col("alerts")).otherwise(0)).alias("alerts"),
            collect_list(struct("x", "y", "alerts")).alias("spots"),
        )
    )

    @pandas_udf("binary")
    def render_png(
        xs: pd.Series, ys: pd.Series, counts: pd.Series, peaks: pd.Series
    ) -> pd.Series:
        return render_tiles(xs, ys, counts, peaks, radius_px)

    png = render_png("spots.x", "spots.y", "spots.alerts", "peak_heat")
    return tiles.select(
        *LAYER_KEY,
        lit(zoom).alias("zoom"),
        "tile_x",
        "tile_y",
        "alerts",
        "peak_heat",
        png.alias("png"),
    )


def _filter_to_map_bounds(alerts: DataFrame) -> DataFrame:
    return filter_mappable(alerts).where(
        col("lat").between(-MAX_MAP_LATITUDE, MAX_MAP_LATITUDE)
    )


def _multiples_within_radius(pixel_col: str, radius_px: int, step_px: int) -> Column:
    """Return the multiples of `step_px` within `radius_px` of a pixel coordinate."""
    last = floor((col(pixel_col) + radius_px) / step_px).cast("int") * step_px
    first = ceil((col(pixel_col) - radius_px) / step_px).cast("int") * step_px
    return sequence(least(first, last), last, lit(step_px))
