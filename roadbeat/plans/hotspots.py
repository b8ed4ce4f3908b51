"""Hotspot analysis of the stored alerts: map points, grid cells, heatmaps and tiles."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.operators import grid, heat, hotspots
from roadbeat.operators.live import to_geojson_features
from roadbeat.plans.defaults import RECENT_FROM
from roadbeat.sources.dataset import read_table, read_tables
from roadbeat.sources.exports import write_lines_by_city
from roadbeat.workspace import create_work_folder


def hotspot_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot map points for each combination of city, type, weekday and time of day."""
    return hotspots.hotspot_map_points(
        *read_tables(spark, data_dir, "stored_alerts", "cities")
    )


def hotspot_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hotspot points per grid cell for each city, type, weekday and time of day."""
    return hotspots.hotspot_density(read_table(spark, data_dir, "stored_alerts"))


def heatmap_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, weighted sample of each hotspot map that is small enough to render in a browser."""
    return hotspots.sample_map_points(read_table(spark, data_dir, "stored_alerts"))


def top_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten grid cells with the most alerts for each city and type."""
    return grid.top_hotspot_cells(read_table(spark, data_dir, "stored_alerts"))


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose neighbourhood has significantly more alerts of a type than the city's other roads."""
    return grid.significant_hotspots(read_table(spark, data_dir, "stored_alerts"))


def emerging_hotspots(
    spark: SparkSession, data_dir: str, recent_from: datetime.date = RECENT_FROM
) -> DataFrame:
    """Find cells whose share of their city's alerts has at least tripled in the period starting at `recent_from`."""
    return grid.emerging_hotspots(
        read_table(spark, data_dir, "stored_alerts"), recent_from
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense cells into regions, such as an interchange or a congested corridor."""
    return grid.hotspot_regions(read_table(spark, data_dir, "stored_alerts"))


def distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each alert type by distance from the city centre."""
    return grid.distance_rings(*read_tables(spark, data_dir, "stored_alerts", "cities"))


def smoothed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed heatmap intensity per city and type for the initial map view."""
    return heat.compute_smoothed_heat(
        heat.count_alerts_per_pixel(read_table(spark, data_dir, "stored_alerts"))
    )


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts per map tile at each zoom level, so maps can show history without individual points."""
    return heat.map_tile_pyramid(read_table(spark, data_dir, "stored_alerts"))


def render_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render PNG heatmap tiles per city and type, for histories too large to render in a browser."""
    return heat.render_heat_tiles(read_table(spark, data_dir, "stored_alerts"))


def geojson_feature_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored alerts as newline-delimited GeoJSON, partitioned by city, and return the features."""
    features = to_geojson_features(read_table(spark, data_dir, "stored_alerts"))
    write_lines_by_city(
        features,
        "feature",
        f"{output_dir or create_work_folder(spark, 'geojson')}/features",
    )
    return features
