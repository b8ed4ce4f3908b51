"""Spatiotemporal analysis of alerts: incident clustering, accident black spots and jams following accidents."""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from roadbeat.functions.clock import period_index
from roadbeat.functions.geo import arc_to_chord_m
from roadbeat.kernels.chains import groups_in_stretch
from roadbeat.operators.cleaning import filter_valid_coordinates, filter_mappable
from roadbeat.operators.graph import BLOCK_EDGES, compute_block_count, with_component
from roadbeat.operators.proximity import (
    Measure,
    Reach,
    cube_id,
    proximity_join,
    aggregate_neighbours,
)
from roadbeat.operators.relational import with_group_totals
from roadbeat.operators.stretches import map_stretches
from roadbeat.schemas import ALERT_KEY
from roadbeat.workspace import materialise

LOCATION_KEY = ("city", "lat", "lng")

# Distance and time thresholds for treating two alerts as related.
JAM_AFTER_ACCIDENT_PROXIMITY = Reach(radius_m=500, window_s=1800)
INCIDENT_PROXIMITY = Reach(radius_m=100, window_s=600, same=("city", "type"))
BLACK_SPOT_PROXIMITY = Reach(radius_m=100)


def of_type(alerts: DataFrame, *types: str) -> DataFrame:
    """Return alerts of the given types that have valid coordinates."""
    return filter_valid_coordinates(alerts).filter(col("type").isin(*types))


def accident_jam_links(
    alerts: DataFrame, reach: Reach = JAM_AFTER_ACCIDENT_PROXIMITY
) -> DataFrame:
    """Return each accident with its count of subsequent nearby jams, distance to the nearest and delay to the first."""
    timestamp = col("time_stamp")
    accidents = of_type(alerts, "ACCIDENT").select(*LOCATION_KEY, timestamp)
    jam_stats = aggregate_neighbours(
        accidents.select(
            *LOCATION_KEY,
            timestamp.alias("since"),
            (timestamp + reach.window_s).alias("until"),
        ),
        of_type(alerts, "JAM").select(*LOCATION_KEY, timestamp.alias("at")),
        reach,
        LOCATION_KEY,
        jams=Measure("count"),
        nearest_m=Measure("nearest"),
        first_at=Measure("least", "near_at"),
    )
    return accidents.join(jam_stats, list(LOCATION_KEY), "left").select(
        *LOCATION_KEY,
        timestamp,
        coalesce("jams", lit(0)).alias("jams"),
        "nearest_m",
        (col("first_at") - timestamp).alias("first_delay_s"),
    )


def incident_groups(alerts: DataFrame, reach: Reach = INCIDENT_PROXIMITY) -> DataFrame:
    """Cluster alerts into incidents and return each alert with its incident's first report and `reports` count."""
    reports = filter_mappable(alerts).select(*ALERT_KEY, col("time_stamp").alias("at"))
    return _cluster_points(reports, reach).select(
        *ALERT_KEY,
        col("lead.at").alias("lead_time_stamp"),
        col("lead.lat").alias("lead_lat"),
        col("lead.lng").alias("lead_lng"),
        col("members").alias("reports"),
    )


def accident_black_spots(
    alerts: DataFrame, reach: Reach = BLACK_SPOT_PROXIMITY, min_neighbours: int = 4
) -> DataFrame:
    """Cluster each city's accidents across all dates using Gan and Tao's grid-based DBSCAN.

    Each accident gets a `role` (core, border or noise). A cluster is identified by its smallest core (lat, lng).
    """
    accidents = of_type(alerts, "ACCIDENT").select(*LOCATION_KEY, lit(0).alias("at"))
    binned = _with_clique(accidents, reach)
    dense_cliques = (
        binned.groupBy("clique", "city").count().filter(col("count") >= min_neighbours)
    )

    # Every point in a dense clique is a core point. The rest are sparse, so joining them yields few pairs.
    known_cores = binned.join(dense_cliques, ["clique", "city"], "left_semi").select(
        *LOCATION_KEY, lit(True).alias("is_core")
    )
    candidates = binned.join(dense_cliques, ["clique", "city"], "left_anti").select(
        *LOCATION_KEY
    )
    has_min_neighbours = count("*") >= min_neighbours
    classified_candidates = (
        proximity_join(candidates, accidents, reach)
        .groupBy(*LOCATION_KEY)
        .agg(has_min_neighbours.alias("is_core"))
    )
    classified = materialise(known_cores.unionByName(classified_candidates))

    core_points = classified.filter("is_core").select(*LOCATION_KEY, lit(0).alias("at"))
    clustered_cores = materialise(
        _cluster_points(core_points, reach).select(*LOCATION_KEY, "lead")
    )
    non_core_points = classified.filter(~col("is_core")).select(*LOCATION_KEY)
    border_points = (
        proximity_join(non_core_points, clustered_cores, reach)
        .groupBy(*LOCATION_KEY)
        .agg(F.min("near_lead").alias("lead"))
    )
    non_core_role = when(col("lead").isNull(), "noise").otherwise("border")
    return (
        clustered_cores.withColumn("role", lit("core"))
        .unionByName(
            non_core_points.join(border_points, list(LOCATION_KEY), "left").withColumn(
                "role", non_core_role
            )
        )
        .select(
            *LOCATION_KEY,
            "role",
            col("lead.lat").alias("spot_lat"),
            col("lead.lng").alias("spot_lng"),
        )
    )


def _with_clique(points: DataFrame, reach: Reach) -> DataFrame:
    """Add `clique`, a space-time cell small enough that all its points are mutual neighbours under `reach`."""
    cube = cube_id(0.999 * reach.radius_m / math.sqrt(3)).alias("cube")
    return points.withColumn(
        "clique", struct(period_index("at", reach.window_s + 1).alias("period"), cube)
    )


def _cluster_points(points: DataFrame, reach: Reach) -> DataFrame:
    """Add each point's single-linkage cluster: `lead` (first point by time, then position) and `members` (size).

    Points are first clustered within time ranges. Only clusters that reach a range boundary enter the
    graph, one node each, and two clusters are merged if any pair of their points are neighbours.
    """
    timestamp = col("at")
    point = struct("at", "lat", "lng")
    cluster_kernel = functools.partial(
        groups_in_stretch,
        same=reach.same,
        chord_m=arc_to_chord_m(reach.radius_m),
        window_s=reach.window_s,
    )
    schema = points.withColumns(
        {"lead": point, "members": lit(1).cast("long"), "is_open": lit(False)}
    ).schema
    num_blocks = compute_block_count(points, points.count(), BLOCK_EDGES, level=0)
    local_clusters = materialise(
        map_stretches(points, reach, num_blocks, BLOCK_EDGES, cluster_kernel, schema)
    )

    trailing_points = local_clusters.filter("at_end").withColumns(
        {"since": timestamp, "until": timestamp + reach.window_s}
    )
    pair_key = [*reach.same, "lead", "near_lead"]
    cluster_pairs = aggregate_neighbours(
        trailing_points,
        local_clusters.filter("at_start"),
        reach,
        pair_key,
        pairs=Measure("count"),
    )

    def build_node_id(lead_col: str) -> Column:
        return struct(*reach.same, f"{lead_col}.*")

    cross_cluster_pairs = cluster_pairs.filter(col("lead") != col("near_lead"))
    edges = cross_cluster_pairs.select(
        build_node_id("lead").alias("src"), build_node_id("near_lead").alias("dst")
    )
    labelled = with_component(
        local_clusters.filter("is_open").select(
            *points.columns, build_node_id("lead").alias("node")
        ),
        "node",
        edges,
    )
    merged_clusters = with_group_totals(
        labelled, ["component"], lead=F.min(point), members=count("*")
    )
    output_cols = [*points.columns, "lead", "members"]
    return (
        local_clusters.filter("NOT is_open")
        .select(*output_cols)
        .unionByName(merged_clusters.select(*output_cols))
    )
