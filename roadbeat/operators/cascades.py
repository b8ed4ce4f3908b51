"""Jam propagation from accidents, computed as shortest paths over alerts that are close in space and time."""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from roadbeat.functions.geo import arc_to_chord_m, ecef_coordinates
from roadbeat.kernels.chains import spread_in_stretch
from roadbeat.operators.graph import BLOCK_EDGES, compute_block_count
from roadbeat.operators.incidents import LOCATION_KEY, of_type
from roadbeat.operators.proximity import Measure, Reach, aggregate_neighbours
from roadbeat.operators.relational import first_per_key
from roadbeat.operators.stretches import map_stretches
from roadbeat.workspace import materialise

# Maximum distance and delay for linking an accident or a jam to a later jam.
CASCADE_STEP = Reach(radius_m=500, window_s=900)

_ORIGIN_COLUMNS = ("time_stamp", "lat", "lng")
_JAM_COLUMNS = [*LOCATION_KEY, "at"]


def jam_cascades(
    alerts: DataFrame, reach: Reach = CASCADE_STEP, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Find every jam reachable from an accident via successively later jams, with its minimum `hops` and that origin.

    Edges per jam grow with alert density, so edges are never materialised. Each iteration follows all paths
    within time segments of at most about `block_edges` alerts. It then propagates changed nodes one exact hop
    across segment boundaries, and the search converges when that improves no node.
    """
    is_accident = col("type") == "ACCIDENT"
    nodes = of_type(alerts, "ACCIDENT", "JAM").select(
        *LOCATION_KEY,
        col("time_stamp").alias("at"),
        (~is_accident).alias("is_jam"),
        when(is_accident, 0).alias("hops"),
        when(is_accident, struct(*_ORIGIN_COLUMNS)).alias("origin"),
        is_accident.alias("changed"),
    )
    size = nodes.count()
    state = updated = materialise(
        spread_origins(nodes, reach, size, block_edges, level=0)
    )
    for level in itertools.count(1):
        seeds = materialise(
            _propagate_across_segments(updated.filter("changed"), state, reach)
        )
        merged_id = _merged_segment_id(nodes, size, block_edges, level)
        active_segments = [
            segment_id for (segment_id,) in seeds.select(merged_id).distinct().collect()
        ]
        if not active_segments:
            break
        is_active = merged_id.isin(active_segments)
        active_nodes = (
            state.filter(is_active).withColumn("changed", lit(False)).unionByName(seeds)
        )
        updated = materialise(
            spread_origins(active_nodes, reach, size, block_edges, level)
        )
        state = state.filter(~is_active).unionByName(updated)

    jams = state.filter("hops > 0")
    # Jams are unique within a segment, but duplicates can straddle a segment boundary.
    is_boundary = col("at_start") | col("at_end")
    deduped = jams.filter(~is_boundary).unionByName(
        first_per_key(jams.filter(is_boundary), _JAM_COLUMNS, ["stretch"])
    )
    return deduped.select(
        *LOCATION_KEY,
        "hops",
        *(col(f"origin.{name}").alias(f"origin_{name}") for name in _ORIGIN_COLUMNS),
    )


def spread_origins(
    nodes: DataFrame, reach: Reach, size: int, block_edges: int, level: int
) -> DataFrame:
    """Propagate `hops` and `origin` from every `changed` node along all paths within its time segment.

    Level 0 splits all `size` nodes into segments (`stretch`). Later levels keep these intact and merge small ones.
    """
    propagate = functools.partial(
        spread_in_stretch,
        same=reach.same,
        chord_m=arc_to_chord_m(reach.radius_m),
        window_s=reach.window_s,
    )
    block_count = compute_block_count(nodes, size, block_edges, level)
    if level == 0:
        return map_stretches(
            nodes, reach, block_count, block_edges, propagate, nodes.schema
        )
    with_merged_id = nodes.withColumn(
        "joined", _merged_segment_id(nodes, size, block_edges, level)
    )
    partitioned = with_merged_id.repartitionByRange(block_count, "joined").withColumns(
        ecef_coordinates()
    )
    columns = nodes.columns
    return partitioned.groupBy("joined").applyInArrow(
        lambda table: propagate(table).select(columns), nodes.schema
    )


def _merged_segment_id(
    nodes: DataFrame, size: int, block_edges: int, level: int
) -> Column:
    """Return the ID shared by the adjacent segments that are processed together at `level`."""
    initial_block_count, block_count = (
        compute_block_count(nodes, size, block_edges, n) for n in (0, level)
    )
    return expr(f"stretch DIV {initial_block_count // block_count}")


def _propagate_across_segments(
    changed: DataFrame, state: DataFrame, reach: Reach
) -> DataFrame:
    """Return the jams improved by a changed node in an earlier segment, with their new `hops` and `origin`."""
    event_time = col("at")
    extended_path = struct((col("hops") + 1).alias("hops"), "origin")
    sources = changed.filter("at_end").select(
        *_JAM_COLUMNS, extended_path.alias("offer")
    )
    jams = state.filter("at_start AND is_jam")
    targets = jams.select(
        *_JAM_COLUMNS,
        (event_time - reach.window_s).alias("since"),
        (event_time - 1).alias("until"),
    )
    best_paths = aggregate_neighbours(
        targets, sources, reach, _JAM_COLUMNS, offer=Measure("least", "near_offer")
    )
    is_better = col("hops").isNull() | (col("offer") < struct("hops", "origin"))
    updates = {
        "hops": col("offer.hops"),
        "origin": col("offer.origin"),
        "changed": lit(True),
    }
    return (
        jams.join(best_paths, _JAM_COLUMNS)
        .filter(is_better)
        .withColumns(updates)
        .drop("offer")
    )
