"""Test neighbour search, connected components and cascades on spatially dense data."""

import collections
import dataclasses
import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from roadbeat import schemas
from roadbeat.operators import cascades, incidents
from roadbeat.operators.graph import with_component
from roadbeat.operators.proximity import Measure, Reach, aggregate_neighbours
from roadbeat.sources.dataset import read_table, stream_table
from roadbeat.streaming.blockages import JAM_NEAR_ACCIDENT_PROXIMITY, AccidentJamMatches
from tests.comparing import assert_matches_sql
from tests.frames import make_df
from tests.metrics import measure_query_shuffles
from tests.odd_data import make_stored_alert

REACH_BY_PLAN = {
    incidents.accident_jam_links: incidents.JAM_AFTER_ACCIDENT_PROXIMITY,
    incidents.incident_groups: incidents.INCIDENT_PROXIMITY,
    incidents.accident_black_spots: incidents.BLACK_SPOT_PROXIMITY,
    cascades.jam_cascades: cascades.CASCADE_STEP,
}


def with_small_boxes(spec):
    """Reduce the fan-out so that even the small edge-case tables fill many blocks per cell."""
    return dataclasses.replace(spec, fan_out=2)


@pytest.mark.parametrize("operator", REACH_BY_PLAN)
def test_dense_cell_search_matches_brute_force(spark, odd_dir, operator):
    alerts = read_table(spark, str(odd_dir), "stored_alerts")
    assert_matches_sql(
        operator(alerts, with_small_boxes(REACH_BY_PLAN[operator])),
        odd_dir,
        operator.__name__,
    )


def test_streaming_proximity_join_in_dense_cells(spark, odd_dir, tmp_path):
    job = AccidentJamMatches(
        spark, str(tmp_path), with_small_boxes(JAM_NEAR_ACCIDENT_PROXIMITY)
    )
    matches = job.catch_up(stream_table(spark, str(odd_dir), "observations"))
    assert_matches_sql(matches, odd_dir, "stream_accident_jam_matches")


def test_neighbour_counts_are_exact_with_billions_of_pairs(spark):
    size, row_id = 60_000, col("id")
    points = spark.range(size).select(
        row_id,
        lit("a").alias("city"),
        (41.2 + row_id / 10**9).alias("lat"),
        lit(-74.9).alias("lng"),
    )
    measures = {
        "near": Measure("count"),
        "least": Measure("least", "near_id"),
        "nearest": Measure("nearest"),
    }
    summary = aggregate_neighbours(
        points, points, Reach(radius_m=100), ["id"], **measures
    )
    assert summary.groupBy(*measures).count().collect() == [(size, 0, 0.0, size)]


def generate_alerts(spark, size, duration_s, span_deg=0.004):
    """Generate alerts (10% accidents) uniformly distributed over a square area and a time range."""
    rng = random.Random(size)
    events = [
        (
            41.2 + rng.uniform(0, span_deg),
            rng.uniform(0, span_deg),
            rng.randrange(duration_s),
        )
        for _ in range(size)
    ]
    rows = [
        make_stored_alert("a", "JAM" if n % 10 else "ACCIDENT", *event)
        for n, event in enumerate(events)
    ]
    return make_df(spark, schemas.STORED_ALERTS, rows)


@pytest.mark.parametrize("operator", REACH_BY_PLAN)
def test_busy_junction_results_match_brute_force(spark, tmp_path, operator):
    generate_alerts(spark, 2500, 9000, 0.02).write.parquet(
        str(tmp_path / "stored_alerts.parquet")
    )
    assert_matches_sql(
        operator(read_table(spark, str(tmp_path), "stored_alerts")),
        tmp_path,
        operator.__name__,
    )


def test_shuffle_volume_scales_linearly_with_alert_density(spark):
    small, large = (
        measure_query_shuffles(
            incidents.accident_jam_links(generate_alerts(spark, size, 3600))
        )
        for size in (3000, 30_000)
    )
    assert large.rows < 11 * small.rows


def test_dense_cascade_converges_in_few_iterations(spark, monkeypatch):
    jams = [
        make_stored_alert("a", "JAM", 41.2 + n / 10**7, -74.9, 9 * n)
        for n in range(1, 10_001)
    ]
    alerts = make_df(
        spark,
        schemas.STORED_ALERTS,
        [make_stored_alert("a", "ACCIDENT", 41.2, -74.9, 0), *jams],
    )
    monkeypatch.setattr(cascades, "spread_origins", Mock(wraps=cascades.spread_origins))
    assert dict(
        cascades.jam_cascades(alerts).groupBy("hops").count().collect()
    ) == dict.fromkeys(range(1, 101), 100)
    assert cascades.spread_origins.call_count <= 3


def reference_connected_components(edges):
    neighbours = collections.defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            component.add(stack[-1])
            stack.extend(neighbours.pop(stack.pop(), ()))
        components.append(sorted(component))
    return components


@pytest.mark.parametrize("block_edges", [400, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, block_edges):
    rng = random.Random(5)
    chain = rng.sample(range(700), 700)
    edges = [*zip(chain, chain[1:]), *((700, n) for n in range(701, 1200))]
    edges += [
        (rng.randrange(1200, 1600), rng.randrange(1200, 1600)) for _ in range(200)
    ]

    def as_node(column):
        return struct(col(column).alias("id")).alias(column)

    edges_df = make_df(spark, "src bigint, dst bigint", edges).select(
        as_node("src"), as_node("dst")
    )
    labelled = with_component(
        spark.range(1700).select(as_node("id")), "id", edges_df, block_edges
    )
    actual = (
        labelled.groupBy("component")
        .agg(sort_array(collect_list("id.id")).alias("members"))
        .collect()
    )
    expected = reference_connected_components(
        [*edges, *((node, node) for node in range(1700))]
    )
    assert sorted(row.members for row in actual) == sorted(expected)


@pytest.mark.parametrize("block_edges", [200, 10_000])
def test_cascade_propagates_over_hundreds_of_hops(spark, block_edges):
    chain = [
        make_stored_alert("a", "JAM" if n else "ACCIDENT", 0.004 * n, 0.0, 900 * n)
        for n in range(500)
    ]
    closer_origin = make_stored_alert("a", "ACCIDENT", 0.004 * 400, 0.0, 900 * 400 - 1)
    alerts = make_df(spark, schemas.STORED_ALERTS, [*chain, closer_origin])
    actual = (
        cascades.jam_cascades(alerts, block_edges=block_edges)
        .orderBy("lat")
        .select("hops", "origin_time_stamp")
    )
    assert actual.collect() == [(n, 0) for n in range(1, 400)] + [
        (n, 900 * 400 - 1) for n in range(1, 101)
    ]
