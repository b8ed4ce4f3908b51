"""Connected components and label propagation on (`src`, `dst`) edges with numeric or struct nodes.

Running one Spark job per hop would take as many jobs as the longest path has edges. Instead, edges are
range-partitioned into blocks of neighbouring nodes, each task traverses its block in numpy, and
Spark merges the results across blocks. Node fields must not be null.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, row_number
from pyspark.sql.types import StructType

from roadbeat.kernels.chains import find_block_roots, spread_in_block
from roadbeat.session import shuffle_partition_count
from roadbeat.workspace import materialise

# Target maximum number of edges per task. A task holds at most about twice this many in memory.
BLOCK_EDGES = 500_000

# The minimum task count shrinks by this factor at each level, as in a tree reduction.
_FAN_IN = 16


def components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each node in `edges` as a `member`, with the `root` of its connected component."""
    edges = materialise(edges.select("src", "dst"))
    return _find_component_roots(edges, edges.count(), block_edges, level=0)


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add `component`, the representative node of the connected component containing `node_col`.

    The choice of representative is arbitrary. An isolated node represents itself.
    """
    return _assign_components(df, node_col, components(edges, block_edges))


def spread_origins(
    seeds: DataFrame, edges: DataFrame, level: int, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Propagate the (`hops`, `origin`) of each seed `node` along directed edges within its block.

    Each reached node gets the minimum hop count found in the block, with ties broken by smallest origin.
    Every result is a valid path, but a shorter one may pass through another block. Callers that
    iterate should increase `level` to get fewer, larger blocks.
    """
    self_loops = seeds.select(
        col("node").alias("src"), col("node").alias("dst"), "hops", "origin"
    )
    seeded_edges = self_loops.unionByName(
        edges.select("src", "dst"), allowMissingColumns=True
    )
    num_blocks = compute_block_count(edges, edges.count(), block_edges, level)
    return _map_blocks(
        seeded_edges,
        num_blocks,
        block_edges,
        spread_in_block,
        seeds.select("node", "hops", "origin").schema,
    )


def compute_block_count(
    df: DataFrame, row_count: int, block_edges: int, level: int
) -> int:
    """Return the number of blocks for `row_count` rows. A higher `level` gives fewer, larger blocks."""
    return math.ceil(
        max(
            shuffle_partition_count(df.sparkSession) / _FAN_IN**level,
            row_count / block_edges,
            1,
        )
    )


def batches_to_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables, flushing whenever the buffer reaches `2 * block_edges` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * block_edges:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_component_roots(
    edges: DataFrame, edge_count: int, block_edges: int, level: int
) -> DataFrame:
    """Return the component `root` of each `member` node.

    Each block contracts its local components to their roots. A node that appears in several blocks links
    those roots. The links form a much smaller graph, which is solved recursively until none remain.
    """
    num_blocks = compute_block_count(edges, edge_count, block_edges, level)
    schema = edges.toDF("member", "root").schema
    local_roots = _map_blocks(
        edges,
        num_blocks,
        block_edges,
        lambda block: find_block_roots(block, level),
        schema,
    )
    # Even a high-degree node has only one row per block, so the window partitions stay small.
    by_member = Window.partitionBy("member").orderBy("root")
    ranked = local_roots.withColumns(
        {"chosen": first("root").over(by_member), "place": row_number().over(by_member)}
    )
    ranked = materialise(ranked)
    min_roots = ranked.filter(col("place") == 1).select(
        col("member").alias("node"), "chosen"
    )

    root_edges = (
        ranked.filter(col("root") != col("chosen"))
        .select("root", "chosen")
        .distinct()
        .toDF("src", "dst")
    )
    if not (root_edge_count := root_edges.count()):
        return min_roots.toDF("member", "root")
    merged_roots = _find_component_roots(
        root_edges, root_edge_count, block_edges, level + 1
    )
    return (
        _assign_components(min_roots, "chosen", merged_roots)
        .select("node", "component")
        .toDF("member", "root")
    )


def _assign_components(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, col(node_col) == col("member"), "left")
    return joined.withColumn("component", coalesce("root", node_col)).drop(
        "member", "root"
    )


def _map_blocks(
    edges: DataFrame,
    num_blocks: int,
    block_edges: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `kernel` to each edge block. Range partitioning co-locates neighbours but splits high-degree nodes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches_to_blocks(batches, block_edges):
            yield from kernel(block).to_batches()

    partitioned = (
        edges.repartitionByRange(num_blocks, "src", "dst")
        if num_blocks > 1
        else edges.repartition(1)
    )
    return partitioned.mapInArrow(process_partition, schema.toNullable())
