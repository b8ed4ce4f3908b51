"""Near-duplicate embedding clustering using an epsilon grid order join.

Unit vectors with cosine similarity c are epsilon = sqrt(2 - 2c) apart, and projection cannot increase
that distance. Vectors are sorted by their cell in an epsilon-wide grid over the top principal axes, so
each interval of the sort order has a small bounding box. The self-join is recursively split into joins
of shorter intervals, pruning pairs whose bounding boxes are more than epsilon apart. Spark splits down
to blocks, and a task continues the recursion within each candidate block pair. No matches are missed.

Pruning efficiency depends on the data. When variance is concentrated in a few axes, as in learned
embeddings, few block pairs remain. For uniformly distributed high-dimensional vectors, nearly all remain.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadbeat.kernels.chains import union_components
from roadbeat.llm.arrays import to_list_array
from roadbeat.llm.clusters import connected_components, with_component_id
from roadbeat.operators.relational import prepare_for_skew_join
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.session import core_count
from roadbeat.workspace import materialise

# Maximum vectors and vector components per block. A task holds two blocks, at about 30 bytes per component.
BLOCK_VECTORS, BLOCK_COMPONENTS = 1 << 16, 1 << 22

# Subintervals per split in Spark, and the interval length at which a task stops splitting and compares directly.
_FAN_OUT, _SHORTEST_INTERVAL = 32, 512

# Rounding tolerance, so that neither bounding-box pruning nor the float32 prefilter drops a true match.
_DISTANCE_TOLERANCE = 1e-3


def similar_vector_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    n_axes: int = 8,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links` and `component_id` for each.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `n_links`
    counts a row's direct neighbours, and `component_id` is the smallest id in its connected component.
    Identical vectors are deduplicated before the join, and tasks never emit the full list of matching pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Rows with a null id have no links and a null `component_id`.
    Duplicate rows link to each other. Other columns are ignored, and empty input gives empty output.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    content_hash = struct(
        xxhash64("embedding").alias("low"), xxhash64(lit(1), "embedding").alias("high")
    )
    hashed = embeddings.select(col("vec_id").cast("long"), "embedding").withColumn(
        "content", when(is_valid, content_hash)
    )
    valid = hashed.filter(col("content").isNotNull())
    by_content = valid.groupBy(
        "content", "embedding", size("embedding").alias("length")
    )
    unique_vectors = materialise(
        by_content.agg(F.min("vec_id").alias("original"), count("*").alias("copies"))
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    ordered_vectors = materialise(_with_grid_position(unique_vectors, n_axes, epsilon))
    blocks = assign_blocks(ordered_vectors, block_vectors)
    edges = materialise(
        _join_blocks(
            blocks, candidate_block_pairs(blocks, n_axes, epsilon), min_cosine, epsilon
        )
    )

    neighbour_counts = edges.groupBy("length", "position").agg(
        F.sum("partners").alias("partners")
    )
    components = connected_components(
        edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )
    results = with_component_id(
        ordered_vectors.join(neighbour_counts, ["length", "position"], "left"),
        "original",
        components,
    ).select(
        "content",
        (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    invalid = hashed.filter(col("content").isNull()).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
    )
    return (
        valid.join(prepare_for_skew_join(results), "content")
        .select(*invalid.columns)
        .union(invalid)
    )


def assign_blocks(
    ordered_vectors: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Assign each vector a `block` based on its `length` and one-based `position`.

    A vector is shuffled once per neighbouring block, so blocks are as large as memory allows while
    still producing enough block pairs to keep all cores busy.
    """
    parallelism_cap = max(
        _SHORTEST_INTERVAL,
        ordered_vectors.count()
        / math.sqrt(4 * core_count(ordered_vectors.sparkSession)),
    )
    block_size = ceil(
        least(
            lit(min(block_vectors, parallelism_cap)), BLOCK_COMPONENTS / col("length")
        )
    )
    return ordered_vectors.withColumn(
        "block", floor((col("position") - 1) / block_size)
    )


def candidate_block_pairs(blocks: DataFrame, n_axes: int, epsilon: float) -> DataFrame:
    """Return the block pairs (`length`, `one` <= `other`) whose `point` bounding boxes are within `epsilon`."""
    bound_cols = [
        f"{side}_{axis}" for axis in range(n_axes) for side in ("low", "high")
    ]
    bound_aggs = [
        (F.min if bound.startswith("low") else F.max)(bound).alias(bound)
        for bound in bound_cols
    ]
    point_bounds = blocks.withColumns(
        {bound: col("point")[int(bound.partition("_")[2])] for bound in bound_cols}
    )
    block_boxes = materialise(point_bounds.groupBy("length", "block").agg(*bound_aggs))
    last_block = block_boxes.agg(F.max("block")).first()[0] or 0

    def axis_distance(axis: int) -> Column:
        left = col("one_box")
        right = col("other_box")
        low = f"low_{axis}"
        high = f"high_{axis}"
        return greatest(left[low] - right[high], right[low] - left[high], lit(0.0))

    blocks_per_interval = 1
    while blocks_per_interval * _FAN_OUT <= last_block:
        blocks_per_interval *= _FAN_OUT
    pairs = block_boxes.select(
        "length", lit(0).alias("one"), lit(0).alias("other")
    ).distinct()
    while blocks_per_interval:
        boxes = block_boxes.groupBy(
            "length", floor(col("block") / blocks_per_interval).alias("part")
        ).agg(*bound_aggs)
        for side in ("one", "other"):
            parent = floor(col("part") / _FAN_OUT).alias(side)
            children = boxes.select(
                "length", parent, "part", struct(*bound_cols).alias(f"{side}_box")
            )
            pairs = (
                pairs.join(children, ["length", side])
                .drop(side)
                .withColumnRenamed("part", side)
            )
        within_epsilon = (
            sum(axis_distance(axis) ** 2 for axis in range(n_axes)) <= epsilon**2
        )
        pairs = pairs.filter((col("one") <= col("other")) & within_epsilon).select(
            "length", "one", "other"
        )
        blocks_per_interval //= _FAN_OUT
    return pairs


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each of the equal-length vectors by a power of two, which is exact, to avoid overflow when squaring."""
    matrix = _to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Run PCA on the normalised vectors of the most common length and return the top `n_axes` axes as columns."""
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return np.zeros((0, n_axes))
    dim, n_vectors = most_common

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                _l2_normalise(_rescale_vectors(batch["embedding"])),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "moment": moments[moments != 0]}
        )

    embeddings = vectors.filter(col("length") == dim).select("embedding")
    partial_moments = embeddings.mapInArrow(sum_moments, "cell long, moment double")
    totals = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = (
        np.bincount(totals["cell"], totals["moment"], (dim + 1) ** 2).reshape(
            dim + 1, -1
        )
        / n_vectors
    )
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    top_axes = np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(top_axes, ((0, 0), (0, n_axes - top_axes.shape[1])))


def _with_grid_position(vectors: DataFrame, n_axes: int, epsilon: float) -> DataFrame:
    """Add each vector's PCA projection (`point`) and grid-order `position` among vectors of the same length."""
    axes = _principal_axes(vectors, n_axes)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        # Vectors of any other length map to the origin, so they are never pruned.
        points = np.zeros((len(embeddings), n_axes))
        dim_mask = embeddings.value_lengths().to_numpy() == len(axes)
        if dim_mask.any():
            points[dim_mask] = (
                _l2_normalise(_rescale_vectors(embeddings.filter(dim_mask))) @ axes
            )
        return to_list_array(points.ravel(), np.arange(len(embeddings) + 1) * n_axes)

    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    projected = vectors.withColumn("point", project("embedding")).withColumn(
        "cell", cell
    )
    sort_cols = ["cell", "point", "content"]
    return with_row_numbers(
        range_partition_into_slices(projected, ["length", *sort_cols]),
        ["length"],
        sort_cols,
    ).drop("cell")


def _join_blocks(
    blocks: DataFrame, pairs: DataFrame, min_cosine: float, epsilon: float
) -> DataFrame:
    """For each block pair, emit every matched vector's neighbour count (`partners`) and an edge to its local root."""
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    point = col("point").cast("array<float>")
    vectors = blocks.select(
        "length", "block", "position", "original", "copies", "embedding", point
    )
    replicated = vectors.join(prepare_for_skew_join(pair_blocks), ["length", "block"])
    return replicated.groupBy("length", "one", "other").applyInArrow(
        lambda rows: _IntervalJoin(rows.sort_by("position"), min_cosine, epsilon).run(),
        "length int, position long, partners long, src long, dst long",
    )


class _IntervalJoin:
    """In-memory similarity join of two blocks, or self-join of a single block."""

    def __init__(self, rows: pa.Table, min_cosine: float, epsilon: float):
        self._rows = rows
        self._min_cosine = min_cosine
        self._epsilon = epsilon
        self._points = _to_matrix(rows["point"].combine_chunks()).T.copy()
        self._exact = _rescale_vectors(rows["embedding"].combine_chunks())
        self._norms = np.linalg.norm(self._exact, axis=1)
        self._rough = _l2_normalise(self._exact).astype(np.float32)
        self._copies = rows["copies"].to_numpy()
        self._partners = np.zeros(len(rows), np.int64)
        self._root = np.arange(len(rows))

    def run(self) -> pa.Table:
        block_ids = self._rows["block"].to_numpy()
        indices = range(len(self._rows))
        boundary = np.searchsorted(block_ids, block_ids[-1])
        self._join(indices[:boundary] or indices, indices[boundary:])
        ids = self._rows["original"]
        keys = {name: self._rows[name] for name in ("length", "position")}
        columns = {
            **keys,
            "partners": self._partners,
            "src": ids.take(self._root),
            "dst": ids,
        }
        return pa.table(columns).filter(self._partners > 0)

    def _join(self, left: range, right: range) -> None:
        left_points, right_points = (
            self._points[:, interval.start : interval.stop]
            for interval in (left, right)
        )
        gaps = np.maximum(
            left_points.min(axis=1) - right_points.max(axis=1),
            right_points.min(axis=1) - left_points.max(axis=1),
        )
        if np.linalg.norm(gaps.clip(0)) > self._epsilon:
            return
        longer, shorter = sorted([left, right], key=len, reverse=True)
        first_half = longer[: len(longer) // 2]
        second_half = longer[len(longer) // 2 :]
        if len(longer) <= _SHORTEST_INTERVAL:
            self._compare(slice(left.start, left.stop), slice(right.start, right.stop))
        elif left == right:
            for pair in (
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ):
                self._join(*pair)
        else:
            self._join(first_half, shorter)
            self._join(second_half, shorter)

    def _compare(self, left: slice, right: slice) -> None:
        """Find candidate pairs between two intervals in float32, then verify them in float64."""
        candidates = (
            self._rough[left] @ self._rough[right].T
            >= self._min_cosine - _DISTANCE_TOLERANCE
        )
        if left == right:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            return
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        candidates = candidates[np.ix_(rows, columns)]
        rows = rows + left.start
        columns = columns + right.start
        cosines = (
            self._exact[rows]
            @ self._exact[columns].T
            / np.outer(self._norms[rows], self._norms[columns])
        )
        matches = candidates & (cosines >= self._min_cosine)
        self._partners[rows] += matches @ self._copies[columns]
        self._partners[columns] += self._copies[rows] @ matches
        src, dst = np.nonzero(matches & (self._root[rows, None] != self._root[columns]))
        self._root = union_components(self._root, rows[src], columns[dst])
