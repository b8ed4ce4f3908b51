"""Exact spatio-temporal neighbour queries that avoid materialising all pairs.

*Probes* are the query points and *targets* are the points searched. Both have `lat` and `lng`. For
time-bounded queries, a target has a timestamp `at` and a probe has an inclusive range from `since` to
`until`. In joined rows, target columns are prefixed with `near_`.

Targets are indexed in a grid of spatial cubes and time periods, and each probe is joined to the few cells
that its search range overlaps. Within a cell, nearby targets are packed into boxes, and boxes into blocks.
Each stores its bounding box and partial aggregates of its targets. A probe prunes those outside its range,
uses the partial aggregates of those fully inside it, and expands only those that partly overlap it.

Hot cells need no extra replication, so shuffle size is linear in the row count. A hot cell takes only a
few rows on the target side of the join, and adaptive query execution (AQE) splits its probes across tasks.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
)

from roadbeat.functions.clock import period_index
from roadbeat.functions.geo import (
    EARTH_RADIUS_M,
    arc_to_chord_m,
    haversine_distance_m,
    ecef_coordinates,
)
from roadbeat.operators.relational import prepare_for_skew_join

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "at")

# Morton encoding: each step shifts the upper half of a bit group left, until the 15 bits are four positions apart.
_MORTON_SHIFT_MASKS = (
    (24, 0x000000FF000000FF),
    (12, 0x000F000F000F000F),
    (6, 0x0303030303030303),
    (3, 0x1111111111111111),
)
_STEPS_PER_CELL = 1 << 15


@dataclass(frozen=True)
class Reach:
    """Neighbour criteria: within `radius_m`, equal on the `same` columns, and at most about `window_s` apart.

    Callers derive each probe's exact time range from `window_s`. `fan_out` is the maximum number of targets
    per box and of boxes per block; it only affects performance.
    """

    radius_m: float
    same: tuple[str, ...] = ("city",)
    window_s: int = 1
    fan_out: int = 48

    @property
    def cube_m(self) -> float:
        """The side length of a grid cube, in metres."""
        return max(6 * self.radius_m, 10.0)

    @property
    def period_s(self) -> int:
        """The duration of a grid period, in seconds."""
        return 3 * max(self.window_s, 1)

    @property
    def cell(self) -> list[str]:
        """The key columns of a grid cell."""
        return ["cube", "period", *self.same]


class Measure(NamedTuple):
    """An aggregate over neighbouring targets: count, minimum distance, or the min or max of a `near_` column."""

    kind: Literal["count", "nearest", "least", "greatest"]
    column: str | None = None

    def of_target(self) -> Column:
        """Return the partial aggregate for one target. For a distance, this is its position, used as a sample point."""
        if self.kind == "nearest":
            return struct(
                *(
                    col(f"near_{name}").alias(name)
                    for name in (*_SPATIAL_AXES, "lat", "lng")
                )
            )
        return lit(1) if self.kind == "count" else col(self.column)

    def of_targets(self, summaries: str) -> str:
        """Return SQL that merges an array of per-target partial aggregates."""
        function = {
            "count": "size",
            "nearest": "array_min",
            "least": "array_min",
            "greatest": "array_max",
        }[self.kind]
        return f"{function}({summaries})"

    def for_probe(self, summary: Column) -> Column:
        """Return the final aggregate over the partial aggregates matched by a probe."""
        if self.kind == "nearest":
            return F.min(haversine_distance_m("lat", "lng", summary.lat, summary.lng))
        return {"count": F.sum, "least": F.min, "greatest": F.max}[self.kind](summary)


def aggregate_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    spec: Reach,
    group_cols: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Aggregate neighbouring pairs by `group_cols`, returning one row per group and one column per measure.

    `group_cols` may include probe columns and `near_` target columns, all of which must be non-null. At most
    one measure may be a distance, and only if `group_cols` contains probe columns alone.
    """
    blocks = _pack_target_blocks(
        _index_targets(targets, spec),
        spec,
        [name for name in group_cols if name.startswith("near_")],
        measures,
    )
    sample_col = next(
        (
            f"summary.{name}"
            for name, measure in measures.items()
            if measure.kind == "nearest"
        ),
        None,
    )
    if sample_col:
        # A first pass expands only boxes around the probe to get an upper bound. No box beyond it has a nearer target.
        first_pass = _search_blocks(
            probes.withColumn("bound", lit(0.0)), blocks, spec, sample_col
        )
        bounds = first_pass.groupBy(*group_cols).agg(
            expr(f"min({_squared_box_distance_sql(sample_col, sample_col)}) AS bound")
        )
        probes = probes.join(prepare_for_skew_join(bounds), list(group_cols))
    agg_exprs = (
        measure.for_probe(col("summary")[name]).alias(name)
        for name, measure in measures.items()
    )
    return (
        _search_blocks(probes, blocks, spec, sample_col)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def proximity_join(probes: DataFrame, targets: DataFrame, spec: Reach) -> DataFrame:
    """Join each probe to all of its neighbouring targets. Use only when the probes are known to be sparse."""
    pairs = _explode_probes_to_cells(probes, spec).join(
        _index_targets(targets, spec), spec.cell
    )
    return pairs.filter(_box_intersects_sql("place", "place", spec))


def cube_id(side_m: float) -> Column:
    """Return the ID of the grid cube, `side_m` metres wide, that contains `lat` and `lng`."""
    return _encode_cube_id(
        [floor(coordinate / side_m) for coordinate in ecef_coordinates().values()],
        side_m,
    )


def _encode_cube_id(indexes: Sequence[Column], side_m: float) -> Column:
    cubes_per_axis = int(2 * EARTH_RADIUS_M / side_m) + 4
    if cubes_per_axis**3 >= 2**63:
        raise ValueError(f"a grid of {side_m:.1f} m is too fine to be numbered")
    return functools.reduce(lambda acc, index: acc * cubes_per_axis + index, indexes)


def _index_targets(targets: DataFrame, spec: Reach) -> DataFrame:
    with_time = targets if "at" in targets.columns else targets.withColumn("at", lit(0))
    with_ecef = with_time.withColumns(ecef_coordinates())
    return with_ecef.select(
        _encode_cube_id(
            [floor(col(axis) / spec.cube_m) for axis in _SPATIAL_AXES], spec.cube_m
        ).alias("cube"),
        period_index("at", spec.period_s).alias("period"),
        *spec.same,
        struct(*_AXES).alias("place"),
        *(
            col(name).alias(f"near_{name}")
            for name in with_ecef.columns
            if name not in spec.same
        ),
    )


def _explode_probes_to_cells(probes: DataFrame, spec: Reach) -> DataFrame:
    """Replicate each probe to the grid cells that its search range overlaps, about three on average."""
    with_time = (
        probes
        if "since" in probes.columns
        else probes.withColumns({"since": lit(0), "until": lit(0)})
    )
    exploded = with_time.withColumns(ecef_coordinates())
    for axis in _SPATIAL_AXES:
        first, last = (
            floor((col(axis) + sign * spec.radius_m) / spec.cube_m) for sign in (-1, 1)
        )
        exploded = exploded.withColumn(f"cube_{axis}", explode(sequence(first, last)))
    index_cols = [f"cube_{axis}" for axis in _SPATIAL_AXES]
    periods = sequence(
        period_index("since", spec.period_s), period_index("until", spec.period_s)
    )
    cube = _encode_cube_id([col(name) for name in index_cols], spec.cube_m)
    return exploded.withColumns({"cube": cube, "period": explode(periods)}).drop(
        *index_cols
    )


def _with_z_order(df: DataFrame, spec: Reach) -> DataFrame:
    """Add `curve`, the Z-order (Morton) index within the cell, which tends to sort nearby targets together."""
    cell_sizes = {**dict.fromkeys(_SPATIAL_AXES, spec.cube_m), "at": spec.period_s}
    steps = {
        f"step_{axis}": pmod(
            floor(col(f"near_{axis}") / size * _STEPS_PER_CELL), lit(_STEPS_PER_CELL)
        )
        for axis, size in cell_sizes.items()
    }
    df = df.withColumns(steps)
    for shift, mask in _MORTON_SHIFT_MASKS:
        df = df.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in steps
            }
        )
    return df.withColumn(
        "curve",
        sum(shiftleft(name, bit_offset) for bit_offset, name in enumerate(steps)),
    ).drop(*steps)


def _pack_target_blocks(
    indexed_targets: DataFrame,
    spec: Reach,
    target_keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per block, with boxes and their targets nested as `parts`. Blocks are split by `target_keys`."""
    group_cols = [*spec.cell, *target_keys]
    fan_out = spec.fan_out
    summary = struct(
        *(measure.of_target().alias(name) for name, measure in measures.items())
    )
    points = _with_z_order(indexed_targets, spec).select(
        *group_cols, "curve", "place", summary.alias("summary")
    )
    # Range partitioning splits a hot cell across tasks. Sorting by all columns keeps row IDs stable on task retry.
    ordered = points.repartitionByRange(*points.columns).sortWithinPartitions(
        *points.columns
    )
    with_block_id = ordered.selectExpr(
        "*", f"monotonically_increasing_id() DIV {fan_out**2} AS block"
    )
    targets = sort_array(collect_list(struct("curve", "place", "summary"))).alias(
        "targets"
    )

    def bounds_and_summary_sql(array_col: str) -> list[str]:
        structs = {
            "low": [f"array_min({array_col}.place.{axis}) AS {axis}" for axis in _AXES],
            "high": [
                f"array_max({array_col}.place.{axis}) AS {axis}" for axis in _AXES
            ],
            "summary": [
                f"{measures[name].of_targets(f'{array_col}.summary.{name}')} AS {name}"
                for name in measures
            ],
        }
        return [
            f"struct({', '.join(fields)}) AS {name}" for name, fields in structs.items()
        ]

    slices = f"transform(sequence(1, size(targets), {fan_out}), start -> slice(targets, start, {fan_out}))"
    boxes = f"transform({slices}, box -> struct({', '.join(bounds_and_summary_sql('box'))}, box AS parts)) AS parts"
    return (
        with_block_id.groupBy(*group_cols, "block")
        .agg(targets)
        .selectExpr(*group_cols, *bounds_and_summary_sql("targets"), boxes)
    )


def _search_blocks(
    probes: DataFrame, blocks: DataFrame, spec: Reach, sample_col: str | None
) -> DataFrame:
    """Join each probe to `summary` rows that together cover each of its neighbouring targets exactly once.

    With `sample_col`, a box is also expanded if it is within the probe's `bound` and may contain a nearer target.
    """
    must_expand = f"NOT ({_box_within_sql('low', 'high', spec)})"
    if sample_col:
        squared_distance = _squared_box_distance_sql("low", "high")
        must_expand += f" OR {squared_distance} <= bound AND {squared_distance} < {_squared_box_distance_sql(sample_col, sample_col)}"
    exploded_parts = expr(f"explode_outer(CASE WHEN {must_expand} THEN parts END)")
    summary = coalesce("part.summary", "summary")
    return (
        _explode_probes_to_cells(probes, spec)
        .join(blocks, spec.cell)
        .filter(_box_intersects_sql("low", "high", spec))
        .withColumn("part", exploded_parts)
        .filter(f"part IS NULL OR {_box_intersects_sql('part.low', 'part.high', spec)}")
        .withColumns(
            {
                "summary": summary,
                **{name: col("part")[name] for name in ("low", "high", "parts")},
            }
        )
        .withColumn("part", exploded_parts)
        .filter(
            f"part IS NULL OR {_box_intersects_sql('part.place', 'part.place', spec)}"
        )
        .withColumn("summary", summary)
    )


def _squared_box_distance_sql(low: str, high: str) -> str:
    """Return SQL for the minimum squared distance from a probe to the bounding box with corners `low` and `high`."""
    return " + ".join(
        f"pow(greatest({low}.{axis} - {axis}, {axis} - {high}.{axis}, 0), 2)"
        for axis in _SPATIAL_AXES
    )


def _box_intersects_sql(low: str, high: str, spec: Reach) -> str:
    return f"{high}.at >= since AND {low}.at <= until AND {_squared_box_distance_sql(low, high)} <= {arc_to_chord_m(spec.radius_m) ** 2}D"


def _box_within_sql(low: str, high: str, spec: Reach) -> str:
    max_squared_distance = " + ".join(
        f"pow(greatest({axis} - {low}.{axis}, {high}.{axis} - {axis}), 2)"
        for axis in _SPATIAL_AXES
    )
    return f"{low}.at >= since AND {high}.at <= until AND {max_squared_distance} <= {arc_to_chord_m(spec.radius_m) ** 2}D"
