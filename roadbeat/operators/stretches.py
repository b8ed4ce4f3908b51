"""Partition points into time-ordered chunks ("stretches") to find connected neighbours without storing edges.

Points have `lat`, `lng` and a timestamp `at`. They are sorted by the `same` columns of a `Reach` and then
by time, and split into stretches of bounded size. Two neighbours are either in the same stretch, or one is
`at_end` of its stretch and the other is `at_start` of a later one. Only these boundary points need a join.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadbeat.functions.geo import ecef_coordinates
from roadbeat.kernels.nearby import spacetime_coordinates
from roadbeat.operators.graph import batches_to_blocks
from roadbeat.operators.proximity import Reach

MARKER_COLUMN_TYPES = {"stretch": "long", "at_start": "boolean", "at_end": "boolean"}


def map_stretches(
    points: DataFrame,
    spec: Reach,
    num_partitions: int,
    target_rows: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to about `num_partitions` stretches of at most roughly twice `target_rows`, using one shuffle.

    `func` receives the sorted points with `x`, `y`, `z` and the columns in `MARKER_COLUMN_TYPES`, and returns the
    `schema` columns plus the markers. Points with a null time, coordinate or `same` column are dropped.
    """
    output_schema = StructType(list(schema.toNullable()))
    for name, data_type in MARKER_COLUMN_TYPES.items():
        output_schema.add(name, data_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for i, stretch in enumerate(batches_to_blocks(batches, target_rows)):
            times = spacetime_coordinates(stretch, spec.same, spec.window_s)[-1]
            stretch_ids = pa.repeat(
                i << 32 | TaskContext.get().partitionId(), len(stretch)
            )
            at_start = times <= times[0] + spec.window_s
            at_end = times >= times[-1] - spec.window_s
            for name, values in zip(
                MARKER_COLUMN_TYPES, (stretch_ids, pa.array(at_start), pa.array(at_end))
            ):
                stretch = stretch.append_column(name, values)
            yield from func(stretch).select(output_schema.names).to_batches()

    order_cols = [*spec.same, "at", "lat", "lng"]
    ordered = (
        points.dropna(subset=order_cols)
        .repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
    )
    return ordered.withColumns(ecef_coordinates()).mapInArrow(
        process_partition, output_schema
    )
