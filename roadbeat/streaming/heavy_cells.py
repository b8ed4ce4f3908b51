"""Heavy-hitter detection for grid cells, using a fixed-size frequency sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from roadbeat.operators.grid import CELL_KEY, assign_grid_cells
from roadbeat.sources.table import MicroBatch, TableLayout
from roadbeat.streaming.job import StreamJob
from roadbeat.workspace import cached


class HeavyCells(StreamJob):
    """Track frequent grid cells in a stream with a mergeable Misra-Gries summary (Agarwal et al., 2012).

    Cells with at least `min_share` of all observations are always reported; those below half of that never are.
    Estimates never exceed the true count, and undercount by at most `min_share / 4` of all observations.
    """

    def __init__(self, spark: SparkSession, folder: str, min_share: float = 0.002):
        super().__init__(spark, folder)
        self.summary = self.table("summary", TableLayout(key=CELL_KEY, is_sparse=True))
        self._min_share = min_share
        self._counters = math.ceil(4 / min_share)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Merge in the batch's exact counts, then decrement all counters by the largest one that does not fit."""
        if self.summary.holds(batch):
            return
        weights = assign_grid_cells(df).select(
            *CELL_KEY, lit(1).alias("counter"), lit(1).alias("new")
        )
        if self.summary.exists():
            weights = weights.unionByName(self.summary.read().withColumn("new", lit(0)))
        merged = weights.groupBy(*CELL_KEY).agg(
            F.sum("counter").alias("counter"), F.sum("new").alias("new")
        )
        with cached(merged):
            cell_count, batch_total = merged.agg(
                count("*"), coalesce(F.sum("new"), lit(0))
            ).first()
            decrement = 0
            if cell_count > self._counters:
                decrement = (
                    merged.orderBy(desc("counter"))
                    .limit(self._counters + 1)
                    .agg(F.min("counter"))
                    .first()[0]
                )
            pruned = merged.select(
                *CELL_KEY, (col("counter") - decrement).alias("counter")
            ).filter(col("counter") > 0)
            self.summary.replace(pruned, batch, total=self._total() + batch_total)

    def result(self) -> DataFrame:
        """Return the heavy-hitter cells with their estimated counts and the exact total across all cells."""
        total = self._total()
        return (
            self.summary.read()
            .filter(col("counter") >= total * self._min_share / 2)
            .withColumnRenamed("counter", "approx_observations")
            .withColumn("total_observations", lit(total).cast("long"))
        )

    def _total(self) -> int:
        return self.summary.notes().get("total", 0)
