"""Helpers for reading shuffle metrics from a query's executed plan."""

from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class ShuffleMetrics(NamedTuple):
    rows: int
    plan: str


def measure_query_shuffles(df):
    """Run a query and return its total shuffle records written and its final plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    write_metrics = (
        node.metrics().get("shuffleRecordsWritten") for node in _walk_plan(plan)
    )
    return ShuffleMetrics(
        sum(metric.get().value() for metric in write_metrics if metric.isDefined()),
        plan.toString(),
    )


def measure_job_shuffles(job):
    """Run a job and return its result and shuffled row count, including shuffles for intermediate Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def measure_and_write(writer, *args, **kwargs):
        shuffle_counts.append(measure_query_shuffles(writer._df).rows)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        result = job()
    return result, sum(shuffle_counts) + measure_query_shuffles(result).rows


def _walk_plan(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for child_index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(child_index))
