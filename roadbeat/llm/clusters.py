"""Cluster near-duplicate pairs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from roadbeat.operators.graph import components
from roadbeat.operators.relational import with_group_totals
from roadbeat.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each edge endpoint (`src`, `dst`) as a `member`, with the smallest id in its component as `component_id`."""
    labelled = with_group_totals(
        components(edges), ["root"], component_id=F.min("member")
    )
    return materialise(labelled.select("member", "component_id"))


def with_component_id(
    df: DataFrame, node_col: str, component_labels: DataFrame
) -> DataFrame:
    """Add `component_id` by joining the output of `connected_components` on `node_col`. Isolated nodes use their own id."""
    joined = df.join(component_labels, col(node_col) == col("member"), "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col)).drop(
        "member"
    )
