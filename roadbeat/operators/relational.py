"""Relational helpers shared by the other operators."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct, when

from roadbeat.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source name in `label_col`. Missing columns are filled with null."""
    labelled = (df.withColumn(label_col, lit(name)) for name, df in dfs.items())
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    )


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows where each column equals the given value or is in the given list. None disables a filter."""
    for column, value in filters.items():
        if isinstance(value, list):
            df = df.filter(col(column).isin(value))
        elif value is not None:
            df = df.filter(col(column) == value)
    return df


def window_by(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by `partition_cols`, with `lat` first if present.

    Spark sorts by a short prefix of the first column and compares whole rows only on a tie. Cities
    nearly always tie and latitudes rarely do, so leading with `lat` makes the sort about a third faster.
    """
    return Window.partitionBy(
        *sorted(partition_cols, key=lambda column: column != "lat")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `position`.

    Spark also pushes limits of up to 1000 down to each map task, so a very large group shuffles
    only a few rows per task.
    """
    position = F.row_number().over(window_by(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Each map task drops its duplicates before the shuffle."""
    row_number = F.row_number().over(window_by(*key_cols).orderBy(*order_cols))
    return (
        df.withColumn("place_in_key", row_number)
        .filter(col("place_in_key") == 1)
        .drop("place_in_key")
    )


def range_partition_with_bands(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by `order_cols` and then by latitude bucket, adding the bucket as `band`.

    A window partitioned by these columns, `band` and any others needs no further shuffle, nor does writing the
    rows in that order. Partitioning on `lat` itself would not work, because Spark normalises float window keys.
    """
    lat = col("lat").cast("double")
    band = floor(when(lat > 180, 180).when(lat < -180, -180).otherwise(lat) * 2**20)
    return df.repartitionByRange(*order_cols, band).withColumn("band", band)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a join whose other side may have a hot key.

    AQE splits a skewed join only if both sides come directly from a shuffle. The join would
    otherwise reuse the aggregate's partitioning, so this forces another shuffle.
    """
    return aggregated.hint("rebalance")


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not require a group to fit in one task."""
    aggregated = df.groupBy(*group_cols).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return df.join(prepare_for_skew_join(aggregated), list(group_cols))


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, treating nulls as equal."""
    right_keys = right.select(
        *(col(column).alias(f"taken_{column}") for column in join_keys)
    )
    return left.join(
        right_keys,
        [col(column).eqNullSafe(col(f"taken_{column}")) for column in join_keys],
        "left_anti",
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines an expression added by `withColumn` into every filter that references it. It does
    not inline through a generator, so a single-row generator acts as an optimisation barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
