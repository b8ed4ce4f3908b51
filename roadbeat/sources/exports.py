"""Plain-text exports for tools outside Spark."""

from pyspark.sql import DataFrame

from roadbeat.sources.folders import partition_columns, folder_name


def write_lines_by_city(df: DataFrame, text_col: str, path: str) -> None:
    """Write `text_col` as text files partitioned by city, failing if `path` exists.

    Rebalancing writes one file for a small city and splits a large city across multiple files.
    """
    (partition_col,) = partition_columns(["city"])
    lines_df = df.select(folder_name("city").alias(partition_col), text_col)
    lines_df.hint("rebalance", partition_col).write.partitionBy(partition_col).text(
        path
    )
