"""Helpers for building small test DataFrames through Arrow, which needs no Python workers."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)
