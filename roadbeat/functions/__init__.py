"""Column expressions that use only Spark built-ins and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as accepted by Spark's own functions."""
    return col(value) if isinstance(value, str) else value
