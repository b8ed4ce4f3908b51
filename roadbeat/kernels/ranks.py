"""Encode Arrow rows as integer ranks for use with NumPy."""

import numpy as np
import pyarrow as pa


def dense_ranks(table: pa.Table) -> np.ndarray:
    """Return the zero-based dense rank of each row in ascending order. Structs are compared field by field."""
    if not table.num_columns:
        return np.zeros(len(table), dtype=np.int64)
    while any(pa.types.is_struct(field.type) for field in table.schema):
        table = table.flatten()
    return table.to_pandas().groupby(table.column_names).ngroup().to_numpy()
