"""Corpus-wide counts of keys extracted from texts, such as words, and per-text sums of lookup table values.

Both operations handle key skew, since a few keys make up most of any text. Counts are pre-aggregated within
each task before the shuffle. A bounded number of frequent keys are looked up in a broadcast table, and the rest
go through a join that is then free of hot keys. The sums are the same whichever way a key is looked up.

Python workers use memory outside the executor heap and are reused across tasks, so their state is bounded in bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadbeat.llm.arrays import (
    hash_words,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from roadbeat.llm.frames import left_join_as_struct, temp_column_name
from roadbeat.llm.tasks import map_texts, once_per_worker, iter_text_blocks, utf8
from roadbeat.operators.relational import union_all
from roadbeat.session import session_setting
from roadbeat.workspace import materialise

# Limits on broadcast keys: minimum share of all occurrences, maximum length in bytes, and maximum number of keys.
_FREQUENT_SHARE = 1e-7
_LONGEST_FREQUENT_KEY = 64
MOST_FREQUENT_KEYS = 1_000_000

# Bytes of keys and counts that a task buffers before merging them.
_MAX_BUFFER_BYTES = 24 << 20

# Bytes of text per Arrow batch sent to a worker (may be exceeded by one text). The extracted keys are many times larger.
_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts one kind of key. `extract` maps a block of texts to a flat array of keys and the key count per text."""

    arrow_type: pa.DataType
    extract: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]


def count_keys(docs: DataFrame, keys: KeyExtractor, is_training: Column) -> DataFrame:
    """Count the occurrences of each `key` in all texts (`occurs`) and in the training texts (`seen`)."""
    texts = docs.select(
        utf8("text").alias("text"), coalesce(is_training, lit(False)).alias("trains")
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _partial_counts(batches, keys),
        from_arrow_schema(_count_schema(keys)),
    )
    return _materialise_in_small_batches(
        partial_counts.groupBy("key").agg(
            F.sum("occurs").alias("occurs"), F.sum("seen").alias("seen")
        )
    )


def with_value_sums(
    docs: DataFrame,
    tables: dict[KeyExtractor, DataFrame],
    max_broadcast_keys: int = MOST_FREQUENT_KEYS,
) -> DataFrame:
    """Replace `text` with each value column of the lookup tables, summed over that text's keys.

    Each table must have `key` and `occurs` as returned by `count_keys` for these texts. All other columns are values.
    """
    value_cols = [table.drop("key", "occurs").columns for table in tables.values()]
    lookups = [
        _make_frequent_key_lookup(extractor, table, max_broadcast_keys)
        for extractor, table in tables.items()
    ]
    struct_types = [
        pa.struct(
            [
                ("rare", pa.list_(extractor.arrow_type)),
                *((name, pa.float64()) for name in names),
            ]
        )
        for extractor, names in zip(tables, value_cols)
    ]
    result_type = pa.struct(
        [(f"table_{idx}", struct_type) for idx, struct_type in enumerate(struct_types)]
    )

    def apply_lookups(texts: list[bytes]) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(lookup(texts), type=struct_type)
            for lookup, struct_type in zip(lookups, struct_types)
        ]
        return pa.StructArray.from_arrays(results, type=result_type)

    partial_col = temp_column_name(docs, "begun")
    row_id_col = temp_column_name(docs, "row")
    # Materialise the generated row ids so that they are stable and keep duplicate rows distinct.
    partial_sums = docs.withColumn(
        partial_col, map_texts(apply_lookups, result_type, "text")
    ).drop("text")
    partial_sums = _materialise_in_small_batches(
        partial_sums.withColumn(row_id_col, monotonically_increasing_id())
    )
    struct_by_col = {
        name: col(partial_col)[field]
        for field, names in zip(result_type.names, value_cols)
        for name in names
    }
    rare_values = union_all(
        partial_sums.select(
            col(row_id_col).alias("row"),
            explode(col(partial_col)[field].rare).alias("key"),
        )
        .join(table, "key")
        .select(
            "row",
            *(
                (col(name) if name in names else lit(0)).cast("double").alias(name)
                for name in struct_by_col
            ),
        )
        for field, table, names in zip(result_type.names, tables.values(), value_cols)
    )
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in struct_by_col)
    )
    joined, match_col = left_join_as_struct(
        partial_sums, rare_sums, row=col(row_id_col)
    )
    totals = {
        name: struct[name] + zeroifnull(col(match_col)[name])
        for name, struct in struct_by_col.items()
    }
    return joined.withColumns(totals).drop(partial_col, row_id_col, match_col)


def _materialise_in_small_batches(df: DataFrame) -> DataFrame:
    with session_setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        return materialise(df)


def _count_schema(keys: KeyExtractor) -> pa.Schema:
    return pa.schema({"key": keys.arrow_type, "occurs": pa.int64(), "seen": pa.int64()})


def _partial_counts(
    batches: Iterable[pa.RecordBatch], keys: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield the key counts for one partition. A key may have several rows if the buffer fills up and is flushed."""
    schema = _count_schema(keys)
    buffer = schema.empty_table()
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            extracted_keys, lengths = keys.extract(texts)
            encoded = extracted_keys.dictionary_encode()
            codes = encoded.indices.to_numpy()
            distinct_keys = encoded.dictionary
            is_training = np.repeat(
                batch["trains"][rows].to_numpy(zero_copy_only=False), lengths
            )
            counts = [
                np.bincount(codes),
                np.bincount(codes[is_training], minlength=len(distinct_keys)),
            ]
            buffer = pa.concat_tables(
                [buffer, pa.table([distinct_keys, *counts], schema=schema)]
            )
            if buffer.nbytes > _MAX_BUFFER_BYTES:
                buffer = _merged(buffer)
                if buffer.nbytes > _MAX_BUFFER_BYTES // 2:
                    yield from _copy_to_small_batches(buffer)
                    buffer = schema.empty_table()
    yield from _copy_to_small_batches(_merged(buffer))


def _merged(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("key", use_threads=False).aggregate(
        [("occurs", "sum"), ("seen", "sum")]
    )
    # Arrow's pool would otherwise retain the hash table's memory, leaving it unavailable to NumPy and Python.
    pa.default_memory_pool().release_unused()
    return sums.rename_columns(counts.column_names)


def _copy_to_small_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Copy the rows into small batches. A zero-copy slice would keep the whole table alive until the next batch is sent."""
    for indices in np.array_split(
        np.arange(len(table)), 1 + table.nbytes // _BATCH_BYTES
    ):
        yield from table.take(indices).to_batches()


def _make_frequent_key_lookup(
    keys: KeyExtractor, table: DataFrame, max_broadcast_keys: int
) -> Callable[[list[bytes]], list]:
    """Build a function that returns each text's rare keys and the sum of each value column over its frequent keys."""
    frequency_bin = floor(4 * log2("occurs"))
    histogram = table.groupBy(frequency_bin).agg(count("*"), F.sum("occurs")).collect()
    min_occurrences = _FREQUENT_SHARE * sum(total for *_, total in histogram)
    cumulative_keys = 0
    is_short = octet_length(col("key").cast("string")) <= _LONGEST_FREQUENT_KEY
    frequent_keys = table.where((col("occurs") >= min_occurrences) & is_short)
    for bin_id, n_keys, _ in sorted(histogram, reverse=True):
        if (cumulative_keys := cumulative_keys + n_keys) > max_broadcast_keys:
            frequent_keys = frequent_keys.where(frequency_bin > bin_id)
            break
    get_lookup_index = once_per_worker(
        table.sparkSession, _build_lookup_index, frequent_keys.drop("occurs").toArrow()
    )

    def look_up_frequent_keys(texts: list[bytes]) -> list:
        get_indices, values = get_lookup_index()
        extracted_keys, lengths = keys.extract(texts)
        indices = get_indices(extracted_keys)
        offsets = lengths_to_offsets(lengths)
        rare_idx = np.flatnonzero(indices < 0)
        rare_keys = to_list_array(
            extracted_keys.take(rare_idx), np.searchsorted(rare_idx, offsets)
        )
        return [
            rare_keys,
            *(segment_sums(column[indices], offsets) for column in values),
        ]

    return look_up_frequent_keys


def _build_lookup_index(
    table: pa.Table,
) -> tuple[Callable[[pa.Array], np.ndarray], list[np.ndarray]]:
    """Return a function that maps keys to row indices, along with the value columns.

    Each column has a trailing 0, so missing keys (index -1) resolve to zero.
    """
    keys = table["key"]
    make_indexer = (
        _make_hash_indexer
        if keys.type == pa.binary() and len(keys)
        else _make_value_indexer
    )
    return make_indexer(keys), [
        np.append(column, 0.0) for column in table.drop_columns("key").columns
    ]


def _make_value_indexer(keys: pa.ChunkedArray) -> Callable[[pa.Array], np.ndarray]:
    index = pd.Index(keys.to_numpy())
    return lambda query_keys: index.get_indexer(
        query_keys.to_numpy(zero_copy_only=False)
    )


def _make_hash_indexer(keys: pa.ChunkedArray) -> Callable[[pa.Array], np.ndarray]:
    """Build an indexer for byte strings that avoids holding a Python object per key. Matches are verified byte for byte.

    On a hash collision, only the first key is found. The others are treated as rare and resolved by the join.
    """
    hashes, first_idx = np.unique(
        np.concatenate([_hashes(chunk) for chunk in keys.chunks]), return_index=True
    )
    index = pd.Index(hashes)
    strings = keys.combine_chunks()

    def get_indices(query_keys: pa.Array) -> np.ndarray:
        encoded = query_keys.dictionary_encode()
        indices = first_idx[index.get_indexer(_hashes(encoded.dictionary))]
        is_match = pc.equal(strings.take(indices), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, indices, -1)[encoded.indices.to_numpy()]

    return get_indices


def _hashes(strings: pa.Array) -> np.ndarray:
    return hash_words([strings.to_numpy(zero_copy_only=False)])
