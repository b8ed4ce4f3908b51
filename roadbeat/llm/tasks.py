"""Helpers for running Python text processing inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from roadbeat.functions import ColumnOrName, as_column
from roadbeat.llm.arrays import (
    to_binary_array,
    binary_buffers,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)

Built = TypeVar("Built")

# Bytes of text a task processes at a time. Texts are never split, so a block may exceed this by one text.
BLOCK_BYTES = 2 << 20


def utf8(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split an Arrow text column into blocks, yielding each block's row slice and its texts as bytes."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: ColumnOrName,
    *cols: Column,
) -> Column:
    """Apply `kernel` as an Arrow UDF to each block of texts and the corresponding rows of `cols`."""

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice, block in iter_text_blocks(texts):
                yield kernel(block, *(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so Catalyst does not inline it into filters and evaluate it twice.
    return arrow_udf(apply_kernel, from_arrow_type(return_type)).asNondeterministic()(
        utf8(text), *cols
    )


def once_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast picklable `args` and return a getter that lazily builds and caches `factory(*args)` per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_instance


class ChunkCache:
    """Memoizes an expensive function over chunks of text, such as words.

    `find_starts` returns a mask of chunk start positions, and `compute` maps chunks to byte strings.
    When the cache is full, the newer half is evicted, because frequent chunks tend to be seen first.
    """

    LONGEST_KEPT = 64

    def __init__(
        self,
        find_starts: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[bytes]], list[bytes]],
        capacity: int = 600_000,
    ):
        self._find_starts = find_starts
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated chunk results as a byte array, and each text's offset into it."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list_lengths(texts))
        is_boundary = np.append(self._find_starts(data), True)
        # Ignore a boundary at a text's last byte, since it may come from looking ahead into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        results = self._results(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        output, offsets = binary_buffers(
            pa.array(results, pa.binary()).take(chunks.indices)
        )
        return output, offsets[np.searchsorted(boundaries, text_offsets)]

    def _results(self, chunks: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, chunks))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        if miss_indices:
            for i, result in zip(
                miss_indices, self._compute([chunks[i] for i in miss_indices])
            ):
                results[i] = result
                if len(chunks[i]) <= self.LONGEST_KEPT:
                    self._known[chunks[i]] = result
        return results
