"""Helpers for ragged arrays (flat values plus offsets) and word hashing."""

from collections.abc import Iterator, Sequence, Sized
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def list_lengths(lists: Sequence[Sized]) -> np.ndarray:
    """Return the length of each list."""
    return np.fromiter(map(len, lists), np.int64, len(lists))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element within its own list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list in double precision. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling less than `target_size` excluding its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of `data`. Offsets are in bytes."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_buffers(array: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow binary array, which must not be a slice of another array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def hash_words(documents: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return the 64-bit hash of every word in the documents as one flat array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(documents)), np.uint64
    )


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into order-sensitive hashes."""
    combined = hash_arrays[0].copy()
    for hashes in hash_arrays[1:]:
        combined *= _GOLDEN_GAMMA
        combined += hashes
    return splitmix64(combined)


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return `width` arrays, where array i contains element i of every sliding window of that width."""
    num_windows = max(0, len(values) - width + 1)
    return [values[offset : offset + num_windows] for offset in range(width)]
