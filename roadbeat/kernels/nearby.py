"""Neighbour search within one time range, without enumerating all pairs.

`coords` has one column per point: `x`, `y` and `z` in metres, and time in seconds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roadbeat.kernels.ranks import dense_ranks

# Maximum number of (query, box) pairs processed at once, which bounds the memory used by a search.
_PAIR_BATCH_SIZE = 1 << 14


def spacetime_coordinates(
    points: pa.Table, same: Sequence[str], window_s: int
) -> np.ndarray:
    """Return coordinates for points sorted by `same` and `at`, with a time gap exceeding the window between `same` groups."""
    timestamps = points["at"].to_numpy()
    gaps = np.minimum(np.diff(timestamps, prepend=timestamps[0]), window_s + 1)
    gaps[np.diff(dense_ranks(points.select(same)), prepend=0) != 0] = window_s + 1
    return np.array([*(points[axis].to_numpy() for axis in "xyz"), gaps.cumsum()])


class BoundingBoxTree:
    """Bounding-box hierarchy. A query matches points within `chord_m` that precede it by `min_lag_s` to `max_lag_s`."""

    def __init__(
        self, coords: np.ndarray, chord_m: float, min_lag_s: int, max_lag_s: int
    ):
        self._places = coords
        self._chord_m = chord_m
        self._least_s = min_lag_s
        self._most_s = max_lag_s
        depth = (coords.shape[1] - 1).bit_length()
        order = np.resize(np.arange(coords.shape[1]), 1 << depth)
        search_extent = np.maximum([[2 * chord_m]] * 3 + [[max_lag_s]], 1)
        self._corners = []
        for level in range(depth + 1):
            order = order.reshape(1 << level, -1)
            box_coords = coords.take(order, axis=1)
            low = box_coords.min(axis=2)
            high = box_coords.max(axis=2)
            self._corners.append((low, high))
            if level < depth:
                split_values = box_coords[
                    ((high - low) / search_extent).argmax(axis=0), np.arange(len(order))
                ]
                order = np.take_along_axis(
                    order, split_values.argpartition(order.shape[1] // 2), axis=1
                )
        self._order = order.ravel()

    def least(
        self, labels: np.ndarray, queries: np.ndarray, initial_labels: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, the minimum of its initial label and the `labels` of its matching points.

        A box is expanded only if its minimum label would improve the result but the point with that label is out of range.
        """
        argmins = [self._order]
        while len(argmins[0]) > 1:
            left, right = argmins[0][::2], argmins[0][1::2]
            argmins.insert(0, np.where(labels[left] <= labels[right], left, right))

        min_labels = initial_labels.copy()
        stack = [
            (
                0,
                np.arange(len(initial_labels)),
                np.zeros(len(initial_labels), dtype=np.int64),
            )
        ]
        while stack:
            level, query, box = stack.pop()
            if len(query) > _PAIR_BATCH_SIZE:
                stack += [
                    (level, *half)
                    for half in zip(np.array_split(query, 2), np.array_split(box, 2))
                ]
                continue
            low, high = (corner.take(box, axis=1) for corner in self._corners[level])
            can_improve = labels[argmins[level][box]] < min_labels[query]
            candidates = np.flatnonzero(
                can_improve & self._touches(queries.take(query, axis=1), low, high)
            )
            query, box = query[candidates], box[candidates]

            argmin = argmins[level][box]
            coords = self._places.take(argmin, axis=1)
            is_match = self._touches(queries.take(query, axis=1), coords, coords)
            np.minimum.at(min_labels, query[is_match], labels[argmin[is_match]])
            if not is_match.all():
                query, box = query[~is_match], 2 * box[~is_match]
                stack.append(
                    (level + 1, np.tile(query, 2), np.concatenate([box, box + 1]))
                )
        return min_labels

    def _touches(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        x, y, z = np.square(
            np.minimum(np.maximum(queries[:3], low[:3]), high[:3]) - queries[:3]
        )
        in_window = (high[3] >= queries[3] - self._most_s) & (
            low[3] <= queries[3] - self._least_s
        )
        return in_window & (x + y + z <= self._chord_m**2)
