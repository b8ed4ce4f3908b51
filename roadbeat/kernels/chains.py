"""Connected components and label propagation within one block of edges or one time range of points."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from roadbeat.kernels.nearby import BoundingBoxTree, spacetime_coordinates
from roadbeat.kernels.ranks import dense_ranks


def find_block_roots(block: pa.Table, level: int) -> pa.Table:
    """Return each node as a `member`, with the `root` of its connected component within the block."""
    nodes, src, dst = _index_edges(block)
    # Root priority is consistent across blocks and re-randomised at each level, so a constant
    # fraction of the nodes is eliminated per level regardless of the graph's topology.
    hashes = pd.util.hash_pandas_object(
        pa.table({"node": nodes}).flatten().to_pandas(), index=False
    ).to_numpy()
    priority_order = np.argsort(
        pd.util.hash_array(hashes ^ np.uint64(level)), kind="stable"
    )
    rank = np.argsort(priority_order)
    root = union_components(np.arange(len(nodes)), rank[src], rank[dst])
    return pa.table({"member": nodes, "root": nodes.take(priority_order[root[rank]])})


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's updated `root` (the smallest node in its component) after adding edges from `src` to `dst`."""
    root, src, dst = root.copy(), root[src], root[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def spread_in_block(block: pa.Table) -> pa.Table:
    """Return each `node` reachable from a seed, with its minimum (`hops`, `origin`). Seeds have non-null `hops`."""
    nodes, src, dst = _index_edges(block)
    is_seed = block["hops"].is_valid().to_numpy()
    seeds = block.filter(is_seed)
    origins, origin_indices = _unique_with_inverse(seeds["origin"].combine_chunks())

    # Pack (hops, origin) into one integer label so that the best candidate is simply the minimum.
    hop_stride = max(1, len(origins))
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    np.minimum.at(
        labels,
        src[is_seed],
        seeds["hops"].to_numpy().astype(np.int64) * hop_stride + origin_indices,
    )

    src_order = np.argsort(src, kind="stable")
    offsets = np.searchsorted(src[src_order], np.arange(len(nodes) + 1))
    frontier = np.unique(src[is_seed])
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        out_edges = src_order[
            np.repeat(offsets[frontier + 1] - degrees.cumsum(), degrees)
            + np.arange(degrees.sum())
        ]
        targets = dst[out_edges]
        candidates = labels[src[out_edges]] + hop_stride
        frontier = np.unique(targets[candidates < labels[targets]])
        np.minimum.at(labels, targets, candidates)

    reached = np.flatnonzero(labels != unreached)
    hops, origin = np.divmod(labels[reached], hop_stride)
    return pa.table(
        {
            "node": nodes.take(reached),
            "hops": hops.astype(np.int32),
            "origin": origins.take(origin),
        }
    )


def groups_in_stretch(
    stretch: pa.Table, same: Sequence[str], chord_m: float, window_s: int
) -> pa.Table:
    """Add each sorted point's component root (`lead`) and size (`members`). `is_open` flags components at a range boundary."""
    coords = spacetime_coordinates(stretch, same, window_s)
    tree = BoundingBoxTree(coords, chord_m, 0, window_s)
    points = np.arange(len(stretch))
    earliest = tree.least(points, coords, points)
    root = union_components(points, points, earliest)
    active = np.flatnonzero(earliest < points)
    # A point needs no further checks once all its earlier neighbours are in its own component.
    while len(active):
        current = root[active]
        queries = coords.take(active, axis=1)
        min_root = tree.least(root, queries, current)
        max_root = -tree.least(-root, queries, -current)
        root = union_components(
            union_components(root, current, min_root), current, max_root
        )
        active = active[min_root < max_root]

    is_boundary = stretch["at_start"].to_numpy() | stretch["at_end"].to_numpy()
    return (
        stretch.append_column(
            "lead", stretch.select(["at", "lat", "lng"]).take(root).to_struct_array()
        )
        .append_column("members", pa.array(np.bincount(root)[root]))
        .append_column("is_open", pa.array(np.isin(root, root[is_boundary])))
    )


def spread_in_stretch(
    stretch: pa.Table, same: Sequence[str], chord_m: float, window_s: int
) -> pa.Table:
    """Return one row per node with its minimum (`hops`, `origin`), either existing or propagated from a `changed` node."""
    node_ids = dense_ranks(stretch.select([*same, "at", "lat", "lng", "is_jam"]))
    nodes = stretch.drop_columns(["hops", "origin", "changed"]).take(
        np.unique(node_ids, return_index=True)[1]
    )
    coords = spacetime_coordinates(nodes, same, window_s)
    is_reached = stretch["hops"].is_valid().to_numpy()
    reached = stretch.filter(is_reached)
    origins, origin_indices = _unique_with_inverse(reached["origin"].combine_chunks())

    # Pack (hops, origin) into one integer label so that the best candidate is simply the minimum.
    hop_stride = max(1, len(origins))
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    np.minimum.at(
        labels,
        node_ids[is_reached],
        reached["hops"].to_numpy().astype(np.int64) * hop_stride + origin_indices,
    )

    changed = np.zeros(len(nodes), dtype=bool)
    pending = np.unique(node_ids[stretch["changed"].to_numpy()])
    while len(pending):
        is_frontier = (
            labels[pending] // hop_stride == labels[pending].min() // hop_stride
        )
        frontier = pending[is_frontier]
        changed[frontier] = True
        candidates = labels[frontier] + hop_stride
        targets = _points_within_window(frontier, coords[-1], window_s)
        targets = targets[labels[targets] > candidates.min()]
        tree = BoundingBoxTree(coords.take(frontier, axis=1), chord_m, 1, window_s)
        new_labels = tree.least(
            candidates, coords.take(targets, axis=1), labels[targets]
        )
        pending = np.union1d(
            pending[~is_frontier], targets[new_labels < labels[targets]]
        )
        labels[targets] = new_labels

    hops, origin = (
        pa.array(part, mask=labels == unreached)
        for part in np.divmod(labels, hop_stride)
    )
    nodes = nodes.append_column("hops", hops.cast(pa.int32())).append_column(
        "origin", origins.take(origin)
    )
    return nodes.append_column("changed", pa.array(changed))


def _points_within_window(
    points: np.ndarray, times: np.ndarray, window_s: int
) -> np.ndarray:
    """Return the distinct indices of points that occur at most `window_s` after any of the sorted `points`."""
    starts, ends = (
        np.searchsorted(times, times[points] + delay, side="right")
        for delay in (0, window_s)
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    sizes = ends - starts
    return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def _unique_with_inverse(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    inverse = dense_ranks(pa.table({"value": values}))
    return values.take(np.unique(inverse, return_index=True)[1]), inverse


def _index_edges(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    nodes, indices = _unique_with_inverse(
        pa.concat_arrays([*block["src"].chunks, *block["dst"].chunks])
    )
    return nodes, indices[: len(block)], indices[len(block) :]
