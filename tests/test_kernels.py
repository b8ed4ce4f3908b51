"""Test executor-side NumPy kernels against a brute-force search. Small integers make ties common."""

import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.kernels.chains import spread_in_block

points = st.lists(st.tuples(*[st.integers(0, 9)] * 5), min_size=1, max_size=40)
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


@hypothesis_settings
@given(points, points)
def test_origins_propagate_along_shortest_paths(edges, seeds):
    edges, seeds = [edge[:2] for edge in edges], [seed[:3] for seed in seeds[:3]]
    expected = {}
    candidates = [(node, (hops, origin)) for node, hops, origin in seeds]
    while candidates:
        node, candidate = candidates.pop()
        if candidate < expected.get(node, (math.inf,)):
            expected[node] = candidate
            candidates += [
                (dst, (candidate[0] + 1, candidate[1]))
                for src, dst in edges
                if src == node
            ]

    seed_rows = [
        {"src": node, "dst": node, "hops": hops, "origin": origin}
        for node, hops, origin in seeds
    ]
    actual = spread_in_block(
        pa.Table.from_pylist(
            seed_rows + [{"src": src, "dst": dst} for src, dst in edges]
        )
    )
    assert {
        row["node"]: (row["hops"], row["origin"]) for row in actual.to_pylist()
    } == expected
