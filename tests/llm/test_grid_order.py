import math

import numpy as np
import pytest

from roadbeat.llm.grid_order import (
    BLOCK_COMPONENTS,
    BLOCK_VECTORS,
    assign_blocks,
    candidate_block_pairs,
    similar_vector_groups,
)
from roadbeat.session import core_count
from tests.frames import make_df
from tests.llm.corpus import collect_sorted_by_id, reference_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("block_vectors", [BLOCK_VECTORS, 30])
def test_link_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(900, 12)) * np.geomspace(1, 0.1, 12)
    clustered = scattered[0] + rng.normal(size=(400, 12)) * 0.02
    vectors = rng.permutation(
        np.vstack(
            [scattered, clustered, scattered[:50], np.tile(scattered[1], (50, 1))]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95

    embeddings = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    rows = collect_sorted_by_id(
        similar_vector_groups(embeddings, block_vectors=block_vectors), "vec_id"
    )
    assert [row.n_links for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in rows] == reference_components(
        len(vectors), np.argwhere(adjacency)
    )


def test_prunes_distant_block_pairs(spark):
    blocks = make_df(
        spark,
        "length int, block long, point array<double>",
        [(2, n, [n / 10]) for n in range(100)],
    )
    pairs = {
        (row.one, row.other) for row in candidate_block_pairs(blocks, 1, 0.15).collect()
    }
    assert pairs == {(n, n) for n in range(100)} | {(n, n + 1) for n in range(99)}


@pytest.mark.parametrize("length", [2, 64, 4096])
def test_blocks_fit_in_memory_and_yield_enough_pairs_for_all_cores(spark, length):
    positions = spark.range(1, 200_001).selectExpr(
        "id AS position", f"{length} AS length"
    )
    sizes = [
        size for _, size in assign_blocks(positions).groupBy("block").count().collect()
    ]
    assert max(sizes) <= min(BLOCK_VECTORS, BLOCK_COMPONENTS / length)
    assert math.comb(len(sizes) + 1, 2) >= core_count(spark)


def test_handles_edge_case_vectors(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid = [None, [], [0.0, -0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    valid = [
        [1e300, 0.0],
        make_unit_vector(0.95 + 1e-12, 1),
        make_unit_vector(0.95 - 1e-12, -1),
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
    ]
    rows = [
        *enumerate(valid + invalid + invalid),
        (20, [-1.0, 0.0]),
        (20, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS content", "'mine' AS n_links"
    )
    expected = [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 1, 3),
        (4, 1, 3),
        *((n, 0, n) for n in range(5, 17)),
    ]
    expected += [(20, 1, 20), (20, 1, 20), (None, 0, None)]
    assert sorted(
        map(tuple, similar_vector_groups(embeddings).collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_empty_result(spark):
    assert similar_vector_groups(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
