from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from roadbeat.llm import minhash
from roadbeat.llm.minhash import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_set,
    minhash_signatures,
)
from tests.frames import make_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_sorted_by_id,
    make_docs,
    make_near_duplicate,
    generate_text,
    reference_components,
)


def shingles(text):
    words = text.split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 300])
def test_groups_match_brute_force_comparison(spark, block_shingles):
    base_text = generate_text(1, 100)
    chain = [generate_text(2, 100)]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], step, 1))
    texts = (
        [make_near_duplicate(base_text, seed, 1 + seed % 4) for seed in range(70)]
        + chain[::-1]
        + ["a b", "a b", "a", "", ""]
    )
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    rows = collect_sorted_by_id(
        near_duplicate_groups(make_docs(spark, texts), block_shingles=block_shingles)
    )
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == reference_components(len(texts), edges)


def test_links_similar_leaves_when_neither_matches_bucket_centre(spark):
    words = generate_text(3, 30).split()
    min_hash_word = min(words, key=lambda word: shingle_set(word.encode(), 1)[0])
    other_words = [word for word in words if word != min_hash_word]
    texts = [
        min_hash_word,
        " ".join(words),
        " ".join([min_hash_word, *other_words[1:]]),
    ]
    groups = near_duplicate_groups(
        make_docs(spark, texts), shingle_words=1, bands=1, band_bins=1
    )
    assert [row.component_id for row in collect_sorted_by_id(groups)] == [0, 1, 1]


def test_templated_pages_stay_distinct_without_pairwise_comparison(spark, monkeypatch):
    template = generate_text(5, 160)
    monkeypatch.setattr(
        minhash, "_links_between_leaves", Mock(wraps=minhash._links_between_leaves)
    )
    groups = near_duplicate_groups(
        make_docs(
            spark, [f"{template} {generate_text(seed, 25)}" for seed in range(10, 310)]
        )
    )
    assert groups.filter("doc_id != component_id").isEmpty()
    assert minhash._links_between_leaves.call_args.args[0].isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "p q r", "p q r s"]
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            near_duplicate_groups(make_docs(spark, texts), 1)
        )
    ] == [0, 0, 2, 3]


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_even_if_most_bins_are_empty(size):
    def make_shingles(seed, start, stop):
        return shingle_set(
            " ".join(f"{seed}-{n}" for n in range(start, stop)).encode(), 1
        )

    pairs = [
        minhash_signatures(
            [
                make_shingles(seed, 0, 3 * size // 4),
                make_shingles(seed, size // 4, size),
            ],
            160,
        )
        for seed in range(50)
    ]
    assert np.mean([left == right for left, right in pairs]) == pytest.approx(
        0.5, abs=0.03
    )


def test_keeps_one_row_per_duplicate_group(spark):
    base_text = generate_text(4, 200)
    rows = [
        (3, base_text),
        (3, base_text),
        (5, make_near_duplicate(base_text, 0, 1)),
        (6, ""),
        (7, ""),
        (None, base_text),
    ]
    deduplicated = drop_near_duplicates(make_df(spark, DOCS_SCHEMA, rows)).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [3, 6, 7, None]
