import random

import pytest

from roadbeat.llm.substrings import remove_repeated_passages
from roadbeat.session import session_setting
from tests.frames import make_df
from tests.llm.corpus import DOCS_SCHEMA, collect_sorted_by_id, make_docs, generate_text


def expected_duplicate_positions(texts, width):
    """Return the word positions to remove from each text, computed by brute force."""
    seen_windows, positions = set(), []
    for text in texts:
        words = text.split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        positions.append(
            {
                start + n
                for start, window in enumerate(windows)
                if window in seen_windows
                for n in range(width)
            }
        )
        seen_windows.update(windows)
    return positions


def removed_positions(row):
    return {pos for span in row.spans for pos in range(span.first_word, span.end_word)}


@pytest.fixture(scope="module")
def tangled():
    """Return small-vocabulary texts whose n-gram graph has many branches and cycles, plus texts sharing a passage."""
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [
        f"{generate_text(n, 9)} {generate_text(99, 20)} {generate_text(n + 100, 9)}"
        for n in range(40)
    ]
    return [*texts, "la " * 40, "la " * 100, "la di " * 30, "di la " * 50]


@pytest.mark.parametrize("width", [1, 2, 7])
def test_removes_exactly_the_words_in_duplicate_windows(spark, tangled, width):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 11):
        rows = collect_sorted_by_id(
            remove_repeated_passages(make_docs(spark, tangled), width)
        )
    for row, text, positions in zip(
        rows, tangled, expected_duplicate_positions(tangled, width), strict=True
    ):
        assert removed_positions(row) == positions
        assert row.text.split() == [
            word for pos, word in enumerate(text.split()) if pos not in positions
        ]
        assert (row.n_words, row.n_removed) == (len(text.split()), len(positions))


def test_removes_long_passage_as_one_span_and_preserves_remaining_whitespace(spark):
    passage = generate_text(1, 5000)
    rows = [(1, f"first {passage}"), (2, f" Dear\treader,\n{passage}\n\nthe  end\n")]
    source, duplicate = collect_sorted_by_id(
        remove_repeated_passages(
            make_df(spark, DOCS_SCHEMA, rows).repartitionByRange(2, "doc_id")
        )
    )
    assert source.text == rows[0][1]
    assert duplicate.text == " Dear\treader,\nthe  end\n"
    assert list(map(tuple, duplicate.spans)) == [(2, 5002, 1)]


def test_verification_preserves_text_on_fingerprint_collision(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=150)) for _ in range(4)]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_docs(spark, texts, 4), 40, fingerprint_bytes=1)
    )
    assert [row.text for row in rows] == texts


def test_does_not_deduplicate_against_rows_with_null_or_same_id(spark):
    text = generate_text(2, 60)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (2, generate_text(3, 60)),
            (3, None),
        ],
    )
    rows = (
        remove_repeated_passages(docs.repartition(4))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert sorted(map(tuple, rows), key=str) == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 60),
        (2, 60),
        (3, 0),
        (None, 0),
    ]
