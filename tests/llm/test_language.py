import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from roadbeat.llm.language import (
    PieceTrie,
    _make_word_scorer,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from roadbeat.llm.queries import document_languages, read_corpus_table
from roadbeat.llm.vocabulary import MULTILINGUAL_RANKS, tokenizer_file
from tests.frames import make_df
from tests.llm.corpus import collect_sorted_by_id, make_docs, generate_text

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]
PIECE_PROBABILITIES = [0.3, 0.25, 0.2, 0.1, 0.1, 0.05]


def segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def chance_of(segmentation):
    return math.prod(PIECE_PROBABILITIES[piece_id] for piece_id in segmentation)


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"ababa", b"bb", b"abbabaabab"]
    log_likelihoods = (
        PieceTrie(PIECES)
        .lattice(words)
        .log_likelihoods(np.log(PIECE_PROBABILITIES)[:, None])
    )
    assert np.exp(log_likelihoods[:, 0]) == pytest.approx(
        [sum(map(chance_of, segmentations(word))) for word in words]
    )


def test_expected_counts_are_weighted_by_segmentation_probability():
    lattice = PieceTrie(PIECES).lattice([b"abbaba"])
    paths = segmentations(b"abbaba")
    expected_counts = np.bincount(
        lattice.piece, lattice.arc_chances(np.log(PIECE_PROBABILITIES)[lattice.piece])
    )
    counts = [np.bincount(path, minlength=len(PIECES)) for path in paths]
    assert expected_counts == pytest.approx(
        np.average(counts, axis=0, weights=list(map(chance_of, paths)))
    )


def test_long_words_in_many_languages_are_scored_in_bounded_memory():
    rng, num_languages = random.Random(0), 100
    words = [bytes(rng.choices(b"ab", k=200)) for _ in range(1000)]
    scorer = _make_word_scorer(
        PIECES, np.tile(np.log(PIECE_PROBABILITIES)[:, None], num_languages)
    )
    tracemalloc.start()
    scores = scorer(words)[0].view(np.float32).reshape(-1, num_languages)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 64 << 20
    assert scores[:, :1] == pytest.approx(
        PieceTrie(PIECES)
        .lattice(words)
        .log_likelihoods(np.log(PIECE_PROBABILITIES)[:, None])
    )


def test_identifies_language_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = document_languages(spark, folder).join(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_scores_full_text_and_rejects_texts_without_letters(spark):
    cyrillic = ("да", "ни", "ко", "ту")
    rows = [(n, generate_text(n, 50), "latin") for n in range(9)]
    rows += [(9, generate_text(9, 200, cyrillic), "cyrillic"), (10, "12", "none")]
    training_docs = make_df(spark, LABELLED_DOCS_SCHEMA, rows)
    model = train_language_model(
        training_docs, tokenizer_file(MULTILINGUAL_RANKS), docs_per_language=4
    )
    mixed_text = f"{generate_text(20, 2000)} {generate_text(21, 9000, cyrillic)}"
    docs = make_docs(
        spark, [mixed_text, generate_text(22, 5).upper(), "12 + 3 🙂", "", None]
    )
    predictions = [
        (row.lang_pred, round(row.score, 3))
        for row in collect_sorted_by_id(identify_language(docs, model))
    ]
    assert predictions == [
        ("cyrillic", 1),
        ("latin", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(filter_by_language_score(docs, model))
    ] == [0, 1]


def test_breaks_language_ties_alphabetically(spark):
    duplicate_docs = make_df(
        spark,
        LABELLED_DOCS_SCHEMA,
        [(n, "same words", lang) for n, lang in enumerate("zxy")],
    )
    model = train_language_model(duplicate_docs, tokenizer_file(MULTILINGUAL_RANKS))
    assert {
        (row.lang_pred, round(3 * row.score, 6))
        for row in identify_language(duplicate_docs, model).collect()
    } == {("x", 1)}
    assert filter_by_language_score(duplicate_docs, model).count() == 0
