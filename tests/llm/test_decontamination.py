import pytest

from roadbeat.llm.decontamination import (
    AUTOMATON_TEXT_BYTES,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.frames import make_df
from tests.llm.corpus import collect_sorted_by_id, make_docs

# Synthetic benchmark dataset.
BENCHMARK_ITEMS = [
    (10, "Which bridge crosses the northern river?", "The iron bridge"),
    (9, "crosses the northern river twice daily", None),
    (9, "crosses the northern river twice daily", None),
    (None, "unnamed item", "?!"),
]


@pytest.fixture
def benchmark(spark):
    return make_df(
        spark, "item_id long, question string, answer string", BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("automaton_text_bytes", [AUTOMATON_TEXT_BYTES, 40])
def test_span_offsets_refer_to_original_text(spark, benchmark, automaton_text_bytes):
    texts = [
        "Café 🙂: WHICH bridge—no, which  BRIDGE, crosses\nthe northern river (twice daily)? Né: the iron-bridge.",
        "breathe iron bridges, and which bridge crosses it",
        "an unnamed item",
        None,
    ]
    result = find_benchmark_passages(
        make_docs(spark, texts),
        benchmark,
        ["question", "answer"],
        4,
        automaton_text_bytes,
    )
    contaminated, clean, null_id_match, null_text = collect_sorted_by_id(result)
    assert [texts[0][span.start : span.end] for span in contaminated.spans] == [
        "which  BRIDGE, crosses\nthe northern river (twice daily",
        "the iron-bridge",
    ]
    assert (contaminated.n_words, contaminated.n_hit, contaminated.item_ids) == (
        16,
        11,
        ["10", "9"],
    )
    assert (clean.n_hit, clean.spans, clean.item_ids) == (0, [], [])
    assert (null_id_match.n_hit, null_id_match.item_ids) == (2, [])
    assert (null_text.n_words, null_text.n_hit) == (0, 0)


def test_drops_only_contaminated_documents(spark, benchmark):
    docs = make_docs(spark, ["the iron bridge", "the iron gate", None])
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_contaminated(docs, benchmark, ["answer"]))
    ] == [1, 2]
    assert drop_contaminated(docs, benchmark.limit(0), ["answer"]).count() == 3
