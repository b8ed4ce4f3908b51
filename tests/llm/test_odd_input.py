"""Test that every document operator handles nulls, duplicates, empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import col, left, lit, nullif

from roadbeat.llm.bpe import encode_and_decode
from roadbeat.llm.decontamination import find_benchmark_passages
from roadbeat.llm.language import identify_language, train_language_model
from roadbeat.llm.lines import drop_repeated_lines
from roadbeat.llm.minhash import near_duplicate_groups
from roadbeat.llm.scoring import score_texts
from roadbeat.llm.substrings import remove_repeated_passages
from roadbeat.llm.toxicity import score_toxicity, train_toxicity_model
from roadbeat.llm.vocabulary import BYTE_BPE_RANKS, MULTILINGUAL_RANKS, tokenizer_file
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# Names of the operators' intermediate and output columns.
INTERNAL_COLUMNS = (
    "finding result scan latest lines line position version prediction row begun key word words count fold toxic "
    "content buckets leaf centre member source_id start claims paths a.b"
).split()
RESULT_COLUMNS = (
    "score n_words n_lines spans token_ids lang_pred component_id n_tokens".split()
)

OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, _labels(docs))
    ),
    "minhash": near_duplicate_groups,
    "decontamination": lambda docs: find_benchmark_passages(docs, _benchmark(docs)),
    "language": lambda docs: identify_language(
        docs, train_language_model(docs, tokenizer_file(MULTILINGUAL_RANKS))
    ),
    "passages": remove_repeated_passages,
    "scoring": lambda docs: score_texts(docs, col("doc_id") % 2 == 0),
    "bpe": lambda docs: encode_and_decode(docs, tokenizer_file(BYTE_BPE_RANKS)),
    "lines": drop_repeated_lines,
}


def _labels(docs):
    return docs.select("doc_id", nullif(col("doc_id") % 3, lit(2)).alias("toxic"))


def _benchmark(docs):
    return docs.select(
        col("doc_id").alias("item_id"), left("text", lit(100)).alias("text")
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (doc_id, text, [None, "aa", "bb"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_text(5, 80), "aa")] * 2 + [
        (None, generate_text(5, 80), "aa"),
        (None, None, None),
        (4, "tied id", "bb"),
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    return docs.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMNS + RESULT_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = result.collect()
    assert len(rows) == odd_docs.count()
    assert len(set(result.columns)) == len(result.columns)
    first, second = (row for row in rows if row.doc_id == 50)
    assert first == second
    if name != "minhash":
        assert {row[column] for row in rows for column in INTERNAL_COLUMNS} == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(odd_docs, name):
    assert OPERATORS[name](odd_docs.filter("doc_id < 0")).collect() == []
