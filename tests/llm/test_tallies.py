"""Test that key counts and lookups are exact and use little worker memory. All texts are synthetic."""

import sys

import pyarrow as pa
from pyspark.sql.functions import col, lit, rpad

from roadbeat.llm import tallies
from roadbeat.llm.arrays import list_lengths
from roadbeat.llm.scoring import END_OF_TEXT, _tokens
from roadbeat.llm.tallies import KeyExtractor, count_keys, with_value_sums
from tests.llm.corpus import EDGE_CASE_TEXTS


def test_task_memory_is_bounded_for_long_words(spark):
    def tokenize_with_memory_check(texts):
        if pa.total_allocated_bytes() > 48 << 20:
            raise MemoryError("too many keys are held")
        return _tokens(texts)

    word = rpad((col("id") % 8000).cast("string"), 10_000, "x")
    docs = spark.range(16_000, numPartitions=1).withColumn("text", word)
    counts = count_keys(
        docs, KeyExtractor(pa.binary(), tokenize_with_memory_check), col("id") < 8000
    )
    assert sorted(counts.groupBy("occurs", "seen").count().collect()) == [
        (2, 1, 8000),
        (16_000, 8000, 1),
    ]


def test_worker_batch_size_is_bounded(spark):
    def tokenize_with_size_check(texts):
        if sum(map(len, texts)) > 1 << 20:
            raise MemoryError("too much text is held")
        return _tokens(texts)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    extractor = KeyExtractor(pa.binary(), tokenize_with_size_check)
    docs = spark.range(1000, numPartitions=1).withColumn(
        "text", lit("some words " * 400)
    )
    lookup_df = count_keys(docs, extractor, lit(True)).select(
        "key", "occurs", lit(1).alias("n_tokens")
    )
    assert with_value_sums(docs, {extractor: lookup_df}).groupBy(
        "n_tokens"
    ).count().collect() == [(801, 1000)]
    assert spark.conf.get(conf_key) == original_value


def test_lookup_index_does_not_allocate_an_object_per_key():
    words = pa.array([b"word%d" % i for i in range(100_000)])
    blocks_before = sys.getallocatedblocks()
    lookup_indices, _ = tallies._build_lookup_index(pa.table({"key": words}))
    assert sys.getallocatedblocks() - blocks_before < len(words) // 10
    assert lookup_indices(
        pa.array([b"word7", b"other", b"word99999", b"word7"])
    ).tolist() == [7, -1, 99_999, 7]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        tallies, "_hashes", lambda strings: list_lengths(strings.to_pylist())
    )
    lookup_indices, _ = tallies._build_lookup_index(
        pa.table({"key": [b"cat", b"rat", b"on"]})
    )
    assert lookup_indices(
        pa.array([b"rat", b"cat", b"mat", b"on", b"that"])
    ).tolist() == [-1, 0, -1, 2, -1]


def test_tokenizer_splits_on_ascii_whitespace_and_appends_end_token():
    texts = [
        *((text or "").encode() for text in EDGE_CASE_TEXTS),
        *(b"%cA%cb%c" % (n, n, n) for n in range(256)),
    ]
    expected = [[*text.lower().split(), END_OF_TEXT] for text in texts]
    tokens, lengths = _tokens(texts)
    assert tokens.tolist() == [token for doc_tokens in expected for token in doc_tokens]
    assert lengths.tolist() == list(map(len, expected))
