"""Benchmark contamination detection using an Aho-Corasick automaton.

Each word n-gram in the benchmark questions and answers becomes a pattern in the automaton. Documents
are normalised the same way and scanned once, regardless of the pattern count. The corpus is not shuffled.
"""

import math
import string
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from roadbeat.llm.frames import temp_column_name, with_struct_fields
from roadbeat.llm.tasks import map_texts, once_per_worker, utf8
from roadbeat.workspace import materialise

# Bytes of benchmark text per automaton. The automaton can use up to 500 times as much worker memory.
AUTOMATON_TEXT_BYTES = 512 << 10

# Lowercase A-Z and replace non-alphanumeric ASCII with spaces. Byte offsets are preserved.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + _SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(_SEPARATORS)).encode(),
)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)

BenchmarkItems = list[tuple[str | None, bytes]]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (matched words), the matched `spans` and their sorted `item_ids` (strings).

    `benchmark` has an `item_id` and the text columns in `fields`, e.g. a question and an answer. Words
    are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each pattern is an n-gram
    of `window_words` words from a field, or the whole field if it is shorter. A span is a run of
    document words covered by pattern matches: `first_word` and `end_word` are word offsets, `start` and
    `end` are character offsets into the original text. All offsets are zero-based and end-exclusive.

    Null and empty texts in either table have no words, and long texts are not truncated. Each row of
    `docs` is scanned independently of its id. Duplicate items count once. Items with a null id still
    match but are omitted from `item_ids`. An empty benchmark yields no matches; empty `docs`, no rows.

    A benchmark larger than `automaton_text_bytes` is split into shards, with one corpus scan per shard.
    """
    scanned, scan_col = _with_benchmark_matches(
        docs, _split_benchmark(benchmark, fields, automaton_text_bytes), window_words
    )
    n_hit = aggregate(
        col(scan_col).spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return with_struct_fields(scanned, col(scan_col).withField("n_hit", n_hit)).drop(
        scan_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
) -> DataFrame:
    """Return the rows with no benchmark matches, unchanged. See `find_benchmark_passages` for the matching rules."""
    scanned, scan_col = _with_benchmark_matches(
        docs, _split_benchmark(benchmark, fields, AUTOMATON_TEXT_BYTES), window_words
    )
    return scanned.filter(size(col(scan_col).spans) == 0).drop(scan_col)


def _with_benchmark_matches(
    docs: DataFrame, shards: Iterator[BenchmarkItems], window_words: int
) -> tuple[DataFrame, str]:
    """Add a column of matches merged across all benchmark shards. Return the DataFrame and the column name."""
    scan_col = temp_column_name(docs, "scan")
    shard_scan_col = temp_column_name(docs, "latest")
    docs = docs.withColumn(scan_col, _scan_column(docs, next(shards), window_words))
    for items in shards:
        docs = materialise(docs).withColumn(
            shard_scan_col, _scan_column(docs, items, window_words)
        )
        docs = docs.withColumn(
            scan_col, _merged(col(scan_col), col(shard_scan_col))
        ).drop(shard_scan_col)
    return docs, scan_col


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], shard_bytes: int
) -> Iterator[BenchmarkItems]:
    """Hash-partition the (item id, text) pairs into one or more shards of up to roughly `shard_bytes`."""
    texts = explode(array(*map(utf8, fields)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("text")).filter(
        length("text") > 0
    )
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    for shard in range(n_shards):
        rows = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
            .distinct()
            .collect()
        )
        yield [(item_id, bytes(text)) for item_id, text in rows]


def _scan_column(docs: DataFrame, items: BenchmarkItems, window_words: int) -> Column:
    get_matcher = once_per_worker(
        docs.sparkSession, _WindowMatcher, items, window_words
    )
    return map_texts(
        lambda texts: pa.array(map(get_matcher().scan, texts), _SCAN_RESULT_TYPE),
        _SCAN_RESULT_TYPE,
        "text",
    )


def _merged(left: Column, right: Column) -> Column:
    """Merge two scan results for the same text, combining overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        sort_array(concat(left.spans, right.spans)),
        F.slice(left.spans, 1, 0),
        merge_span,
    )
    item_ids = sort_array(array_union(left.item_ids, right.item_ids))
    return left.withField("spans", spans).withField("item_ids", item_ids)


class _WindowMatcher:
    """Aho-Corasick matcher for word n-grams. Patterns are padded with spaces so that only whole words match."""

    def __init__(self, items: BenchmarkItems, window_words: int):
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            words = text.translate(_NORMALISATION_TABLE).split()
            ngram_size = min(window_words, len(words))
            for start in range(len(words) - ngram_size + 1 if words else 0):
                pattern = _join_padded_words(words[start : start + ngram_size])
                if pattern not in self._automaton:
                    self._automaton.add_word(pattern, (ngram_size, set()))
                self._automaton.get(pattern)[1].add(item_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        """Return the word count, matched spans and matching item ids for `text`."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        matches = (
            list(self._automaton.iter(_join_padded_words(words)))
            if len(self._automaton)
            else []
        )
        if not matches:
            return len(words), [], []

        word_mask = np.frombuffer(normalised, np.uint8) != ord(" ")
        word_starts, word_ends = _find_runs(word_mask)
        separator_offsets = np.cumsum(word_ends - word_starts + 1)
        match_ends = (
            np.searchsorted(
                separator_offsets, [end_offset for end_offset, _ in matches]
            )
            + 1
        )
        match_starts = match_ends - [ngram_size for _, (ngram_size, _) in matches]
        coverage_deltas = np.bincount(
            match_starts, minlength=len(words) + 1
        ) - np.bincount(match_ends, minlength=len(words) + 1)
        first_words, end_words = _find_runs(np.cumsum(coverage_deltas) > 0)

        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        byte_offsets = np.stack([word_starts[first_words], word_ends[end_words - 1]])
        char_starts, char_ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        item_ids = set().union(*(ids for _, (_, ids) in matches)) - {None}
        return (
            len(words),
            list(zip(first_words, end_words, char_starts, char_ends)),
            sorted(item_ids),
        )


def _join_padded_words(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
