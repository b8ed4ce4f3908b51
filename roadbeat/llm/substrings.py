"""Cross-document substring deduplication using De Bruijn graph compaction.

Each word k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1 words.
A document is a walk through this graph, and a repeated passage is an unbroken path that it shares with
an earlier document, its source.

1. Partition edges by minimizer, the minimum hash of their word trigrams. Identical edges are co-located,
   and adjacent edges usually share a minimizer, so several can be packed into one row.
2. Label each edge that occurs in an earlier document with its position in that source. Adjacent edges
   with consecutive source positions form a path fragment.
3. Compact fragments into complete paths with a single join of their end nodes to their start nodes.
4. Compare each path's words in the document and in its source, and remove only verified paths.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    lead,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadbeat.llm.arrays import (
    to_binary_array,
    binary_buffers,
    combine_hashes,
    hash_words,
    list_lengths,
    positions_in_lists,
    run_starts,
    splitmix64,
    sliding_windows,
)
from roadbeat.llm.frames import left_join_as_struct, with_struct_fields
from roadbeat.llm.tasks import map_texts, once_per_worker, iter_text_blocks, utf8
from roadbeat.session import shuffle_partition_count
from roadbeat.workspace import materialise

MINIMIZER_WORDS = 3

# A minimizer is a hot key if it has at least _HOT_ROWS distinct rows in a sample of the documents.
# Its edges are then partitioned by their own hashes. Sampling affects only partitioning, never the result.
_HOT_ROWS = 8
_SAMPLED_DOCS_PER_TASK = 20
_MOST_HOT_MINIMIZERS = 1_000_000

# Maximum number of spans looked up per copy of a source text.
_SPANS_PER_LOOKUP = 4096

_FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "edges": pa.int32(),
        "source_id": pa.int64(),
        "shift": pa.int32(),
    }
)
# Each row holds either the fingerprints of consecutive edges or a fragment already matched on the map side.
_EDGE_SCHEMA = pa.schema(
    {
        "minimizer": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "fingerprints": pa.binary(),
        "fragment": pa.struct(_FRAGMENT_SCHEMA),
    }
)
_SPAN_TYPE = pa.struct(
    [("first_word", pa.int64()), ("end_word", pa.int64()), ("source_id", pa.int64())]
)
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, fingerprint_bytes: int = 5
) -> DataFrame:
    """Remove repeated passages from `text`, and add `n_words` (before removal), `n_removed` and the removed `spans`.

    Words are split on ASCII whitespace and compared exactly. A word is removed, along with its trailing
    whitespace, if it falls in a window of `window_words` words that also occurs in an input document with
    a smaller id. Each span has a `first_word`, an `end_word` and the `source_id` of one earlier document
    that contains it; spans may overlap.

    A null text has no words and stays null, and texts are never truncated. Repeats within a document are
    kept, including across rows with the same id. Rows with a null id are left unchanged and never used as
    a source. Empty input produces empty output.

    An edge is identified by a four-byte hash plus a fingerprint of `fingerprint_bytes` bytes (at most eight).
    On a hash collision, verification keeps the text intact, and at worst one repeated window is missed.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), utf8("text").alias("text")
    )
    hot_minimizers = _find_hot_minimizers(texts, window_words, fingerprint_bytes)
    fragments = (
        _emit_edges(texts, window_words, fingerprint_bytes, hot_minimizers)
        .repartition("minimizer")
        .sortWithinPartitions("minimizer", "doc_id", "start")
        .mapInArrow(
            lambda batches: _match_edges(batches, window_words, fingerprint_bytes),
            from_arrow_schema(_FRAGMENT_SCHEMA),
        )
    )
    paths = _merge_fragments(materialise(fragments), window_words)

    # Null ids fall back to a text hash to avoid skew. Both joins use this key so that they can share one shuffle.
    join_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    candidate_spans = (
        _with_source_digests(paths, docs, join_key)
        .groupBy("doc_id")
        .agg(collect_list("claim").alias("claims"))
    )
    joined, match_col = left_join_as_struct(docs, candidate_spans, doc_id=join_key)
    result = map_texts(
        _remove_verified_spans_batch,
        _RESULT_TYPE,
        "text",
        col(match_col).claims,
        col("text").isNull(),
    )
    return with_struct_fields(joined, result).drop(match_col)


def _find_hot_minimizers(
    texts: DataFrame, window_words: int, fingerprint_bytes: int
) -> np.ndarray:
    """Find minimizers shared by many distinct edges, such as those at the boundaries of a common passage."""
    sample_size = _SAMPLED_DOCS_PER_TASK * shuffle_partition_count(texts.sparkSession)
    sample = texts.sample(sample_size / max(sample_size, texts.count()), seed=0)
    sample_edges = _emit_edges(
        sample, window_words, fingerprint_bytes, np.zeros(0, np.int32)
    )
    distinct_counts = sample_edges.groupBy("minimizer").agg(
        count_distinct("fingerprints").alias("rows")
    )
    hot_minimizers = (
        distinct_counts.where(col("rows") >= _HOT_ROWS)
        .orderBy(desc("rows"))
        .limit(_MOST_HOT_MINIMIZERS)
    )
    return hot_minimizers.toArrow()["minimizer"].to_numpy()


def _emit_edges(
    texts: DataFrame,
    window_words: int,
    fingerprint_bytes: int,
    hot_minimizers: np.ndarray,
) -> DataFrame:
    get_hot_index = once_per_worker(texts.sparkSession, pd.Index, hot_minimizers)

    def emit_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"]):
                doc_ids = batch["doc_id"][rows].to_numpy()
                yield from _emit_block_edges(
                    doc_ids, block, window_words, fingerprint_bytes, get_hot_index()
                )

    return texts.mapInArrow(emit_partition_edges, from_arrow_schema(_EDGE_SCHEMA))


def _emit_block_edges(
    doc_ids: np.ndarray,
    texts: list[bytes],
    window_words: int,
    fingerprint_bytes: int,
    hot_minimizers: pd.Index,
) -> Iterator[pa.RecordBatch]:
    """Emit each edge only for the block's first document that contains it. Later documents are matched locally."""
    order = np.argsort(doc_ids, kind="stable")
    doc_words = [texts[idx].split() for idx in order]
    word_hashes = hash_words(doc_words)
    lengths = list_lengths(doc_words)
    word_positions = positions_in_lists(lengths)
    window_starts = np.flatnonzero(
        word_positions + window_words <= np.repeat(lengths, lengths)
    )
    edge_doc_ids = np.repeat(doc_ids[order], lengths)[window_starts]
    positions = word_positions[window_starts]
    edge_hashes = combine_hashes(sliding_windows(word_hashes, window_words))[
        window_starts
    ]

    ngram_size = min(MINIMIZER_WORDS, window_words)
    candidates = sliding_windows(
        combine_hashes(sliding_windows(word_hashes, ngram_size)).astype(np.int32),
        window_words - ngram_size + 1,
    )
    minimizers = candidates[0].copy()
    for candidate in candidates[1:]:
        np.minimum(minimizers, candidate, out=minimizers)
    minimizers = np.where(
        hot_minimizers.get_indexer(minimizers[window_starts]) < 0,
        minimizers[window_starts],
        (edge_hashes >> 32).astype(np.int32),
    )

    first_idx = _first_occurrences(edge_hashes)
    in_first_doc = edge_doc_ids[first_idx] == edge_doc_ids
    fragments = _build_fragments(edge_doc_ids, positions, first_idx, window_words)
    random_keys = splitmix64(
        np.arange(len(fragments), dtype=np.uint64) + edge_hashes.sum()
    ).astype(np.int32)
    yield _to_edge_batch(minimizer=random_keys, fragment=fragments.to_struct_array())

    edge_doc_ids = edge_doc_ids[in_first_doc]
    positions = positions[in_first_doc]
    edge_hashes = edge_hashes[in_first_doc]
    minimizers = minimizers[in_first_doc]
    starts = run_starts(edge_doc_ids, positions - np.arange(len(positions)), minimizers)
    fingerprints = (
        edge_hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :fingerprint_bytes]
    )
    packed = to_binary_array(
        fingerprints, np.append(starts, len(edge_hashes)) * fingerprint_bytes
    )
    yield _to_edge_batch(
        minimizer=minimizers[starts],
        doc_id=edge_doc_ids[starts],
        start=positions[starts],
        fingerprints=packed,
    )


def _to_edge_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(columns["minimizer"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _EDGE_SCHEMA
        ],
        schema=_EDGE_SCHEMA,
    )


def _match_edges(
    batches: Iterator[pa.RecordBatch], window_words: int, fingerprint_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments of repeated edges. The input must be sorted by minimizer and document.

    Only the first occurrences of the last minimizer's edges are carried over from one batch to the next.
    """
    carryover = np.zeros((4, 0), np.int64)
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(batch["fragment"].drop_null())
        batch = batch.filter(batch["fingerprints"].is_valid())
        if not len(batch):
            continue
        data, offsets = binary_buffers(
            pa.concat_arrays([batch["fingerprints"].cast(pa.binary())])
        )
        counts = np.diff(offsets) // fingerprint_bytes
        minimizers, doc_ids, starts = (
            np.repeat(batch[name].to_numpy(), counts)
            for name in ("minimizer", "doc_id", "start")
        )
        fingerprints = np.zeros((len(doc_ids), 8), np.uint8)
        fingerprints[:, :fingerprint_bytes] = data.reshape(-1, fingerprint_bytes)
        edge_hashes = fingerprints.view("<u8").ravel() ^ splitmix64(
            minimizers.astype(np.uint64)
        )

        edges = np.hstack(
            [
                carryover,
                np.stack(
                    [
                        minimizers,
                        edge_hashes.view(np.int64),
                        doc_ids,
                        starts + positions_in_lists(counts),
                    ]
                ),
            ]
        )
        minimizers, edge_hashes, doc_ids, positions = edges
        first_idx = _first_occurrences(edge_hashes)
        yield _build_fragments(doc_ids, positions, first_idx, window_words)
        carryover = edges[
            :, (minimizers == minimizers[-1]) & (first_idx == np.arange(len(first_idx)))
        ]


def _first_occurrences(edge_hashes: np.ndarray) -> np.ndarray:
    """For each edge, return the index of the first edge with the same hash."""
    codes = pd.factorize(edge_hashes)[0]
    return run_starts(np.maximum.accumulate(codes))[codes]


def _build_fragments(
    doc_ids: np.ndarray, positions: np.ndarray, first_idx: np.ndarray, window_words: int
) -> pa.RecordBatch:
    """Return runs of consecutive edges whose first occurrences are also consecutive in one earlier document."""
    is_repeated = doc_ids[first_idx] < doc_ids
    source_ids = doc_ids[first_idx[is_repeated]]
    shifts = positions[first_idx[is_repeated]] - positions[is_repeated]
    doc_ids = doc_ids[is_repeated]
    positions = positions[is_repeated]
    run_keys = positions - np.arange(len(positions))
    starts = run_starts(doc_ids, run_keys, source_ids, shifts)
    edge_counts = np.diff(starts, append=len(positions))

    # Periodic text, such as one word repeated many times, yields a fragment per repetition. In a run of
    # repeated edges, the first, the last and every k-th edge cover all words, so the rest can be dropped.
    run_bounds = np.append(run_starts(doc_ids, run_keys), len(positions))
    is_needed = (
        np.isin(starts, run_bounds)
        | np.isin(starts + edge_counts, run_bounds)
        | (-positions[starts] % window_words < edge_counts)
    )
    starts = starts[is_needed]
    edge_counts = edge_counts[is_needed]
    return pa.record_batch(
        [
            doc_ids[starts],
            positions[starts],
            edge_counts,
            source_ids[starts],
            shifts[starts],
        ],
        schema=_FRAGMENT_SCHEMA,
    )


def _merge_fragments(fragments: DataFrame, window_words: int) -> DataFrame:
    """Merge fragments into complete paths, returned as word spans with their source offset in `source_start`.

    A node where one fragment ends and the next one starts is interior to a path, and is filtered out after
    the join. Only path endpoints remain, regardless of path length.
    """
    path_keys = ["doc_id", "source_id", "shift"]
    out_degrees = fragments.groupBy(*path_keys, col("start").alias("node")).agg(
        count("*").alias("leaving")
    )
    in_degrees = fragments.groupBy(
        *path_keys, (col("start") + col("edges")).alias("node")
    ).agg(count("*").alias("arriving"))
    net_degree = zeroifnull("leaving") - zeroifnull("arriving")
    endpoints = out_degrees.join(in_degrees, [*path_keys, "node"], "full").where(
        net_degree != 0
    )

    path_window = Window.partitionBy(*path_keys).orderBy("node")
    intervals = endpoints.withColumns(
        {
            "open": F.sum(net_degree).over(path_window),
            "last": lead("node").over(path_window),
        }
    )
    return intervals.where(col("open") > 0).select(
        "doc_id",
        col("node").alias("first_word"),
        (col("last") + window_words - 1).alias("end_word"),
        "source_id",
        (col("node") + col("shift")).alias("source_start"),
    )


def _with_source_digests(
    paths: DataFrame, docs: DataFrame, join_key: Column
) -> DataFrame:
    """Return each path as a `doc_id` and a candidate span (`claim`) with the source digest to verify it against."""
    # Rebalancing co-locates each source's paths, but splits the skewed partitions of heavily duplicated sources.
    lookups = (
        paths.hint("rebalance", "source_id")
        .sortWithinPartitions("source_id", *paths.columns)
        .withColumn("lookup", floor(monotonically_increasing_id() / _SPANS_PER_LOOKUP))
        .groupBy("source_id", "lookup")
        .agg(
            collect_list(
                struct("doc_id", "first_word", "end_word", "source_start")
            ).alias("paths")
        )
    )
    digests = map_texts(_digest_sources, pa.list_(pa.binary()), "text", col("paths"))
    source_digests = (
        docs.select("doc_id", "text")
        .join(lookups, join_key == col("source_id"))
        .withColumn("digests", digests)
    )
    exploded = source_digests.select(
        "source_id", inline(arrays_zip("paths", "digests"))
    )
    candidate_span = struct(
        "paths.first_word",
        "paths.end_word",
        "source_id",
        col("digests").alias("digest"),
    )
    return exploded.select("paths.doc_id", candidate_span.alias("claim"))


def _digest_sources(texts: list[bytes], wanted: pa.Array) -> pa.Array:
    digests = []
    for text, paths in zip(texts, wanted):
        words = text.split()
        spans = [
            (path["source_start"], path["end_word"] - path["first_word"])
            for path in paths.as_py()
        ]
        digest_by_span = {
            (start, length): _digest(words[start : start + length])
            for start, length in set(spans)
        }
        digests.append([digest_by_span[span] for span in spans])
    return pa.array(digests, pa.list_(pa.binary()))


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _remove_verified_spans_batch(
    texts: list[bytes], claims: pa.Array, is_null: pa.Array
) -> pa.Array:
    rows = zip(texts, claims.to_pylist(), is_null.to_pylist())
    return pa.array(
        [
            (
                (None, 0, 0, [])
                if text_is_null
                else _remove_verified_spans(text, candidates or [])
            )
            for text, candidates, text_is_null in rows
        ],
        _RESULT_TYPE,
    )


def _remove_verified_spans(
    text: bytes, claims: list[dict]
) -> tuple[str, int, int, list[tuple]]:
    words = text.split()
    spans = sorted(
        (first_word, end_word, source_id)
        for first_word, end_word, source_id, digest in map(dict.values, claims)
        if end_word <= len(words) and digest == _digest(words[first_word:end_word])
    )
    if not spans:
        return text.decode(errors="replace"), len(words), 0, []
    keep_word = np.ones(len(words), bool)
    for first_word, end_word, _ in spans:
        keep_word[first_word:end_word] = False
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    keep_byte = np.repeat(
        np.append(True, keep_word), np.diff(word_starts, prepend=0, append=len(data))
    )
    return (
        data[keep_byte].tobytes().decode(errors="replace"),
        len(words),
        len(words) - int(keep_word.sum()),
        spans,
    )
