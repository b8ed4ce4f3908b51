"""Byte-level context-tree weighting (CTW), computed from n-gram counts.

Each byte is split into eight binary decisions, each with its own context tree: the previous byte, the
previous two bytes, and so on. A node predicts using the Krichevsky-Trofimov (KT) estimate of its counts,
weighted equally with its children's prediction. This gives the Bayesian mixture over all prunings of
the tree. The estimate is independent of data order, so the model is fully determined by n-gram counts,
where an n-gram is a full-depth context plus the next byte.

Subtrees below two bytes of context are independent and are weighted on the executors. Only the top two
levels, at most 257 contexts, are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from roadbeat.llm.arrays import list_lengths, lengths_to_offsets

DEPTHS = range(2, 7)

_SUBTREE_DEPTH = 2
_NGRAMS_PER_BATCH = 100_000


def extract_byte_ngrams(
    texts: list[bytes], depth: int, pad_byte: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the length of each text. Texts are left-padded with `pad_byte`.

    Each n-gram is packed into an integer, with the predicted byte lowest and the most recent context byte highest.
    """
    lengths = list_lengths(texts)
    data = b"".join([*(pad_byte * depth + text for text in texts), bytes(8)])
    is_text_byte = np.ones(len(data) - 8 - depth, bool)
    is_text_byte[
        (
            lengths_to_offsets(lengths + depth)[1:-1, None] - np.arange(1, depth + 1)
        ).ravel()
    ] = False
    windows = np.ndarray(len(is_text_byte), "<i8", data, strides=(1,))[is_text_byte]
    return (windows & (256**depth - 1)) << 8 | (windows >> 8 * depth) & 255, lengths


def with_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Replace the `seen` count of each n-gram `key` with `bits`, the code length of its byte given its context."""
    subtree_key = shiftright("key", 8 * (depth + 1 - _SUBTREE_DEPTH))
    partitioned = ngrams.repartition(subtree_key).sortWithinPartitions("key")

    def summarise_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_subtree(batches, depth):
            for bit_index in range(8):
                level = _weigh_subtrees(table, depth, bit_index)[0].parents()[0]
                columns = [level.nodes, *level.counts, level.log_weighted]
                yield pa.record_batch(
                    columns, names=["node", "zeros", "ones", "log_weighted"]
                )

    summaries = partitioned.mapInArrow(
        summarise_subtrees, "node long, zeros double, ones double, log_weighted double"
    )
    totals = summaries.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow()
    nodes, zeros, ones, child_log_prob = (
        column.to_numpy() for column in totals.columns
    )
    coefficients = ngrams.sparkSession.sparkContext.broadcast(
        _top_level_coefficients(_Level(nodes, np.stack([zeros, ones]), child_log_prob))
    )

    def compute_code_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        intercept, slope = coefficients.value
        for table in _rebatch_by_subtree(batches, depth):
            bits = np.zeros(len(table))
            for bit_index in range(8):
                level, node_indices, bit, prob = _weigh_subtrees(
                    table, depth, bit_index
                )
                parent_nodes = _parent(level.nodes[node_indices])
                bits -= np.log2(
                    intercept[bit, parent_nodes] + slope[parent_nodes] * prob
                )
            yield from table.drop_columns("seen").append_column(
                "bits", pa.array(bits)
            ).to_batches()

    return partitioned.mapInArrow(
        compute_code_lengths, "key long, occurs long, bits double"
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth. A node id is a context followed by a byte identifying the binary decision."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the unweighted parent level (product of child probabilities only) and each node's parent index."""
        nodes, parent_indices = np.unique(_parent(self.nodes), return_inverse=True)
        zeros, ones, child_log_prob = (
            np.bincount(parent_indices, row)
            for row in (*self.counts, self.log_weighted)
        )
        return _Level(nodes, np.stack([zeros, ones]), child_log_prob), parent_indices

    def weighed(self) -> tuple["_Level", np.ndarray]:
        """Mix each node's KT estimate with its children's product. Also return that estimate's posterior weight."""
        log_kt = _log_kt_estimate(self.counts)
        log_sum = np.logaddexp(log_kt, self.log_weighted)
        return _Level(self.nodes, self.counts, log_sum - math.log(2)), np.exp(
            log_kt - log_sum
        )

    def estimates(self) -> np.ndarray:
        """Return each node's KT probability of a 0 (first row) and a 1 (second row)."""
        return (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)


def _parent(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 255


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    gamma_args = np.stack([*(counts + 0.5), counts.sum(axis=0) + 1])
    distinct, inverse = np.unique(gamma_args, return_inverse=True)
    zeros, ones, total = np.array([math.lgamma(value) for value in distinct])[
        inverse.reshape(gamma_args.shape)
    ]
    return zeros + ones - total - math.log(math.pi)


def _weigh_subtrees(
    ngrams: pa.Table, depth: int, bit_index: int
) -> tuple[_Level, np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtree roots for one bit position, and each n-gram's root index, bit and probability of that bit."""
    key = ngrams["key"].to_numpy()
    ngram_counts = ngrams["seen"].to_numpy()
    bit = key >> (7 - bit_index) & 1
    # A decision is identified by the byte's preceding bits, prefixed with a sentinel 1 bit.
    nodes, node_indices = np.unique(
        key >> 8 << 8 | (key & 255 | 256) >> (8 - bit_index), return_inverse=True
    )
    counts = np.bincount(
        bit * len(nodes) + node_indices, ngram_counts, 2 * len(nodes)
    ).reshape(2, -1)
    level = _Level(nodes, counts, _log_kt_estimate(counts))
    prob = level.estimates()[bit, node_indices]
    for _ in range(depth - _SUBTREE_DEPTH):
        level, parent_indices = level.parents()
        level, weight = level.weighed()
        node_indices = parent_indices[node_indices]
        prob += weight[node_indices] * (level.estimates()[bit, node_indices] - prob)
    return level, node_indices, bit, prob


def _top_level_coefficients(level: _Level) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients per depth-1 node, such that a bit's final probability is `intercept[bit] + slope * subtree_prob`."""
    level, weight = level.weighed()
    root, parent_indices = level.parents()
    root, root_weight = root.weighed()
    intercept = np.zeros((2, 256 * 256))
    slope = np.zeros(256 * 256)
    remaining_weight = 1 - root_weight[parent_indices]
    intercept[:, level.nodes] = (root_weight * root.estimates())[
        :, parent_indices
    ] + remaining_weight * weight * level.estimates()
    slope[level.nodes] = remaining_weight * (1 - weight)
    return intercept, slope


def _rebatch_by_subtree(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.Table]:
    """Rebatch sorted n-grams into moderately sized tables without splitting any subtree."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _NGRAMS_PER_BATCH:
            table = pa.Table.from_batches(buffered)
            subtree_keys = table["key"].to_numpy() >> 8 * (depth + 1 - _SUBTREE_DEPTH)
            if split_index := int(np.searchsorted(subtree_keys, subtree_keys[-1])):
                yield table[:split_index]
                buffered = table[split_index:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
