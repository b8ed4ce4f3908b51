"""Language identification using unigram models over a shared public subword vocabulary.

Each language has its own distribution over subword pieces. The likelihood of a text is marginalised
over all segmentations with the forward algorithm, so no language's score depends on a single
tokenisation. Pieces never cross word boundaries, so the likelihood factorises over words and
repeated words are scored only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from roadbeat.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    positions_in_lists,
    run_starts,
    slice_by_size,
    segment_sums,
)
from roadbeat.llm.frames import sample_per_class, temp_column_name
from roadbeat.llm.tasks import ChunkCache, map_texts, once_per_worker, iter_text_blocks
from roadbeat.llm.vocabulary import read_ranks
from roadbeat.session import core_count
from roadbeat.workspace import materialise

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly, so that no piece has zero probability.
_SMOOTHING = 1e-3

# Maximum words and forward sums (one per byte per language) in a lattice. Scripts without spaces produce long words.
_LATTICE_WORDS, _LATTICE_SUMS = 8192, 1 << 22

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities of shape (pieces, languages), with a log prior for each language."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def train_language_model(
    docs: DataFrame,
    ranks_path: str | Path,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of up to `docs_per_language` documents per language.

    The pieces are the tokens of a byte-level rank file, and their probabilities are fitted by expectation
    maximisation. Rows with a null id, text or language contribute no piece counts, and duplicate rows are
    counted each time. Empty input gives a model with no languages.
    """
    pieces = read_ranks(ranks_path)
    labelled = docs.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset=["doc_id", "lang"]
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    words_type = pa.list_(pa.binary())
    words = map_texts(
        lambda texts: pa.array([_split_words(text) for text in texts], words_type),
        words_type,
        "text",
    )
    sample = sample_per_class(labelled, "lang", docs_per_language).withColumn(
        "words", words
    )
    word_counts = (
        sample.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    word_counts = materialise(word_counts.repartition(core_count(docs.sparkSession)))
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )

    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    get_trie = once_per_worker(docs.sparkSession, PieceTrie, pieces)
    for _ in range(iterations):
        piece_counts = _expected_piece_counts(
            word_counts, get_trie, languages, log_probabilities
        )
        log_probabilities = np.log(
            (1 - _SMOOTHING) * piece_counts / piece_counts.sum(axis=0)
            + _SMOOTHING / len(pieces)
        )
    priors = np.array([doc_counts[language] for language in languages]) / max(
        1, sum(doc_counts.values())
    )
    return LanguageModel(languages, pieces, log_probabilities, np.log(priors))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of `text` as `lang_pred` and its posterior probability as `score`.

    Long texts are not truncated, and ties go to the language that sorts first. Texts that are null or
    contain no letters get `und` with a score of 0, as do all texts if the model has no languages.
    Rows are scored independently, and empty input gives empty output.
    """
    prediction_col = temp_column_name(docs, "prediction")
    output_cols = {
        "lang_pred": when(_has_letter(), col(prediction_col).lang_pred).otherwise(
            UNDETERMINED
        ),
        "score": when(_has_letter(), col(prediction_col).score).otherwise(0.0),
    }
    return (
        docs.withColumn(prediction_col, _prediction_column(docs, model))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which `identify_language` predicts a language scoring at least `min_score`.

    If the model has no languages, the threshold is ignored and only texts without letters are dropped.
    """
    with_letters = docs.where(_has_letter())
    return (
        with_letters.where(_prediction_column(docs, model).score >= min_score)
        if model.languages
        else with_letters
    )


class PieceTrie:
    """Vectorised trie that finds all vocabulary pieces in a batch of words."""

    def __init__(self, pieces: list[bytes]):
        prefixes = list(
            dict.fromkeys(
                piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
            )
        )
        node_ids = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattice(self, words: list[bytes]) -> "Lattice":
        """Build a lattice in which each occurrence of a piece in `words` is an arc between two byte positions."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = list_lengths(words)
        remaining_bytes = np.repeat(lengths, lengths) - positions_in_lists(lengths)
        start = np.arange(len(data))
        node = np.full(len(data), -1)
        depth = 0
        arcs = []
        while len(start):
            node = self._children.get_indexer(node * 256 + data[start + depth])
            depth = depth + 1
            start, node = start[node >= 0], node[node >= 0]
            piece_ids = self._piece_at[node]
            arcs.append(np.stack([start, start + depth, piece_ids])[:, piece_ids >= 0])
            start, node = (
                start[remaining_bytes[start] > depth],
                node[remaining_bytes[start] > depth],
            )
        start, end, piece_ids = np.hstack(arcs)
        word_ids = np.repeat(np.arange(len(words)), lengths)[start]
        return Lattice(
            lengths_to_offsets(lengths + 1),
            word_ids,
            start + word_ids,
            end + word_ids,
            piece_ids,
        )


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words. A word of n bytes has n + 1 nodes, and each arc is a piece."""

    node_offsets: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log likelihoods of shape (words, languages), marginalised over all segmentations."""
        depth = self.end - self.node_offsets[self.word]
        return self._sweep(self.start, self.end, depth, log_probabilities, self.piece)[
            self.node_offsets[1:] - 1
        ]

    def arc_chances(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability from the arc log probabilities, using forward-backward."""
        first_node = self.node_offsets[self.word]
        last_node = self.node_offsets[self.word + 1] - 1
        arc_ids = np.arange(len(self.word))
        log_alpha = self._sweep(
            self.start, self.end, self.end - first_node, log_weights, arc_ids
        )
        log_beta = self._sweep(
            self.end, self.start, last_node - self.start, log_weights, arc_ids
        )
        return np.exp(
            log_alpha[self.start]
            + log_weights
            + log_beta[self.end]
            - log_alpha[last_node]
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        log_weights: np.ndarray,
        weight_rows: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, one byte position at a time across all words."""
        order = np.argsort(depth * self.node_offsets[-1] + target)
        source = source[order]
        weight_rows = weight_rows[order]
        first_arcs = run_starts(target[order])
        nodes = target[order[first_arcs]]
        arc_offsets = np.append(first_arcs, len(order))
        log_sums = np.zeros((self.node_offsets[-1], *log_weights.shape[1:]))
        for low, high in pairwise(
            [*run_starts(depth[order[first_arcs]]).tolist(), len(nodes)]
        ):
            arcs = slice(arc_offsets[low], arc_offsets[high])
            path_scores = log_sums.take(source[arcs], axis=0) + log_weights.take(
                weight_rows[arcs], axis=0
            )
            log_sums[nodes[low:high]] = np.logaddexp.reduceat(
                path_scores, first_arcs[low:high] - arcs.start
            )
        return log_sums


def _split_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NORMALISATION_TABLE)
        .split()
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _expected_piece_counts(
    word_counts: DataFrame,
    get_trie: Callable[[], PieceTrie],
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (the E-step)."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_log_probs.value.size)
        for batch in batches:
            language_ids = pd.Index(languages).get_indexer(
                batch["lang"].to_numpy(zero_copy_only=False)
            )
            for rows, words in iter_text_blocks(batch["word"]):
                lattice = get_trie().lattice([b" " + word for word in words])
                flat_indices = (
                    lattice.piece * len(languages) + language_ids[rows][lattice.word]
                )
                posteriors = lattice.arc_chances(
                    broadcast_log_probs.value.ravel()[flat_indices]
                )
                counts += np.bincount(
                    flat_indices,
                    posteriors * batch["count"][rows].to_numpy()[lattice.word],
                    len(counts),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), log_probabilities.size
    )
    return counts.reshape(log_probabilities.shape)


def _make_word_scorer(pieces: list[bytes], log_probabilities: np.ndarray) -> ChunkCache:
    trie = PieceTrie(pieces)

    def score_words(words: list[bytes]) -> list[bytes]:
        sums_per_word = (list_lengths(words) * log_probabilities.shape[1]).clip(
            _LATTICE_SUMS // _LATTICE_WORDS
        )
        lattices = (
            trie.lattice(words[batch])
            for batch in slice_by_size(sums_per_word, _LATTICE_SUMS)
        )
        score_blocks = (
            lattice.log_likelihoods(log_probabilities).astype(np.float32)
            for lattice in lattices
        )
        return [
            row
            for block in score_blocks
            for row in block.view(f"V{4 * block.shape[1]}").ravel().tolist()
        ]

    return ChunkCache(lambda data: data == ord(" "), score_words)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    languages = model.languages
    log_priors = model.log_priors
    if not languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    get_scorer = once_per_worker(
        docs.sparkSession, _make_word_scorer, model.pieces, model.log_probabilities
    )

    def predict(texts: list[bytes]) -> pa.Array:
        data, offsets = get_scorer()(
            [b" ".join([b"", *_split_words(text)]) for text in texts]
        )
        word_scores = data.view(np.float32).reshape(-1, len(languages))
        log_joint = (
            segment_sums(word_scores, offsets // (4 * len(languages))) + log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages).take(log_joint.argmax(axis=1)), posterior],
            type=_PREDICTION_TYPE,
        )

    return map_texts(predict, _PREDICTION_TYPE, "text")
