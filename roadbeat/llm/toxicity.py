"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and another on non-toxic text. Each window of a text is
compressed with both, and its gain is the number of bytes saved by the toxic dictionary. A logistic
regression, fitted on out-of-fold features, scores a text by how many windows reach each gain threshold.

Zstandard's built-in trainer selects frequent content. That is nearly identical in both classes, so sampling
noise masks the signal from a few offensive words. Instead, each dictionary is built from the words that are
significantly more frequent in its class. Both also include the substrings of those words that occur in
other words, so that an incidental partial match compresses equally well with either dictionary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    log,
    pmod,
    struct,
    when,
    zeroifnull,
)

from roadbeat.llm.arrays import (
    combine_hashes,
    hash_words,
    list_lengths,
    sliding_windows,
)
from roadbeat.llm.frames import sample_per_class
from roadbeat.llm.tasks import map_texts, once_per_worker
from roadbeat.operators.relational import top_per_group
from roadbeat.workspace import materialise

WINDOW_WORDS, PASSAGE_WINDOWS = 8, 32

# Compression gain thresholds, in bytes, at which windows are counted.
THRESHOLDS = np.arange(1, 9)

# Minimum frequency ratio between classes and minimum G statistic for a word to be discriminative.
_LEAST_RATIO, _LEAST_SIGNIFICANCE = 8, 16

_FOLDS = 4
_SHORTEST_MATCH, _LONGEST_WORD = 5, 48
_RIDGE = 0.01

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Zstandard stores a short window raw unless it saves a few bytes. This padding makes every match affect the size.
_PRIMER = bytes(16)

# Raw dictionary contents, as (non-toxic, toxic).
Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and the logistic regression weights for the window count features."""

    dictionaries: Dictionaries
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 8000,
    dictionary_words: int = 5000,
) -> ToxicityModel:
    """Train a model on at most `docs_per_class` documents per class. `labels` has columns `doc_id` and `toxic`.

    Labels other than 0 and 1, null ids and null texts are ignored. Exact and near duplicates are
    deduplicated. Scores are calibrated to the fraction of toxic labels. With no training examples,
    every score is 0.5.
    """
    labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .dropna()
        .distinct()
    )
    sampled_labels = broadcast(sample_per_class(labels, "toxic", docs_per_class))
    examples = docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    examples = examples.select(
        "text", "toxic", map_texts(_minhash_keys, pa.int64(), "text").alias("family")
    )
    examples = top_per_group(examples, ["family", "toxic"], ["text"], 1)
    examples = materialise(
        examples.select("text", "toxic", pmod("family", lit(_FOLDS)).alias("fold"))
    )

    *fold_dicts, final_dicts = _train_dictionaries(examples, dictionary_words)
    held_out = examples.select(
        "toxic", _window_counts(examples, fold_dicts, col("fold")).alias("counts")
    ).toArrow()
    counts = (
        held_out["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * len(THRESHOLDS) + 1)
    )
    toxic_prior = labels.agg(avg("toxic")).first()[0] or 0.0
    return ToxicityModel(
        final_dicts,
        _calibrate(_build_features(counts), held_out["toxic"].to_numpy(), toxic_prior),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` is toxic.

    Texts are never truncated. A null or empty text has no windows, and scores the same as a text with no
    compression gain in any window. Rows are scored independently, and empty input produces empty output.
    """
    scorer = once_per_worker(
        docs.sparkSession, _CompressionGainScorer, model.dictionaries
    )
    weights = model.weights

    def score_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            _sigmoid(
                _build_features(
                    np.array([scorer().count_windows(text) for text in texts])
                )
                @ weights
            )
        )

    return docs.withColumn("score", map_texts(score_texts, pa.float64(), "text"))


def _split_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NORMALISATION_TABLE)
        .split()
    )


def _minhash_keys(texts: list[bytes]) -> pa.Array:
    """Return each text's MinHash over four-word shingles. Near duplicates usually share this key."""
    shingles = [
        combine_hashes(sliding_windows(hash_words([_split_words(text), [b""] * 4]), 4))[
            :-1
        ]
        for text in texts
    ]
    return pa.array(
        [
            hashes.view(np.int64).min(initial=np.iinfo(np.int64).max)
            for hashes in shingles
        ],
        pa.int64(),
    )


def _train_dictionaries(
    examples: DataFrame, dictionary_words: int
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    list_type = pa.list_(pa.binary())
    word_set = map_texts(
        lambda texts: pa.array([set(_split_words(text)) for text in texts], list_type),
        list_type,
        "text",
    )
    label_folds = [(label, fold) for label in (0, 1) for fold in range(_FOLDS + 1)]
    doc_freqs = [
        count_if((col("toxic") == label) & (col("fold") != fold))
        for label, fold in label_folds
    ]
    vocabulary = materialise(
        examples.withColumn("words", word_set)
        .select("toxic", "fold", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                count.alias(f"docs_{label}_{fold}")
                for count, (label, fold) in zip(doc_freqs, label_folds)
            )
        )
    )
    selected = _select_discriminative_words(vocabulary, dictionary_words)
    substrs = _shared_substrings(
        vocabulary, [non_toxic + toxic for non_toxic, toxic in selected]
    )
    return [
        tuple(_PRIMER * 2 + b"".join(words) + shared for words in pair)
        for pair, shared in zip(selected, substrs)
    ]


def _select_discriminative_words(
    vocabulary: DataFrame, limit: int
) -> list[tuple[list[bytes], list[bytes]]]:
    """Return each class's discriminative words per held-out fold, space-padded and with the most significant last."""
    totals = vocabulary.agg(
        *(F.sum(name).alias(name) for name in vocabulary.columns[1:])
    ).first()

    def build_stats(label: int, fold: int) -> Column:
        own_col = f"docs_{label}_{fold}"
        other_col = f"docs_{1 - label}_{fold}"
        prior = ((totals[own_col] or 0) + 1) / (
            (totals[own_col] or 0) + (totals[other_col] or 0) + 2
        )
        fields = {
            "fold": lit(fold),
            "label": lit(label),
            "own": col(own_col),
            "other": col(other_col),
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            lit(prior).alias("share"),
        )

    n_own = col("own")
    n_other = col("other")
    prior = col("share")
    g_terms = [
        zeroifnull(n * log(n / (n_own + n_other) / p))
        for n, p in ((n_own, prior), (n_other, 1 - prior))
    ]
    candidates = (
        vocabulary.filter(length("word") <= _LONGEST_WORD)
        .select(
            "word",
            inline(
                array(
                    *(
                        build_stats(label, fold)
                        for label in (0, 1)
                        for fold in range(_FOLDS + 1)
                    )
                )
            ),
        )
        .filter(n_own / prior > _LEAST_RATIO * n_other / (1 - prior))
        .withColumn("significance", when(n_own > 0, 2 * sum(g_terms)))
        .filter(col("significance") >= _LEAST_SIGNIFICANCE)
    )
    top_words = top_per_group(
        candidates, ["fold", "label"], [desc("significance"), "word"], limit
    )
    selected = [([], []) for _ in range(_FOLDS + 1)]
    for _, fold, label, word in sorted(
        top_words.select("position", "fold", "label", "word").collect(), reverse=True
    ):
        selected[fold][label].append(b" %b " % word)
    return selected


def _shared_substrings(
    vocabulary: DataFrame, entries: list[list[bytes]]
) -> list[bytes]:
    """For each held-out fold, return the maximal substrings of its `entries` that occur in other words."""
    matchers = once_per_worker(
        vocabulary.sparkSession,
        lambda entries: list(map(_SubstringMatcher, entries)),
        entries,
    )

    def find_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, matcher in enumerate(matchers()):
                substrs = matcher.find(
                    batch["word"]
                    .filter(batch[f"seen_{fold}"])
                    .to_numpy(zero_copy_only=False)
                )
                yield pa.record_batch(
                    {
                        "fold": np.full(len(substrs), fold),
                        "part": pa.array(substrs, pa.binary()),
                    }
                )

    seen = {
        f"seen_{fold}": col(f"docs_0_{fold}") + col(f"docs_1_{fold}") > 0
        for fold in range(len(entries))
    }
    matches = (
        vocabulary.withColumns(seen)
        .select("word", *seen)
        .mapInArrow(find_substrings, "fold long, part binary")
    )
    by_fold = [set() for _ in entries]
    for fold, substr in matches.distinct().collect():
        by_fold[fold].add(bytes(substr))
    return [
        b"\n".join(sorted(subs - {s[1:] for s in subs} - {s[:-1] for s in subs}))
        + b"\n"
        for subs in by_fold
    ]


class _SubstringMatcher:
    """Searches other words for substrings of dictionary entries that are long enough for Zstandard to match."""

    def __init__(self, entries: list[bytes]):
        self._own = {entry.strip() for entry in entries}
        self._automaton = ahocorasick.Automaton()
        for entry in entries:
            for start in range(len(entry)):
                for end in range(start + _SHORTEST_MATCH, len(entry) + 1):
                    self._automaton.add_word(
                        entry[start:end].decode("latin-1"), entry[start:end]
                    )
        self._automaton.make_automaton()

    def find(self, words: Iterable[bytes]) -> set[bytes]:
        text = b" %b " % b" ".join(word for word in words if word not in self._own)
        return (
            {substr for _, substr in self._automaton.iter(text.decode("latin-1"))}
            if len(self._automaton)
            else set()
        )


class _CompressionGainScorer:
    """Measures each window's compression gain by compressing it with both dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=_SHORTEST_MATCH,
            window_log=20,
            hash_log=16,
            chain_log=16,
            search_log=5,
            write_content_size=False,
        )
        self._compressors = []
        for content in dictionaries:
            dictionary = zstandard.ZstdCompressionDict(
                content + _PRIMER, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )

    def count_windows(self, text: bytes) -> np.ndarray:
        """Return the total window count, the count reaching each threshold, and each threshold's per-passage max."""
        words = _split_words(text)
        starts = range(0, len(words), WINDOW_WORDS)
        windows = [
            b" ".join([_PRIMER, *words[start : start + WINDOW_WORDS], _PRIMER])
            for start in starts
        ]
        non_toxic, toxic = (
            list_lengths(list(map(compressor.compress, windows)))
            for compressor in self._compressors
        )
        gains = np.append(np.zeros(PASSAGE_WINDOWS + 1, np.int64), non_toxic - toxic)
        cumulative_counts = (gains >= THRESHOLDS[:, None]).cumsum(axis=1)
        passage_counts = (
            cumulative_counts[:, PASSAGE_WINDOWS:]
            - cumulative_counts[:, :-PASSAGE_WINDOWS]
        )
        return np.concatenate(
            [[len(windows)], cumulative_counts[:, -1], passage_counts.max(axis=1)]
        )


def _window_counts(
    examples: DataFrame, fold_dicts: list[Dictionaries], fold_col: Column
) -> Column:
    scorers = once_per_worker(
        examples.sparkSession,
        lambda pairs: list(map(_CompressionGainScorer, pairs)),
        fold_dicts,
    )

    def count_windows(texts: list[bytes], folds: pa.Array) -> pa.Array:
        return pa.array(
            [
                scorers()[fold].count_windows(text)
                for text, fold in zip(texts, folds.to_pylist())
            ]
        )

    return map_texts(count_windows, pa.list_(pa.int64()), "text", fold_col)


def _build_features(counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept and two features per gain threshold.

    These are the square root of the fraction of windows reaching the threshold, and log1p of the highest
    count in any passage. The latter keeps a few toxic paragraphs from being diluted in a long text.
    """
    n_windows, (total_counts, max_passage_counts) = counts[:, :1], np.hsplit(
        counts[:, 1:], 2
    )
    return np.hstack(
        [
            np.ones(n_windows.shape),
            np.sqrt(total_counts / (n_windows + 1)),
            np.log1p(max_passage_counts),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method, reweighting classes to their true priors."""
    class_weights = (
        np.array([1 - toxic_prior, toxic_prior])
        * len(labels)
        / np.bincount(labels, minlength=2).clip(1)
    )
    weighted_features = features.T * class_weights[labels]
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (
            weighted_features * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, weighted_features @ (probs - labels) + _RIDGE * weights
        )
    return weights
