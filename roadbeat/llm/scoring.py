"""Likelihood scoring with a language model trained on the corpus, to detect low-quality texts and outliers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from roadbeat.llm.arrays import to_binary_array, list_lengths, lengths_to_offsets
from roadbeat.llm.context_tree import DEPTHS, extract_byte_ngrams, with_code_lengths
from roadbeat.llm.tallies import (
    MOST_FREQUENT_KEYS,
    KeyExtractor,
    count_keys,
    with_value_sums,
)
from roadbeat.workspace import materialise

# Terminates every text and pads the context before its first byte. Never occurs inside a word.
END_OF_TEXT = b"\n"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    max_broadcast_keys: int = MOST_FREQUENT_KEYS,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and replace `text` with score columns for every row.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token.
    The model applies context-tree weighting with a `depth`-byte context to the words joined by single spaces.

    - `score` is the text's log10 probability under the model; `bits_per_byte` is its code length divided by `n_bytes`.
    - `base_score` is the log10 probability under a baseline unigram token model with add-one smoothing.
    - `n_tokens` counts the text's tokens, `n_known` those seen in training, and `train_tokens` all training tokens.

    A null or empty text has only the end-of-text token. Texts are never truncated, and ids are not used.
    Duplicate rows are each counted and scored. Rows where `is_training` is null are scored but not trained on.
    Without training data, each byte costs 8 bits. Empty input produces empty output.
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    token_extractor = KeyExtractor(pa.binary(), _tokens)
    ngram_extractor = KeyExtractor(
        pa.int64(), lambda texts: _extract_ngrams(texts, depth)
    )

    token_counts = count_keys(docs, token_extractor, is_training)
    n_train_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("seen")), count_if(col("seen") > 0)
    ).first()
    baseline = token_counts.select(
        "key",
        "occurs",
        lit(1).alias("n_tokens"),
        (col("seen") > 0).cast("int").alias("n_known"),
        log10((col("seen") + 1) / (n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    code_lengths = materialise(
        with_code_lengths(count_keys(docs, ngram_extractor, is_training), depth)
    )
    model = code_lengths.withColumns(
        {"score": col("bits") * -math.log10(2), "n_bytes": lit(1)}
    ).drop("bits")

    scored = with_value_sums(
        docs, {token_extractor: baseline, ngram_extractor: model}, max_broadcast_keys
    )
    return scored.withColumns(
        {
            **{
                name: col(name).cast("long")
                for name in ("n_tokens", "n_known", "n_bytes")
            },
            "train_tokens": lit(n_train_tokens).cast("long"),
            "bits_per_byte": col("score") / -math.log10(2) / col("n_bytes"),
        }
    )


def _normalise_text(text: bytes) -> bytes:
    return b" ".join(text.lower().split()) + END_OF_TEXT


def _extract_ngrams(texts: list[bytes], depth: int) -> tuple[pa.Array, np.ndarray]:
    ngrams, lengths = extract_byte_ngrams(
        list(map(_normalise_text, texts)), depth, END_OF_TEXT
    )
    return pa.array(ngrams), lengths


def _tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens, including each text's end-of-text token, and the token count per text.

    Operates on the raw bytes to avoid creating a Python object per token.
    """
    suffix = b" " + END_OF_TEXT + b" "
    data = np.frombuffer(b"".join(text + suffix for text in texts).lower(), np.uint8)
    eot_positions = lengths_to_offsets(list_lengths(texts) + len(suffix))[1:] - 2
    in_token = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    in_token[eot_positions] = True
    starts, stops = np.flatnonzero(np.diff(in_token, prepend=False)).reshape(-1, 2).T
    return to_binary_array(data[in_token], lengths_to_offsets(stops - starts)), np.diff(
        np.searchsorted(starts, eot_positions), prepend=-1
    )
