import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from roadbeat.llm.scoring import score_texts
from roadbeat.llm.tallies import MOST_FREQUENT_KEYS
from tests.llm.corpus import collect_sorted_by_id, make_docs

TRAINING_TEXTS = [
    "the cat sat on the mat",
    "The  cat ate\tthe rat",
    "",
    "that cat that sat",
]
UNSEEN_TEXTS = ["the cat sat", "ÉQ zzz", None]


def binary_decisions(text, depth):
    """Yield (bit prefix within the byte, context bytes from most recent to oldest, bit) for each bit of a text."""
    data = b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def reference_ctw_probability(events):
    """Return the probability of (context, bit) events using the textbook context tree weighting recursion."""
    counts, kt_estimate = [0, 0], 1.0
    for _, bit in events:
        kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    preceding_bytes = {context[0] for context, _ in events}
    child_probabilities = (
        reference_ctw_probability(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in preceding_bytes
    )
    return (kt_estimate + math.prod(child_probabilities)) / 2


@pytest.mark.parametrize(
    ("depth", "most_frequent"), [(2, 3), (4, MOST_FREQUENT_KEYS), (6, 0)]
)
def test_scores_match_reference_implementation(spark, depth, most_frequent):
    docs = make_docs(spark, TRAINING_TEXTS + UNSEEN_TEXTS)
    rows = collect_sorted_by_id(
        score_texts(docs, col("doc_id") < len(TRAINING_TEXTS), depth, most_frequent)
    )
    training_decisions = [
        decision
        for text in TRAINING_TEXTS
        for decision in binary_decisions(text, depth)
    ]
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*text.lower().split(), None]
    )

    for row, text in zip(rows, TRAINING_TEXTS + UNSEEN_TEXTS, strict=True):
        score = 0
        for bit_prefix, context, bit in binary_decisions(text, depth):
            events = [
                event
                for training_prefix, *event in training_decisions
                if training_prefix == bit_prefix
            ]
            score += math.log10(
                reference_ctw_probability([*events, (context, bit)])
                / reference_ctw_probability(events)
            )
        assert row.score == pytest.approx(score)
        assert row.bits_per_byte * row.n_bytes == pytest.approx(-score / math.log10(2))

        token_counts = [
            counts[token] for token in [*(text or "").lower().split(), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        probabilities = [
            (count + 1) / (counts.total() + len(counts) + 1) for count in token_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(
        make_docs(spark, ["some text"]), lit(None).cast("boolean")
    ).collect()
    assert (row.bits_per_byte, row.base_score, row.n_known) == (pytest.approx(8), 0, 0)
