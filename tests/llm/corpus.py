"""Small synthetic corpora for the tests."""

import random

from tests.frames import make_df

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "nu", "re", "so", "ti", "va")
):
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text, seed, num_changes):
    """Return a near-duplicate of `text` with `num_changes` words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "12 345 !?",
    "Ünï çödé İstanbul ΣΟΦΟΣ 日本語のテキスト 🙂🙂 é",
    "no break and\u0085other　spaces \x1c \x00 stay",
    "it's  they'RE   we'll ,so. <|endoftext|> a.\n\n b \n",
    "loop " * 300,
    "a" * 5000,
    generate_text(0, 30_000),
]


def make_docs(spark, texts, num_partitions=3):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows and sort them by `id_col`."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def reference_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
