"""Five-stage pipeline that turns raw documents into training-ready token ids.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
the input columns. See each stage's operator for how it handles null, empty and very long texts, duplicate
rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from roadbeat.llm.bpe import encode_and_decode
from roadbeat.llm.decontamination import drop_contaminated
from roadbeat.llm.frames import temp_column_name
from roadbeat.llm.language import filter_by_language_score, train_language_model
from roadbeat.llm.lines import without_repeated_lines
from roadbeat.llm.minhash import drop_near_duplicates
from roadbeat.llm.queries import read_corpus_table
from roadbeat.llm.vocabulary import BYTE_BPE_RANKS, MULTILINGUAL_RANKS, tokenizer_file
from roadbeat.workspace import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language has a probability of 0.5 or less."""
    return filter_by_language_score(
        docs, train_language_model(docs, tokenizer_file(MULTILINGUAL_RANKS))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the first document that contains it, and recompute `n_chars`."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80 percent overlap of five-word shingles), keeping the first of each group."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`, which is true if the ids decode to the original text."""
    decoded = temp_column_name(docs, "decoded")
    encoded = encode_and_decode(docs, tokenizer_file(BYTE_BPE_RANKS), decoded)
    round_trip = col(decoded) == coalesce("text", lit(""))
    return encoded.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": round_trip}
    ).drop(decoded)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
