"""Queries that run each corpus operator on a data directory and return one row of metrics and digests per document.

The directory contains `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`. Models are
trained on a subset of the documents; `held_out` flags the rest, which can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from roadbeat.llm.bpe import encode_and_decode
from roadbeat.llm.decontamination import find_benchmark_passages
from roadbeat.llm.grid_order import similar_vector_groups
from roadbeat.llm.language import identify_language, train_language_model
from roadbeat.llm.lines import drop_repeated_lines
from roadbeat.llm.minhash import near_duplicate_groups
from roadbeat.llm.scoring import score_texts
from roadbeat.llm.substrings import remove_repeated_passages
from roadbeat.llm.token_files import read_token_files, write_token_files
from roadbeat.llm.toxicity import score_toxicity, train_toxicity_model
from roadbeat.llm.vocabulary import (
    BYTE_BPE,
    BYTE_BPE_RANKS,
    MULTILINGUAL_RANKS,
    tokenizer_file,
)
from roadbeat.workspace import create_work_folder

END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on the labels of four of five folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.95 and flag the one to keep in each group."""
    groups = similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on 4-word shingles and flag the one to keep per group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, min_percent=80
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        _read_texts(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, training on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_language_model(
        docs.filter(~held_out), tokenizer_file(MULTILINGUAL_RANKS)
    )
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the word 13-grams that occur in an earlier document."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(
        _read_texts(spark, data_dir), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, training on six of seven folds."""
    held_out = _in_fold(2, of=7)
    return score_texts(_read_texts(spark, data_dir), ~held_out).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), tokenizer_file(BYTE_BPE_RANKS)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after dropping lines of at least 10 characters that occur in an earlier document."""
    deduplicated = drop_repeated_lines(
        _read_texts(spark, data_dir), min_docs=2, min_chars=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to bit-packed files, then read them back and summarise each document."""
    token_dir = output_dir or create_work_folder(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        token_dir,
        tokenizer_file(BYTE_BPE),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_files(spark, token_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
