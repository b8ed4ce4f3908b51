"""Cross-document line deduplication for boilerplate such as menus and licence notices. Uses only Spark built-ins."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from roadbeat.llm.frames import left_join_as_struct, temp_column_name
from roadbeat.operators.relational import evaluate_once, prepare_for_skew_join
from roadbeat.workspace import materialise


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. If a line has at least
    `min_chars` characters and appears in at least `min_docs` documents, every occurrence is dropped.
    With `keep_first`, the document with the smallest id retains its occurrences.

    A null text counts as one empty line and stays null. A document whose lines are all dropped is kept
    with empty text. Rows sharing an id count as one document, and each is rewritten. Rows with a null id
    keep all their lines and do not count towards `min_docs`. Empty input gives empty output.

    Duplicate detection shuffles only line digests, with map-side partial aggregation. Each full text,
    regardless of length, is shuffled once to join it with the line positions to drop.
    """
    joined, dropped_col = _with_dropped_line_positions(
        docs, min_docs, min_chars, keep_first
    )
    counts = {
        "n_lines": size(_lines()),
        "n_dropped": zeroifnull(array_size(col(dropped_col).positions)),
    }
    return _rebuild_text(
        joined.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        ),
        dropped_col,
    )


def without_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate lines as in `drop_repeated_lines`, without adding the count columns."""
    return _rebuild_text(
        *_with_dropped_line_positions(docs, min_docs, min_chars, keep_first)
    )


def _with_dropped_line_positions(
    docs: DataFrame, min_docs: int, min_chars: int, keep_first: bool
) -> tuple[DataFrame, str]:
    text_hash = xxhash64("text")
    lines = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        text_hash.alias("version"),
        posexplode(_lines()).alias("position", "line"),
    )
    stripped = btrim("line", lit(string.whitespace))
    hashed = materialise(
        lines.filter(length(stripped) >= min_chars).withColumn(
            "line", _line_digest(stripped)
        )
    )

    doc_frequencies = hashed.groupBy("line").agg(
        count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first")
    )
    duplicates = hashed.join(
        prepare_for_skew_join(doc_frequencies.filter(col("docs") >= min_docs)), "line"
    )
    if keep_first:
        duplicates = duplicates.filter(col("doc_id") != col("first"))
    dropped_positions = duplicates.groupBy("doc_id", "version").agg(
        collect_set("position").alias("positions")
    )
    return left_join_as_struct(
        docs, dropped_positions, doc_id=col("doc_id"), version=text_hash
    )


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _line_digest(line: Column) -> Column:
    """Return a 128-bit digest of `line`, ignoring ASCII case."""
    # `lower` is much faster than `translate` but also lowercases non-ASCII letters, so use it only for ASCII lines.
    is_ascii = length(line) == octet_length(line)
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower(line)).otherwise(translated)
    return unhex(substring(sha2(lowercased, 256), 1, 32))


def _rebuild_text(docs: DataFrame, dropped_col: str) -> DataFrame:
    """Rebuild `text`, omitting the lines at the positions listed in `dropped_col`."""
    lines_col = temp_column_name(docs, "lines")
    lines = col(lines_col)
    dropped = col(dropped_col).positions
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped),
        lambda position: lines[position],
    )
    text = when(dropped.isNull(), col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return (
        evaluate_once(docs, **{lines_col: when(dropped.isNotNull(), _lines())})
        .withColumn("text", text)
        .drop(lines_col, dropped_col)
    )
