"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from roadbeat.operators.relational import top_per_group

_SAMPLE_HASH_BUCKETS = 1 << 52

# Cap the Bloom filter at this many 64-bit words (one per row) so that it can always be broadcast.
_BLOOM_FILTER_WORDS = 1 << 20


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any column with the same name."""
    struct_col = temp_column_name(df, "result")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def left_join_as_struct(
    left: DataFrame, right: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join `right` on `join_keys` as one struct column, null if unmatched. Return the result and the column name."""
    struct_col = temp_column_name(left, "finding")
    packed = right.select(F.struct("*").alias(struct_col))
    return (
        left.join(
            packed,
            [value == col(struct_col)[column] for column, value in join_keys.items()],
            "left",
        ),
        struct_col,
    )


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `doc_ids`.

    A fixed-size Bloom filter with one bit set per id drops most non-matching documents before their text
    is shuffled. An exact semi join follows, so a saturated filter affects only performance.
    """
    word_index = pmod(xxhash64("doc_id"), lit(_BLOOM_FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bloom = doc_ids.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    candidates = docs.join(
        broadcast(bloom),
        (word_index == bloom.word) & (bloom.bits.bitwiseAND(bit_mask) != 0),
        "left_semi",
    )
    return candidates.join(doc_ids, "doc_id", "left_semi")


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows per class in `label_col` by hashing `doc_id`. Smaller classes are kept in full.

    Large classes are downsampled map-side, so little more than the final sample is shuffled.
    """
    class_sizes = dict(df.groupBy(label_col).count().collect())
    if not class_sizes:
        return df
    class_size = map_from_arrays(
        lit(list(class_sizes)), lit(list(class_sizes.values()))
    )[col(label_col)]
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_BUCKETS))
    candidates = df.filter(
        hash_bucket / _SAMPLE_HASH_BUCKETS * class_size < 1.2 * limit + 20
    )
    return top_per_group(candidates, [label_col], [hash_bucket], limit).drop("position")
