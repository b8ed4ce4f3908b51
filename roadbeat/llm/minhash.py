"""Near-duplicate document clustering with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature per document using one-permutation hashing with optimal densification, and hash
   each band to an LSH bucket. Documents with identical shingle sets are collapsed to one representative.
2. Turn each bucket into a star graph, with edges from its smallest id (the centre) to its other members
   (the leaves). This limits a document to one candidate per band, regardless of bucket size.
3. Verify each candidate edge against the full shingle sets, then compute connected components.
4. Two leaves may be similar to each other but not to their centre, so stars whose leaves still span several
   components are resolved exactly. Leaves with too many unique shingles are pruned. Of the rest, those
   outside the largest component are compared with all remaining leaves of the star, in blocks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roadbeat.llm.arrays import (
    combine_hashes,
    hash_words,
    list_lengths,
    lengths_to_offsets,
    run_starts,
    splitmix64,
    sliding_windows,
)
from roadbeat.llm.clusters import connected_components, with_component_id
from roadbeat.llm.frames import left_join_as_struct, filter_by_doc_ids
from roadbeat.llm.tasks import map_texts, utf8
from roadbeat.operators.relational import prepare_for_skew_join, with_group_totals
from roadbeat.workspace import materialise

# Target number of shingles on each side of a leaf comparison block.
BLOCK_SHINGLES = 200_000

_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("content", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)
_EDGE_SCHEMA = "src long, dst long"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_bins: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the group) for each row of `docs`.

    Each document is represented by its set of `shingle_words`-word shingles, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter text yields one shingle. Two documents are linked if they share
    an LSH bucket and have a Jaccard similarity of at least `min_percent` percent. With the default bands, the
    false negative rate is three in a million at exactly 80 percent, and far lower for more similar pairs.

    Texts are never truncated. A null or blank text has no shingles and forms a singleton group.
    Rows with the same id belong to the same group. A row with a null id is never linked and gets a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = map_texts(
        lambda block: _compute_sketches(block, shingle_words, bands, band_bins),
        _SKETCH_TYPE,
        "text",
    )
    sketches = materialise(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representatives = (
        sketches.where(is_linkable)
        .groupBy("content", "buckets")
        .agg(F.min("doc_id").alias("original"))
    )
    representatives = materialise(representatives)

    star_edges = materialise(_candidate_star_edges(representatives))
    candidate_ids = star_edges.select(
        explode(array("centre", "leaf")).alias("doc_id")
    ).distinct()
    candidates = materialise(filter_by_doc_ids(texts, candidate_ids).distinct())
    components = connected_components(
        _verify_candidates(star_edges, candidates, shingle_words, min_percent)
    )
    unresolved = _unresolved_leaves(
        with_component_id(star_edges, "leaf", components),
        candidates,
        shingle_words,
        min_percent,
    )
    leaf_edges = _links_between_leaves(unresolved, min_percent, block_shingles)

    labelled = with_component_id(representatives, "original", components).select(
        "content", col("component_id").alias("group")
    )
    labelled = with_component_id(
        labelled, "group", connected_components(leaf_edges)
    ).select("content", "component_id")
    singletons = sketches.where(~is_linkable).select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    return (
        sketches.where(is_linkable)
        .join(labelled, "content")
        .select(*singletons.columns)
        .union(singletons)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep only the document with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    duplicate_ids = groups.where(col("doc_id") != col("component_id")).select("doc_id")
    joined, match_col = left_join_as_struct(
        docs.where(col("doc_id").isNotNull()), duplicate_ids, doc_id=col("doc_id")
    )
    deduplicated = (
        joined.where(col(match_col).isNull())
        .drop(match_col)
        .dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles, in ascending order."""
    words = text.lower().split()
    padding = [b""] * (shingle_words - len(words)) if words else []
    hashes = np.sort(
        combine_hashes(sliding_windows(hash_words([words, padding]), shingle_words))
    )
    return hashes[run_starts(hashes)]


def minhash_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one signature row per `shingle_set`.

    The probability that two signatures agree in a bin equals the Jaccard similarity of their sets.
    The hash range is split into equal bins, each keeping its minimum hash. Densification fills an empty bin
    from the first non-empty bin in its own random probe sequence, which is the same for all documents.
    """
    hashes = np.concatenate(shingle_sets)
    flat_idx = np.repeat(
        np.arange(len(shingle_sets)) * n_bins, list_lengths(shingle_sets)
    ) + ((hashes >> 32) * n_bins >> 32).astype(np.int64)
    min_idx = run_starts(flat_idx)
    signatures = np.zeros((len(shingle_sets), n_bins), np.uint64)
    is_filled = np.zeros((len(shingle_sets), n_bins), bool)
    signatures.flat[flat_idx[min_idx]], is_filled.flat[flat_idx[min_idx]] = (
        hashes[min_idx],
        True,
    )

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe_bins in np.argsort(
        splitmix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        ),
        axis=0,
    ):
        is_hit = is_filled[rows, probe_bins[empty_bins]]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], probe_bins[empty_bins[is_hit]]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures


def _compute_sketches(
    texts: list[bytes], shingle_words: int, bands: int, band_bins: int
) -> pa.Array:
    shingle_sets = [shingle_set(text, shingle_words) for text in texts]
    banded = minhash_signatures(shingle_sets, bands * band_bins).reshape(
        len(shingle_sets), bands, band_bins
    )
    buckets = combine_hashes(
        [*np.moveaxis(banded, 2, 0), np.arange(bands, dtype=np.uint64)]
    ).view(np.int64)
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
    return pa.StructArray.from_arrays(
        [list_lengths(shingle_sets), digests, pa.array(list(buckets))],
        type=_SKETCH_TYPE,
    )


def _candidate_star_edges(representatives: DataFrame) -> DataFrame:
    members = representatives.select(
        col("original").alias("leaf"), explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.min("leaf").alias("centre"), count("*").alias("size")
    )
    edges = members.join(
        prepare_for_skew_join(centres.where(col("size") > 1)), "bucket"
    )
    return edges.where(col("leaf") != col("centre")).select("centre", "leaf").distinct()


def _meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, min_percent: int
) -> np.ndarray | bool:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _verify_candidates(
    star_edges: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_centre_text = centre_shingles = None
        for batch in batches:
            is_similar = []
            for centre_text, leaf_text in zip(batch["centre_text"], batch["leaf_text"]):
                if centre_text.as_py() != cached_centre_text:
                    cached_centre_text = centre_text.as_py()
                    centre_shingles = shingle_set(cached_centre_text, shingle_words)
                leaf_shingles = shingle_set(leaf_text.as_py(), shingle_words)
                overlap = len(
                    np.intersect1d(centre_shingles, leaf_shingles, assume_unique=True)
                )
                is_similar.append(
                    overlap > 0
                    and _meets_jaccard_threshold(
                        overlap, len(centre_shingles) + len(leaf_shingles), min_percent
                    )
                )
            yield batch.select(["src", "dst"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = star_edges
    for endpoint in ("leaf", "centre"):
        pairs = pairs.join(
            texts.select(
                col("doc_id").alias(endpoint), utf8("text").alias(f"{endpoint}_text")
            ),
            endpoint,
        )
    return pairs.withColumnsRenamed({"centre": "src", "leaf": "dst"}).mapInArrow(
        filter_similar_pairs, _EDGE_SCHEMA
    )


def _unresolved_leaves(
    leaves: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the leaves, with their `shingles`, that could match a leaf of the same star in another component.

    A shingle unique to one text lowers the similarity of every pair containing that text. The resulting upper
    bound prunes any number of pages generated from the same template without pairwise comparisons.
    """
    star_flags = leaves.groupBy("centre").agg(
        (F.min("component_id") != F.max("component_id")).alias("is_divided")
    )
    leaves = materialise(
        leaves.join(
            prepare_for_skew_join(star_flags.where("is_divided")), "centre", "left_semi"
        )
    )

    def compute_shingle_sets(block: list[bytes]) -> pa.Array:
        return pa.array(
            [shingle_set(text, shingle_words).view(np.int64) for text in block],
            pa.list_(pa.int64()),
        )

    texts = texts.withColumnRenamed("doc_id", "leaf").join(leaves, "leaf", "left_semi")
    shingles = map_texts(compute_shingle_sets, pa.list_(pa.int64()), "text").alias(
        "shingles"
    )
    shingle_sets = materialise(
        texts.select("leaf", xxhash64("text").alias("owner"), shingles)
    )
    by_shingle = shingle_sets.select(
        "owner", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("owner").alias("owner"), count("*").alias("holders")
    ).where(col("holders") == 1)
    unique_counts = materialise(
        unique_shingles.groupBy("owner").agg(count("*").alias("own"))
    )

    leaf_sizes = (
        shingle_sets.select("leaf", "owner", size("shingles").alias("size"))
        .join(unique_counts, "owner", "left")
        .fillna(0)
    )
    leaf_stats = with_group_totals(
        leaves.join(leaf_sizes, "leaf"), ["centre"], least_own=F.min("own")
    )
    can_meet_threshold = 100 * (col("size") - col("own")) >= min_percent * (
        col("size") + col("least_own")
    )
    candidates = materialise(leaf_stats.where(can_meet_threshold & (col("size") > 0)))
    return candidates.join(shingle_sets, ["leaf", "owner"]).select(
        "centre", "leaf", "component_id", "size", "shingles"
    )


def _links_between_leaves(
    leaves: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return edges connecting the components of similar leaves within each star."""
    component_sizes = leaves.groupBy("centre", "component_id").agg(
        F.sum("size").alias("size")
    )
    block_counts = (
        component_sizes.groupBy("centre")
        .agg(
            F.max(struct("size", "component_id")).component_id.alias("largest"),
            ceil((F.sum("size") - F.max("size")) / block_shingles).alias(
                "stray_blocks"
            ),
            ceil(F.sum("size") / block_shingles).alias("blocks"),
        )
        .where(col("stray_blocks") > 0)
    )

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("leaf"), col(count_col))

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    is_unmatched = col("component_id") != col("largest")
    target_pairs = transform(
        list_blocks("stray_blocks"), lambda block: array(block, assign_block("blocks"))
    )
    probe_pairs = transform(
        list_blocks("blocks"), lambda block: array(assign_block("stray_blocks"), block)
    )
    block_pairs = when(is_unmatched, array_union(target_pairs, probe_pairs)).otherwise(
        target_pairs
    )
    replicated = leaves.join(prepare_for_skew_join(block_counts), "centre").withColumn(
        "meeting", explode(block_pairs)
    )
    replicated = replicated.select(
        "centre",
        "meeting",
        "component_id",
        "shingles",
        (is_unmatched & (col("meeting")[0] == assign_block("stray_blocks"))).alias(
            "is_stray"
        ),
    )
    # Repartition explicitly; otherwise all block pairs of a star would stay in the task that joined it.
    blocks = replicated.repartition("centre", "meeting").groupBy("centre", "meeting")
    return blocks.applyInArrow(
        lambda block: _link_unmatched_leaves(block, min_percent), _EDGE_SCHEMA
    )


def _link_unmatched_leaves(block: pa.Table, min_percent: int) -> pa.Table:
    """Compare each unmatched (`is_stray`) leaf with all leaves in the block. Emit only edges that merge components."""
    shingle_sets = block["shingles"].combine_chunks()
    component_ids = block["component_id"].to_numpy().copy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    (shingle_codes, distinct_shingles), offsets = pd.factorize(
        shingle_sets.flatten().to_numpy()
    ), lengths_to_offsets(sizes)
    edges = []
    for leaf_idx in np.flatnonzero(block["is_stray"]):
        in_leaf = np.zeros(len(distinct_shingles), bool)
        in_leaf[shingle_codes[offsets[leaf_idx] : offsets[leaf_idx + 1]]] = True
        overlaps = np.diff(lengths_to_offsets(in_leaf[shingle_codes])[offsets])
        matched_ids = set(
            component_ids[
                _meets_jaccard_threshold(overlaps, sizes + sizes[leaf_idx], min_percent)
            ].tolist()
        ) - {component_ids[leaf_idx]}
        edges += [(component_ids[leaf_idx], matched_id) for matched_id in matched_ids]
        component_ids[np.isin(component_ids, list(matched_ids))] = component_ids[
            leaf_idx
        ]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})
