"""Bit-packed binary files of token ids, with random access for training jobs.

A directory contains shards, range-partitioned by ascending `doc_id`, and a Parquet table `manifest` that
lists each shard with its global token offset. The shard layout is as follows, all little-endian:

    blocks          `block_ids` ids per block, `bits` bits per id, least significant bit first
    block offsets   int64: the byte offset of each block, followed by the end of the last block
    doc ids         int64, followed by a null mask with one byte per id (1 means null)
    doc offsets     int64: the token offset of each document within the shard, followed by the total
    trailer         the magic bytes, bits, block_ids, the number of blocks, the number of documents

Shard file names include the task attempt id. A shard becomes visible only through the manifest, which
Spark commits at the end, so orphaned files from a lost executor are never read.
"""

import json
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, zeroifnull
from tokenizers import Tokenizer

from roadbeat.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from roadbeat.llm.tasks import ChunkCache, once_per_worker, iter_text_blocks, utf8
from roadbeat.llm.vocabulary import sure_piece_starts
from roadbeat.session import shuffle_partition_count
from roadbeat.sources.filesystem import Location

BLOCK_IDS = 4096

_MAGIC = b"BITPACK1"
_TRAILER_FORMAT = "<8sIIQQ"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MANIFEST_SCHEMA = "shard int, file string, n_docs long, n_tokens long"

# At any bit width, 64 ids fill a whole number of 64-bit words.
_LANES = 64

_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str | Path, eos_id: int
) -> None:
    """Tokenize each `text` with a `tokenizers` file, append `eos_id`, and write shards sorted by `doc_id`.

    No special tokens are added. Ids use the minimum bit width that fits the vocabulary. `folder` must not
    already contain token files, and must be on a filesystem that pyarrow can open from every executor.

    A null or empty text is stored as just `eos_id`, and a text never spans shards. Duplicate rows are
    kept; ties on `doc_id` are ordered by text and null ids sort first. Other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = max(
        eos_id, *Tokenizer.from_str(definition).get_vocab().values(), 1
    ).bit_length()
    get_encoder = once_per_worker(spark, _make_encoder, definition)
    uri = Location(spark, folder).uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, writer = TaskContext.get(), None
        filename = f"shard-{context.partitionId():06}-{context.taskAttemptId()}.tokens"
        for batch in batches:
            writer = writer or _ShardWriter(f"{uri}/{filename}", bits)
            for row_slice, texts in iter_text_blocks(batch["text"]):
                data, offsets = get_encoder()(texts)
                ids = np.insert(data.view(np.uint32), offsets[1:] // 4, eos_id)
                writer.add(batch["doc_id"][row_slice], np.diff(offsets) // 4 + 1, ids)
        if writer:
            n_docs, n_tokens = writer.close()
            shard_id = pa.array([context.partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "shard": shard_id,
                    "file": [filename],
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    ordered = texts.repartitionByRange(
        "doc_id", substring("text", 1, 16)
    ).sortWithinPartitions("doc_id", "text")
    # Each task emits at most one row, so the unpartitioned window for the running total is cheap.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = ordered.mapInArrow(write_shard, _MANIFEST_SCHEMA)
    shards.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding))
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array, or a binary value of little-endian 32-bit integers if `as_bytes` is set.
    """
    uri = Location(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            with TokenShard(f"{uri}/{manifest_entry['file']}") as shard:
                lengths = np.diff(shard.doc_offsets)
                for row_slice in slice_by_size(lengths, _IDS_PER_READ):
                    ids = shard.read(
                        shard.doc_offsets[row_slice.start],
                        shard.doc_offsets[row_slice.stop],
                    ).astype("<i4")
                    offsets = lengths_to_offsets(lengths[row_slice])
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[row_slice],
                            "start": manifest_entry["start"]
                            + shard.doc_offsets[row_slice],
                            "n_tokens": lengths[row_slice],
                            "token_ids": (
                                to_binary_array(ids, 4 * offsets)
                                if as_bytes
                                else to_list_array(ids, offsets)
                            ),
                        }
                    )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(shuffle_partition_count(spark)).mapInArrow(
        read_shards, schema
    )


class TokenShard:
    """Random-access reader for the shard at a path or URI. Reads only the requested blocks."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        index_end = self._file.size() - _TRAILER_BYTES
        trailer = self._file.read_at(_TRAILER_BYTES, max(0, index_end))
        if index_end < 0 or not trailer.startswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token shard")
        _, self.bits, self._block_ids, n_blocks, n_docs = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        offsets = lengths_to_offsets(
            np.array([8 * (n_blocks + 1), 8 * n_docs, n_docs, 8 * (n_docs + 1)])
        )
        index = np.frombuffer(
            self._file.read_at(offsets[-1], index_end - offsets[-1]), np.uint8
        )
        block_offsets, doc_ids, is_null, doc_offsets = (
            part.copy() for part in np.split(index, offsets[1:-1])
        )
        self._block_offsets = block_offsets.view("<i8")
        self.doc_offsets = doc_offsets.view("<i8")
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=is_null.view(bool))

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range [`start`, `stop`), which may span documents."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(
                f"ids {start} to {stop} are not among the {self.doc_offsets[-1]} of this shard"
            )
        first_block, offset = divmod(start, self._block_ids)
        begin, end = self._block_offsets[[first_block, -(-stop // self._block_ids)]]
        return unpack_ids(self._file.read_at(end - begin, begin), self.bits)[
            offset : offset + stop - start
        ]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack `ids` using `bits` bits each, zero-padded to a multiple of 64 ids."""
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.copy().tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_ids`, including its padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_LANES, words.shape[1]), np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class _ShardWriter:
    """Writes each block as soon as it is full, and writes the index on close."""

    def __init__(self, uri: str, bits: int):
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path.rpartition("/")[0])
        self._file = fs.open_output_stream(path)
        self._bits = bits
        self._waiting = np.zeros(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        # Copy the doc ids, because an Arrow slice would keep its entire batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._file.write(pack_ids(full_blocks, self._bits))

    def close(self) -> tuple[int, int]:
        self._file.write(pack_ids(self._waiting, self._bits))
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        block_starts = np.arange(0, self._file.tell(), BLOCK_IDS * self._bits // 8)
        self._file.write(
            np.append(block_starts, self._file.tell()).astype("<i8").tobytes()
        )
        self._file.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._file.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._file.write(doc_offsets.astype("<i8").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT,
                _MAGIC,
                self._bits,
                BLOCK_IDS,
                len(block_starts),
                len(doc_ids),
            )
        )
        self._file.close()
        return len(doc_ids), int(doc_offsets[-1])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to (filesystem, path). Hadoop's s3a and s3n, unsupported by pyarrow, map to s3."""
    return FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", uri)
        if urlsplit(uri).scheme
        else os.path.abspath(uri)
    )


def _make_encoder(definition: str) -> ChunkCache:
    """Build an encoder from texts to 32-bit token ids, caching per word when that does not affect the output."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(chunks), 1024):
            texts = [
                chunk.decode(errors="replace") for chunk in chunks[start : start + 1024]
            ]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded += [
                struct.pack(f"{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]
        return encoded

    if _supports_chunked_encoding(json.loads(definition)):
        return ChunkCache(sure_piece_starts, encode)
    return ChunkCache(lambda data: np.zeros(len(data), bool), encode)


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return whether splitting at `sure_piece_starts` yields the same tokens as encoding the whole text."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_by_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsafe_tokens = [
        token
        for token in definition["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\n\v\f\r,.")
    ]
    return splits_by_regex and not (
        pre_tokenizer["add_prefix_space"] or definition["normalizer"] or unsafe_tokens
    )
