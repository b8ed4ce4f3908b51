"""Byte-level BPE, using a finite-state transducer to encode and a UTF-8 state machine to decode.

Token ids match those of tiktoken for the same rank file. No shuffle is required.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadbeat.llm.arrays import (
    to_binary_array,
    binary_buffers,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from roadbeat.llm.frames import with_struct_fields
from roadbeat.llm.tasks import ChunkCache, map_texts, once_per_worker
from roadbeat.llm.transducer import MergeTransducer
from roadbeat.llm.vocabulary import SPLIT_PATTERN, read_ranks, sure_piece_starts

_TOKEN_IDS = pa.list_(pa.int32())

_IDS_PER_BLOCK = 1 << 20
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Valid UTF-8 second-byte ranges for these lead bytes. All other continuation bytes range from 80 to BF.
_SECOND_BYTES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}
_CONTINUATION_BYTES = (0x80, 0xBF)


def encode_texts(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Tokenise `text` into a `token_ids` column using the given rank file. Special tokens are not recognised.

    Null or empty text yields an empty list. Runtime is linear in text length, even for a single long
    word. Rows are encoded independently, regardless of their id, and empty input yields empty output.
    """
    get_encoder = once_per_worker(
        docs.sparkSession, _make_encoder, read_ranks(ranks_path)
    )
    return docs.withColumn(
        "token_ids", map_texts(lambda texts: get_encoder()(texts), _TOKEN_IDS, "text")
    )


def decode_tokens(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    Null lists are treated as empty. Null ids, unknown ids and invalid UTF-8 sequences each become U+FFFD.
    """
    get_decoder = once_per_worker(
        df.sparkSession, _BatchDecoder, read_ranks(ranks_path)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BLOCK
            ):
                yield get_decoder()(id_lists[block])

    return df.withColumn("decoded", decode("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks_path: str | Path, decoded_col: str = "decoded"
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in a single Python UDF, writing the decoded text to `decoded_col`."""
    tokens = read_ranks(ranks_path)
    result_type = pa.struct([("token_ids", _TOKEN_IDS), (decoded_col, pa.string())])
    get_codec = once_per_worker(
        docs.sparkSession,
        lambda tokens: (_make_encoder(tokens), _BatchDecoder(tokens)),
        tokens,
    )

    def round_trip(texts: list[bytes]) -> pa.Array:
        encode, decode = get_codec()
        token_ids = encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, decode(token_ids)], type=result_type
        )

    return with_struct_fields(docs, map_texts(round_trip, result_type, "text"))


def _make_encoder(tokens: list[bytes]) -> Callable[[list[bytes]], pa.ListArray]:
    transducer = MergeTransducer(tokens)
    pretokenise = regex.compile(SPLIT_PATTERN).findall

    def encode_chunk(chunk: bytes) -> bytes:
        ids = []
        for piece in pretokenise(chunk.decode(errors="replace")):
            ids += transducer.encode(piece.encode())
        return struct.pack(f"{len(ids)}i", *ids)

    cache = ChunkCache(
        sure_piece_starts, lambda chunks: list(map(encode_chunk, chunks))
    )

    def encode(texts: list[bytes]) -> pa.ListArray:
        data, offsets = cache(texts)
        return to_list_array(data.view(np.int32), offsets // 4)

    return encode


class StreamDecoder:
    """Incremental token decoder. A token may end mid-character, so incomplete UTF-8 sequences are buffered."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._begun = bytearray()
        self._missing = 0
        self._allowed = _CONTINUATION_BYTES

    def feed(self, ids: Iterable[int]) -> str:
        """Consume token ids and return the characters they complete."""
        output = bytearray()
        for token_id in ids:
            for byte in (
                self._tokens[token_id]
                if 0 <= token_id < len(self._tokens)
                else _REPLACEMENT
            ):
                self._step(byte, output)
        return output.decode()

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete character becomes U+FFFD."""
        missing_bytes, self._missing = self._missing, 0
        return _REPLACEMENT.decode() if missing_bytes else ""

    def _step(self, byte: int, output: bytearray) -> None:
        if self._missing and self._allowed[0] <= byte <= self._allowed[1]:
            self._begun.append(byte)
            self._missing, self._allowed = self._missing - 1, _CONTINUATION_BYTES
            if not self._missing:
                output += self._begun
            return
        output += self.finish().encode()
        if byte < 0x80:
            output.append(byte)
        elif 0xC2 <= byte <= 0xF4:
            self._begun = bytearray([byte])
            self._missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            self._allowed = _SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
        else:
            output += _REPLACEMENT


class _BatchDecoder:
    """Vectorised decoder for batches of token id lists.

    Tokens that are valid UTF-8 on their own leave no decoder state, so they are copied directly. Only
    runs of partial tokens go through the state machine.
    """

    def __init__(self, tokens: list[bytes]):
        self._machine = StreamDecoder(tokens)
        self._unknown = len(tokens)
        token_bytes = [*tokens, _REPLACEMENT]
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self._is_partial = np.array(
            [
                not token or token.decode(errors="ignore").encode() != token
                for token in token_bytes
            ]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)

        partial_positions = np.flatnonzero(self._is_partial[ids])
        starts = np.flatnonzero(
            (np.diff(partial_positions, prepend=-2) > 1)
            | np.isin(partial_positions, offsets)
        )
        partial_ids = ids[partial_positions].tolist()
        bounds = [*starts.tolist(), len(partial_positions)]
        runs: dict[tuple[int, ...], int] = {}
        run_ids = [
            runs.setdefault(tuple(partial_ids[start:end]), len(runs))
            for start, end in zip(bounds, bounds[1:])
        ]
        decoded_runs = pa.array(
            [self._machine.feed(run) + self._machine.finish() for run in runs],
            pa.binary(),
        )

        # Map the first token of each run to the run's decoded text, and the rest to the empty string.
        ids[partial_positions] = len(self._spellings) - 1
        ids[partial_positions[starts]] = len(self._spellings) + np.array(
            run_ids, np.int64
        )
        data, token_offsets = binary_buffers(
            pa.concat_arrays([self._spellings, decoded_runs]).take(ids)
        )
        return to_binary_array(data, token_offsets[offsets]).view(pa.string())
