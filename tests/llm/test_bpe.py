import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.llm.bpe import (
    StreamDecoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from roadbeat.llm.transducer import MergeTransducer
from roadbeat.llm.vocabulary import (
    BYTE_BPE_RANKS,
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    read_ranks,
    sure_piece_starts,
    tokenizer_file,
)
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_docs

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoder(tokens, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS, MULTILINGUAL_RANKS])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    path = tokenizer_file(name)
    reference_encode = make_tiktoken_encoder(read_ranks(path))
    docs = make_docs(spark, EDGE_CASE_TEXTS, 1).sortWithinPartitions("doc_id")
    for result in (
        encode_and_decode(docs, path),
        decode_tokens(encode_texts(docs, path), path),
    ):
        for row, text in zip(
            collect_sorted_by_id(result), EDGE_CASE_TEXTS, strict=True
        ):
            assert (row.token_ids, row.decoded) == (
                reference_encode(text or ""),
                text or "",
            )


@pytest.mark.parametrize("most_moves", [50, 1_000_000])
def test_transducer_matches_tiktoken(tokens, most_moves):
    transducer = MergeTransducer(tokens, most_moves)
    reference_encode = make_tiktoken_encoder(tokens, r"(?s).+")

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.text() | st.text("aeinrst -=0é", max_size=200))
    def assert_matches_reference(piece):
        assert transducer.encode(piece.encode()) == reference_encode(piece)

    assert_matches_reference()


def test_state_count_is_bounded_for_long_repetitive_words(tokens):
    transducer = MergeTransducer(tokens)
    for piece in (b"a" * 100_000, b"-" * 100_000, b"banana" * 20_000):
        assert (
            b"".join(tokens[token_id] for token_id in transducer.encode(piece)) == piece
        )
    assert transducer.state_count < 1000


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("aZs'1,. \t\n\x1c\x85   　é—@{"))
def test_splitting_at_safe_boundaries_preserves_pretokenization(text):
    data = np.frombuffer(text.encode(), np.uint8)
    chunks = [
        chunk.tobytes().decode()
        for chunk in np.split(data, np.flatnonzero(sure_piece_starts(data)))
    ]
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    assert [piece for chunk in chunks for piece in pretokenize(chunk)] == pretokenize(
        text
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5")
    )
)
def test_decoder_matches_python_on_invalid_utf8(ids):
    decoder = StreamDecoder(BYTE_TOKENS)
    assert "".join(
        decoder.feed([token_id]) for token_id in ids
    ) + decoder.finish() == bytes(ids).decode(errors="replace")


def test_decoder_buffers_multibyte_character_until_complete():
    decoder = StreamDecoder(BYTE_TOKENS)
    assert [decoder.feed([byte]) for byte in "a🙂".encode()] == ["a", "", "", "", "🙂"]


def test_decodes_null_empty_and_invalid_token_ids(spark, tokens):
    lead, continuation, letter = (
        tokens.index(token) for token in (b"\xc3", b"\xa9", b"a")
    )
    id_lists = [
        None,
        [],
        [lead],
        [continuation],
        [lead, continuation, lead, letter],
        [None, -1, len(tokens)],
    ]
    df = make_df(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists))
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(
            decode_tokens(df, tokenizer_file(BYTE_BPE_RANKS))
        )
    ]
    assert decoded == ["", "", "�", "�", "é�a", "�" * 3]
