"""Vocabulary files and pre-tokenization rules for public byte-level BPE tokenizers."""

import base64
import os
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Standard files: one vocabulary in both `tokenizers` and tiktoken rank format, plus multilingual ranks.
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that splits a text into pieces, which these tokenizers encode independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a rank file and return its tokens ordered by id. Each line contains a base64 token and its id."""
    lines = (line.split(b" ") for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError(f"the ids in {path} have gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def sure_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where UTF-8 text can be split without changing `SPLIT_PATTERN` matches.

    These are the last whitespace byte before a word, and a comma or full stop after a letter. The
    resulting chunks are short and repeat often, so their encodings can be cached.
    """
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    # Non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
    maybe_whitespace = (
        is_whitespace | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = is_whitespace[:-1] & ~maybe_whitespace[1:]
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return is_start
