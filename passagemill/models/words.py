"""Batch tokenization and word hashing for the local models."""

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


class Words(NamedTuple):
    """Parallel arrays holding the text index and hash of each word occurrence."""

    text_no: np.ndarray
    hash: np.ndarray


def spaced(text: str) -> bytes:
    """Return lowercased UTF-8 text, replacing all but Unicode letters and numbers with spaces."""
    lowered = text.lower()
    if not lowered.isascii():
        lowered = _NON_ASCII_SEPARATOR.sub(" ", lowered)
    return lowered.encode().translate(_ASCII_SEPARATORS_TO_SPACES)


def hashed_words(texts: list[str]) -> Words:
    """Tokenize the texts and hash each word to the first 32 bits of its MD5."""
    tokens = pc.ascii_split_whitespace(pa.array(map(spaced, texts), pa.large_string()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    digests = b"".join(
        [hashlib.md5(word, usedforsecurity=False).digest() for word in vocabulary]
    )
    hashes = np.frombuffer(digests, ">u4")[::4].astype(np.uint32)
    word_idx = encoded.indices.to_numpy()
    is_word = (vocabulary != b"")[word_idx]
    return Words(
        pc.list_parent_indices(tokens).to_numpy()[is_word], hashes[word_idx[is_word]]
    )
