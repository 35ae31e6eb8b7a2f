"""Load tokenizer files and build encoders: tokenizers for .json and sentencepiece for .model."""

import codecs
import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from passagemill.llm.piece_model import PieceModel
from passagemill.llm.segments import SegmentEncoder, no_cuts
from passagemill.llm.words import classify_bytes
from passagemill.sources.storage import join_path, read_bytes

_MAX_FILE_BYTES = 128 << 20
_SEGMENTS_PER_CALL = 2048

# UTF-8 lead bytes of non-ASCII whitespace characters, such as U+00A0 and U+2003.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# A run of Latin, Greek or Cyrillic letters, or of digits. Byte-level pre-tokenizers never split it.
_PLAIN_WORD = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+|[0-9]+)")


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, broadcast to executors so they need no local copy."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenizerFile":
        """Read from any ``folder`` accessible to Spark, defaulting to the local TOKENIZER_DIR."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        if folder is None:
            folder = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        content = read_bytes(spark, join_path(folder, name))
        if len(content) > _MAX_FILE_BYTES:
            raise ValueError(f"{name} is too large to broadcast")
        return cls(content, name.endswith(".model"))

    @property
    def version(self) -> str:
        """A digest of the file and the library version, which together determine the token ids."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


def library_encoder(
    content: bytes, is_sentencepiece: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from texts to token ids, without special tokens, truncation or padding."""
    return (
        _build_piece_encoder(content)
        if is_sentencepiece
        else _build_json_encoder(content)
    )


def _build_piece_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    model = PieceModel(content)
    if not (model.is_plain and model.merges_pairs):
        encode_raw = partial(model.processor.encode, num_threads=1)
        return SegmentEncoder(no_cuts, partial(_in_calls, encode_raw))
    encode_marked = partial(model.processor_for_marked_text().encode, num_threads=1)
    encoder = SegmentEncoder(model.find_cuts, partial(_in_calls, encode_marked))
    return lambda texts: encoder(model.mark(texts))


def _build_json_encoder(content: bytes) -> SegmentEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    splitter = _build_byte_level_splitter(json.loads(content))
    if splitter is no_cuts:
        return SegmentEncoder(no_cuts, partial(_in_calls, encode))
    tokenize_word = tokenizer.model.tokenize
    alphabet = _byte_alphabet()

    def encode_words(segments: list[str]) -> Iterator[list[int]]:
        """Encode segments, passing plain words directly to the model at a third of the cost."""
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, segments)))
        fallback_ids = _in_calls(
            encode, [seg for seg, is_plain in zip(segments, plain_mask) if not is_plain]
        )
        for segment, is_plain in zip(segments, plain_mask):
            if is_plain:
                byte_level_word, _ = codecs.charmap_decode(
                    segment.encode(), "strict", alphabet
                )
                yield [token.id for token in tokenize_word(byte_level_word)]
            else:
                yield next(fallback_ids)

    return SegmentEncoder(splitter, encode_words)


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    characters = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        char if char in characters else next(substitutes)
        for char in map(chr, range(0x100))
    )


def _in_calls(encode: Callable[[list[str]], Iterable], segments: list[str]) -> Iterator:
    for start in range(0, len(segments), _SEGMENTS_PER_CALL):
        yield from encode(segments[start : start + _SEGMENTS_PER_CALL])


def _build_byte_level_splitter(config: dict) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that finds where the standard byte-level pre-tokenizer always splits.

    Regardless of context, it splits between a letter and punctuation, before the last whitespace
    character preceding a visible character, and also after that whitespace unless it is a space.
    Characters used in added tokens are excluded. Nonstandard configurations get `no_cuts`.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_standard = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_bracketed, added_tokens))
    )
    if not is_standard:
        return no_cuts

    def build_lookup(members: Iterable[int], exclude: bytes = b"") -> bytes:
        included = set(members) - set(exclude)
        return bytes(byte in included for byte in range(256))

    letters = string.ascii_letters.encode()
    punctuation = string.punctuation.encode()
    reserved = (
        "".join(token["content"] for token in added_tokens)
        .encode()
        .translate(None, letters)
    )
    is_letter = build_lookup(letters)
    is_space = build_lookup(string.whitespace.encode())
    is_punctuation = build_lookup(punctuation, reserved)
    is_visible = build_lookup(
        [*range(0x21, 0x7F), *range(0xC2, 0xF5)], reserved + _UNICODE_SPACE_LEAD_BYTES
    )

    def find_split_points(content: np.ndarray) -> np.ndarray:
        before, after = content[:-1], content[1:]
        is_last_space = classify_bytes(before, is_space) & classify_bytes(
            after, is_visible
        )
        split_mask = np.zeros(len(content), bool)
        split_mask[1:] = classify_bytes(before, is_letter) & classify_bytes(
            after, is_punctuation
        )
        split_mask[1:] |= is_last_space & (before != ord(" "))
        split_mask[:-1] |= is_last_space
        return split_mask

    return find_split_points


def _is_bracketed(token: dict) -> bool:
    """Check that a token is one context-independent word starting with punctuation, like ``<|end|>``."""
    content = token["content"]
    depends_on_context = token["single_word"] or token["lstrip"] or token["rstrip"]
    is_one_word = content.split() == [content]
    return content[0] in string.punctuation and is_one_word and not depends_on_context
