"""Parse a SentencePiece model file for its vocabulary, word boundary handling and id decoding."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from passagemill.llm.arrays import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    to_strings,
)

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_DUMMY_PREFIX, _SQUEEZE_SPACES = 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Appending this to a model file disables its normalizer: no character mapping, dummy prefix or
# removal of extra whitespace.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A parsed SentencePiece model.

    Word boundary markers are stored as plain spaces, both in pieces and in normalized text.
    """

    def __init__(self, model_file: bytes):
        self.model_file = model_file
        self.processor = SentencePieceProcessor(model_proto=model_file)
        entries = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _iter_protobuf_fields(model_file):
            if field_number == _PIECES:
                entries.append(dict(_iter_protobuf_fields(message)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))

        model_type = specs[_TRAINER].get(_MODEL_TYPE, _UNIGRAM)
        piece_types = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        self.merges_pairs = model_type == _BPE
        self.is_plain = (
            model_type in (_UNIGRAM, _BPE)
            and set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            and not specs[_TRAINER].get(_MARK_AS_SUFFIX)
        )
        normalizer = specs[_NORMALIZER]
        self.trims_start = normalizer.get(_DUMMY_PREFIX, 1) or normalizer.get(
            _SQUEEZE_SPACES, 1
        )
        self.unknown_id = self.processor.unk_id()

        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id, (entry, piece_type) in enumerate(zip(entries, piece_types)):
            piece = entry[_PIECE_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            if piece_type == _NORMAL:
                self.ids[piece] = piece_id
                (self.scores[piece],) = struct.unpack(
                    "<f", entry.get(_PIECE_SCORE, bytes(4))
                )
                surfaces.append(piece.encode())
            elif piece_type == _BYTE:
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                self.byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(self.processor.decode([piece_id]).encode())
        self.surfaces = pa.array(surfaces, pa.large_binary())

        self.is_seam = np.ones((256, 256), bool)
        self.is_seam[:, 0x80:0xC0] = False
        for prev_char, next_char in {
            pair for piece in self.ids for pair in pairwise(piece)
        }:
            self.is_seam[prev_char.encode()[-1], next_char.encode()[0]] = False
        if not self.byte_ids:
            # Without byte fallback, adjacent unknown characters share one id, so it is only safe
            # to split at a word boundary marker that is in the vocabulary.
            self.is_seam &= (np.arange(256) == ord(" ")) & (" " in self.ids)

    def mark(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalizer, which puts a boundary marker before every word."""
        normalized = map(self.processor.normalize, to_strings(texts))
        return pa.array(
            [text.replace(WORD_BOUNDARY_MARKER, " ") for text in normalized],
            pa.string(),
        )

    def find_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the split points in normalized text that no piece can span.

        These occur between words, and often within them.
        """
        byte_pairs = content.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        return self.is_seam.ravel().take(byte_pairs)

    def processor_for_marked_text(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file + _NO_NORMALIZER)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        content, offsets = from_binary(self.surfaces.take(ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        prefix = b" " if self.trims_start else b""
        raw_texts = as_binary(content, offsets[list_offsets]).to_pylist()
        texts = [
            raw_text.removeprefix(prefix).decode(errors="replace")
            for raw_text in raw_texts
        ]
        return pa.array(texts, pa.string())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
