import os
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from passagemill.llm.segments import SegmentEncoder
from passagemill.llm.tokenizer_files import library_encoder

FRAGMENTS = [
    *"   \n\n\r\t\x1c\x85\xa0\u2003.,'|<1é▁🎮s",
    "the",
    "'ll",
    "<|endoftext|>",
    "</s>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
TEXTS = st.lists(st.text() | EDGE_CASE_TEXT, min_size=1, max_size=6)
# Words that share a long prefix or differ only by trailing null bytes.
SIMILAR_TEXTS = st.lists(st.sampled_from([*"  ab\0é", "a" * 29]), max_size=12).map(
    "".join
)

get_cached_encoder = cache(library_encoder)


@cache
def json_library(name):
    content = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    return content, Tokenizer.from_buffer(content)


@cache
def piece_library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_segment_encoding_matches_full_text_encoding(name, texts):
    content, tokenizer = json_library(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert get_cached_encoder(content, False)(pa.array(texts)).to_pylist() == expected


def test_token_ids_are_independent_of_adjacent_texts():
    content, tokenizer = json_library("byte_bpe_50k.json")
    edge_cases = [
        "",
        "a",
        ".",
        " ",
        "\n",
        "  ",
        "\n\n",
        " \n",
        "a\n\n",
        "\n\n\n",
        "é",
        "'s",
    ]
    texts = [text for pair in product(edge_cases, repeat=2) for text in pair]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert get_cached_encoder(content, False)(pa.array(texts)).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_sentencepiece_segment_encoding_matches_full_text_encoding(piece_file, texts):
    encoded = get_cached_encoder(piece_file.content, True)(pa.array(texts))
    assert encoded.to_pylist() == piece_library(piece_file.content).encode(texts)


def test_frequent_segment_is_encoded_once_and_cache_stays_within_capacity():
    encoded_words = []

    def encode_as_lengths(words):
        encoded_words.extend(words)
        return [[len(word)] for word in words]

    encoder = SegmentEncoder(
        lambda content: content == ord(" "), encode_as_lengths, capacity=6
    )
    for i in range(10):
        assert encoder(pa.array([f" the the w{i}", None])).to_pylist() == [
            [4, 4, 3],
            [],
        ]
    assert encoded_words.count(" the") == 1 and len(encoder.remembered) <= 6


def test_common_alphabet_characters_match_reference_tokenizer():
    content, tokenizer = json_library("byte_bpe_50k.json")
    texts = [
        f"{char} {char}{char} a{char}s 1{char}2" for char in map(chr, range(0x530))
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert get_cached_encoder(content, False)(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("capacity", [1, 5, 1000])
@settings(max_examples=100, deadline=None)
@given(batches=st.lists(st.lists(SIMILAR_TEXTS, max_size=4), max_size=8))
def test_similar_segments_do_not_collide_in_cache(capacity, batches):
    def encode_as_bytes(words):
        return [list(word.encode()) for word in words]

    encoder = SegmentEncoder(
        lambda content: content == ord(" "), encode_as_bytes, capacity
    )
    for texts in batches * 2:
        assert encoder(pa.array(texts, pa.string())).to_pylist() == encode_as_bytes(
            texts
        )
        assert len(encoder.remembered) <= capacity
