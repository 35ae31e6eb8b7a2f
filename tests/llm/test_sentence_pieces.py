import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from passagemill.llm.piece_model import PieceModel
from passagemill.llm.segments import SegmentEncoder
from passagemill.llm.sentence_pieces import decode_pieces, encode_pieces
from passagemill.llm.viterbi import SharedPrefixViterbi
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import get_executed_plan, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"  \n\r.,;1é▁🎮", "the", "ing", "re", "<s>", " " * 15])
)
TEXTS = st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), min_size=1, max_size=5)


@cache
def codec(content):
    model = PieceModel(content)
    return model, SegmentEncoder(model.find_cuts, SharedPrefixViterbi(model))


@cache
def made_up_unigram_model():
    """Build a serialized model with hand-picked pieces whose scores sum without rounding error."""

    def serialize_piece(text, score, piece_type):
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    rng = random.Random(0)
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "ca",
        "aa",
        "aaa",
        "▁a",
        "▁ab",
        "▁bca",
        "cd",
    ]
    pieces = [
        serialize_piece(text.encode(), -rng.randrange(4, 24) / 4, 1) for text in texts
    ]
    return b"".join([serialize_piece(b"<unk>", 0, 2), *pieces])


@settings(max_examples=200, deadline=None)
@given(texts=TEXTS)
@example(texts=["", " ", " " * 37 + "x", "aaaaaaaaaaaaaaaaaaaaa", "=" * 99, "a;\r\n"])
def test_bpe_encoding_and_decoding_match_sentencepiece(piece_file, texts):
    model, encoder = codec(piece_file.content)
    ids = encoder(model.mark(pa.array(texts)))
    assert ids.to_pylist() == model.processor.encode(texts)
    assert model.decode(ids).to_pylist() == [
        model.processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("aaabbccd é", max_size=30), min_size=1, max_size=5))
def test_unigram_encoding_matches_sentencepiece(texts):
    model, encoder = codec(made_up_unigram_model())
    assert encoder(model.mark(pa.array(texts))).to_pylist() == model.processor.encode(
        texts
    )


def test_viterbi_prefix_sharing_does_not_change_tokenization(piece_file):
    viterbi = SharedPrefixViterbi(codec(piece_file.content)[0])
    words = sorted(
        {
            " internationalization"[:end] + suffix
            for end in range(22)
            for suffix in "esx"
        }
    )
    assert list(viterbi(words)) == [next(viterbi([word])) for word in words]


def test_edge_cases_round_trip_without_shuffle(spark, piece_file):
    tokenizer = SentencePieceProcessor(model_proto=piece_file.content)
    encoded_df = encode_pieces(
        create_documents_df(spark, make_edge_case_rows()), piece_file
    ).drop("text")
    decoded_df = decode_pieces(encoded_df, piece_file).select(
        "doc_id", "text", "ids", "round_trip"
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, text or "", tokenizer.encode(text or ""), True)
        for doc_id, text in make_edge_case_rows()
    )


def test_literal_word_boundary_marker_reports_failed_round_trip(spark, piece_file):
    encoded_df = encode_pieces(create_documents_df(spark, [(1, "a▁b")]), piece_file)
    assert collect_sorted_tuples(encoded_df, "round_trip") == [(False,)]


def test_decode_handles_null_special_and_invalid_ids(spark, piece_file):
    cases = [(None, ""), ([], ""), ([1, 272, 2], "the"), ([272, 258], "the\ufffd")]
    cases += [([272, invalid_id], "the ⁇ ") for invalid_id in (None, -1, 32_000, 2**40)]
    cases_df = create_documents_df(spark, cases, "given array<bigint>, expected string")
    decoded = decode_pieces(
        cases_df.withColumn("ids", cases_df["given"]), piece_file
    ).collect()
    assert [row.text for row in decoded] == [row.expected for row in decoded]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(
    spark, piece_file, byte_file
):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), piece_file), piece_file
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="unigram or BPE"):
        encode_pieces(create_documents_df(spark, []), byte_file)
