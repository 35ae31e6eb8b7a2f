import os
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from passagemill.llm import simple8b, token_files
from passagemill.llm.token_files import read_frames, read_token_files, write_token_files
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows

VALUES = st.integers(0, 3) | st.integers(0, 70_000) | st.integers(-(2**63), 2**63 - 1)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 2, 7, 130, 1100])), max_size=12
)


@settings(deadline=None)
@given(runs=RUNS, window=st.tuples(st.floats(0, 1), st.floats(0, 1)))
@example(runs=[(2**60 - 1, 1), (2**60, 1), (-100, 2), (0, 1020)], window=(0, 1))
def test_simple8b_round_trips_arbitrary_values_and_slices(runs, window):
    values = np.array([value for value, count in runs for _ in range(count)], np.int64)
    packed = simple8b.pack(values)
    start, stop = sorted(int(fraction * len(values)) for fraction in window)
    assert packed.unpack(0, len(values)).tolist() == values.tolist()
    assert packed.unpack(start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_packs_maximum_number_of_values_per_word():
    values = np.array([0] * 120 + [1] * 60 + [32_767] * 4 + [32_768] * 3 + [-100, 5])
    packed = simple8b.pack(values)
    assert (packed.words >> 60).tolist() == [15, 14, 4, 3, 0, 1]
    assert packed.escapes.tolist() == [-100]


def test_simple8b_blocks_decode_independently():
    values = np.arange(3 * simple8b.BLOCK_VALUES)
    packed = simple8b.pack(values)
    packed.words[: packed.block_offsets[1]] = packed.words[
        packed.block_offsets[2] :
    ] = (2**64 - 1)
    assert packed.unpack(1030, 2048).tolist() == values[1030:2048].tolist()


def test_edge_cases_round_trip_in_doc_id_order(spark, byte_file, tmp_path):
    tokenizer = Tokenizer.from_buffer(byte_file.content)
    path = tmp_path / "tokens 100%"
    rows = [
        *make_edge_case_rows(),
        *((i * 37 % 101, f"text <|endoftext|> {i}") for i in range(101)),
    ]
    write_token_files(create_documents_df(spark, rows), str(path), byte_file, end_id=2)
    stored_rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )

    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(rows)
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in stored_rows[:-1]]),
    ]
    for row in stored_rows:
        assert (row.n_tokens, row.ids_crc32) == (
            len(row.ids),
            zlib.crc32(np.array(row.ids, "<u4")),
        )

    files = sorted(path.glob("*.s8b"))
    frames = [frame for file in files for frame in read_frames(str(file))]
    doc_ids = [doc_id for frame in frames for doc_id in frame.doc_ids.tolist()]
    assert len(files) > 1 and doc_ids == [row.doc_id for row in stored_rows]


def test_duplicate_rows_are_split_across_files(spark, byte_file, tmp_path):
    path = tmp_path / "tokens"
    docs_df = spark.range(0, 600, 1, 6).selectExpr("7 AS doc_id", "'a' AS text")
    write_token_files(docs_df, str(path), byte_file, end_id=2, file_text_bytes=900)
    stored_rows = (
        read_token_files(spark, str(path)).select("start", "doc_id", "ids").collect()
    )
    assert sort_rows(stored_rows) == [(2 * i, 7, [64, 2]) for i in range(600)]
    assert len(list(path.glob("*.s8b"))) > 3


def test_reads_only_complete_files_listed_in_manifest(
    spark, byte_file, tmp_path, monkeypatch
):
    original_write_file = token_files._write_file

    def write_then_crash_on_first_attempt(*args):
        rows = list(original_write_file(*args))
        if rows and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return iter(rows)

    monkeypatch.setattr(token_files, "_write_file", write_then_crash_on_first_attempt)
    docs_df = create_documents_df(spark, [(1, "a")])
    path = tmp_path / "tokens"
    write_token_files(docs_df, str(path), byte_file, end_id=-100)
    assert len(list(path.glob("*.s8b"))) == 2
    assert [row.ids for row in read_token_files(spark, str(path)).collect()] == [
        [64, -100]
    ]

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(path), byte_file, end_id=2)
    for file in path.glob("*.s8b"):
        file.write_bytes(b"")
    with pytest.raises(Exception, match="does not hold the ids"):
        read_token_files(spark, str(path)).collect()


def test_empty_input_writes_no_token_files(spark, byte_file, tmp_path):
    path = tmp_path / "tokens"
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(path))
    write_token_files(create_documents_df(spark, []), str(path), byte_file, end_id=2)
    assert read_token_files(spark, str(path)).count() == 0 and not list(
        path.glob("*.s8b")
    )
