import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from passagemill.llm.token_counts import count_tokens
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import get_file_mtimes, collect_sorted_tuples


@pytest.fixture
def cache_path(tmp_path):
    return str(tmp_path / "cache")


def test_edge_case_counts_match_sentencepiece_and_rerun_hits_cache(
    spark, piece_file, cache_path
):
    tokenizer = SentencePieceProcessor(model_proto=piece_file.content)
    expected = sort_rows(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert collect_sorted_tuples(count_tokens(docs_df, piece_file, cache_path)) == [
        (*row, False) for row in expected
    ]
    mtimes_before = get_file_mtimes(cache_path)
    assert collect_sorted_tuples(count_tokens(docs_df, piece_file, cache_path)) == [
        (*row, True) for row in expected
    ]
    assert get_file_mtimes(cache_path) == mtimes_before


def test_appends_only_distinct_cache_misses(spark, piece_file, cache_path, tiny_limits):
    count_tokens(create_documents_df(spark, [(0, "text 0")]), piece_file, cache_path)
    docs_df = create_documents_df(
        spark, [(i, f"TEXT {i % 20 if i % 3 else 0}") for i in range(90)]
    )
    counts_df = count_tokens(docs_df, piece_file, cache_path, normalize=F.lower)
    assert collect_sorted_tuples(counts_df, "doc_id", "from_cache") == [
        (i, i % 3 == 0 or i % 20 == 0) for i in range(90)
    ]
    assert spark.read.parquet(cache_path).count() == 20


def test_cache_ignores_other_tokenizers_and_uncommitted_batches(
    spark, piece_file, byte_file, cache_path
):
    docs_df = create_documents_df(spark, [(1, "12345")])
    uncommitted_df = docs_df.selectExpr(
        "unhex(sha2(text, 256)) AS digest", "99L AS n_tokens"
    )
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{cache_path}/tokenizer={piece_file.version}/batch=stopped")
    assert collect_sorted_tuples(count_tokens(docs_df, piece_file, cache_path)) == [
        (1, 5, 6, False)
    ]
    assert collect_sorted_tuples(count_tokens(docs_df, byte_file, cache_path)) == [
        (1, 5, 2, False)
    ]


def test_empty_input_returns_no_rows(spark, piece_file, cache_path):
    assert (
        count_tokens(create_documents_df(spark, []), piece_file, cache_path).count()
        == 0
    )
    assert get_file_mtimes(cache_path) == {}
