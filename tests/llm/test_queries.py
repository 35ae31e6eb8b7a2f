"""Test the built-in queries on the sample tables against reference SQL, tokenizers or labels."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from passagemill.llm import queries, queries_sql
from passagemill.sources.tables import get_table_path
from tests.support import assert_same_rows, read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_tables):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_rows(sample_tables, "documents")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_decontamination, queries_sql.DECONTAMINATION_SQL),
        (queries.near_dedup, queries_sql.NEAR_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.PASSAGE_DEDUP_SQL),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name, pq.read_table(get_table_path(sample_tables, name))
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, sample_tables).toArrow(), expected)


def test_language_id_predicts_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows = read_rows(sample_tables, "documents")
    held_out = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    results = queries.language_id(spark, str(tmp_path)).collect()
    predicted = {row.doc_id: row.lang_pred for row in results if row.held_out}
    assert len(results) == len(rows) and predicted.keys() == held_out.keys()
    assert "hidden" not in {row.lang_pred for row in results}
    assert len(predicted.items() & held_out.items()) >= 0.97 * len(held_out)


def test_token_ids_and_counts_match_sentencepiece(
    spark, sample_tables, texts, piece_file
):
    tokenizer = SentencePieceProcessor(model_proto=piece_file.content)
    expected = sorted(
        (doc_id, tokenizer.encode(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(queries.sentencepiece_codec(spark, sample_tables)) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, sample_tables)) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in expected
    ]


def test_token_files_match_reference_tokenizer(spark, sample_tables, texts, byte_file):
    tokenizer = Tokenizer.from_buffer(byte_file.content)
    expected = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(queries.token_files(spark, sample_tables)) == expected


def test_url_filter_uses_site_list_and_falls_back_to_mined_rules(spark, sample_tables):
    verdict_by_rule = {
        entry["host"] + entry["path"]: entry["verdict"] for entry in queries.SITE_LIST
    }
    results = queries.url_filter(spark, sample_tables).collect()
    assert len(results) == len(read_rows(sample_tables, "pages"))
    for row in results:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
