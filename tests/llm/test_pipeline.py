import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from passagemill.sources.storage import materialize
from tests.llm.corpora import create_documents_df, apply_random_edits, generate_text
from tests.support import create_arrow_table, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = generate_text(50, 15)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_arrow_table(
        [(0, LEAKED_TEXT), (1, None)], "item_id bigint, text string"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_leaves_other_rows_unchanged(
    spark, folder
):
    original = generate_text(1, 200)
    texts = {
        1: generate_text(0, 200_000),
        2: None,
        3: "",
        4: "12 34",
        5: original,
        6: original.upper(),
        7: apply_random_edits(original, 0, 2),
        8: f"{generate_text(2, 80)} {LEAKED_TEXT}",
        9: generate_text(3, 3),
        None: generate_text(4, 50),
    }
    rows = [
        (doc_id, text, None if doc_id == 9 else "ww", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = create_documents_df(spark, [*rows, rows[8]], DOCUMENTS_SCHEMA)
    expected_ids_by_stage = [
        [None, 1, 5, 6, 7, 8, 9, 9],
        [None, 1, 6, 7, 8, 9],
        [None, 1, 6, 8, 9],
        [None, 1, 6, 9],
    ]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filters, expected_ids_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ] == expected, name
        assert docs_df.dtypes == input_df.dtypes and set(
            collect_sorted_tuples(docs_df)
        ) <= set(collect_sorted_tuples(input_df))
    encoded = collect_sorted_tuples(
        encode(spark, docs_df, folder), "doc_id", "round_trip"
    )
    assert encoded == [(doc_id, True) for doc_id in expected_ids_by_stage[-1]]


def test_pipeline_handles_empty_corpus(spark, folder):
    corpus_pipeline.main([folder, f"{folder}/ids"])
    result_df = spark.read.parquet(f"{folder}/ids")
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "round_trip"]
        and result_df.count() == 0
    )
