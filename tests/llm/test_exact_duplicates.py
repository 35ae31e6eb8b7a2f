import hashlib
from collections import defaultdict

import pytest

from passagemill.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
)
from tests.support import get_executed_plan, settings, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "digest")


def brute_force(rows, choose, normalize):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            digest = hashlib.sha256(text.encode()).digest()
            yield doc_id, keep_id, len(ids), doc_id == keep_id, digest


@pytest.mark.parametrize(
    ("options", "choose", "normalize"),
    [({}, min, str), ({"keep": "largest", "fold_case": True}, max, lower_ascii)],
)
def test_edge_cases_match_brute_force(spark, options, choose, normalize):
    rows = [*make_edge_case_rows(), (None, "only null ids"), (None, "only null ids")]
    result_df = find_exact_duplicates(create_documents_df(spark, rows), **options)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows, choose, normalize)
    )


def test_skewed_duplicates_merge_in_three_binomial_rounds(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 700}") for i in range(3000)]
    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        result_df = find_exact_duplicates(
            create_documents_df(spark, rows).repartition(8), fan_in=2, merge_rows=100
        )
        assert get_executed_plan(result_df).count("FlatMapGroupsInArrow") == 3
        assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
            brute_force(rows, min, str)
        )


def test_keeps_one_row_per_text_without_broadcast(spark, tiny_limits):
    rows = [(i, f"text {i % 5}") for i in range(60)] * 2
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and collect_sorted_tuples(deduplicated_df, "doc_id", "text") == rows[:5]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
