import pytest

from passagemill.llm import repeated_passages
from passagemill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def brute_force(rows, width=13):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(split_words(text)):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate_windows(words):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def collect_results(result_df):
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return sort_rows((*row[:3], split_words(row.text)) for row in rows)


def test_edge_cases_match_brute_force(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, make_edge_case_rows())
    )
    assert collect_results(result_df) == sort_rows(brute_force(make_edge_case_rows()))


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 4000), (4, 9), (13, 2)])
def test_repeats_in_random_text_match_brute_force(
    spark, tiny_limits, width, vocabulary
):
    rows = [(i * 37 % 101, generate_text(i, i, vocabulary)) for i in range(101)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, shard_bytes=900
    )
    assert collect_results(result_df) == sort_rows(brute_force(rows, width))


def test_minimum_repeat_length_applies_at_every_alignment(spark):
    rows = []
    for offset in range(14):
        for length in (12, 13):
            passage = generate_text(1000 + len(rows), length)
            for prefix_length in (offset, 3):
                prefix, suffix = (
                    " ".join([f"own{len(rows)}"] * n)
                    for n in (prefix_length, offset % 2)
                )
                rows.append((len(rows), f"{prefix} {passage} {suffix}"))
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (doc_id, 13 * (doc_id % 4 == 3)) for doc_id, _ in rows
    ]


def test_keeps_first_occurrence_of_frequent_passage_and_shuffles_texts_once(spark):
    passage = generate_text(0, 60)
    rows = [
        (i, f"own{i}\n{passage}\t\tend{i}" if i % 3 == 0 else "-") for i in range(900)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), shard_bytes=8000
    )
    assert get_executed_plan(result_df).count("ReusedExchange") == 2
    by_id = {row.doc_id: row for row in result_df.collect()}
    assert by_id[0].text == rows[0][1] and by_id[0].repeats == []
    for i in range(3, 900, 3):
        assert by_id[i].text == f"own{i}\n\t\tend{i}" and by_id[i].repeats == [
            (1, 61, 0)
        ]


def test_duplicate_rows_exceeding_shard_size_are_processed_once(
    spark, tiny_limits, monkeypatch
):
    passage = generate_text(0, 30)
    input_counts = []
    original_cut_in_shards = repeated_passages._cut_in_shards

    def spy_cut_in_shards(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_cut_in_shards(texts_df, *args)

    monkeypatch.setattr(repeated_passages, "_cut_in_shards", spy_cut_in_shards)
    rows = [(1, passage), (2, "other"), *[(2, f"own {passage}"), (None, None)] * 200]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), shard_bytes=900
    )
    assert result_df.columns == ["doc_id", "n_words", "n_removed", "text", "repeats"]
    assert collect_results(result_df) == sort_rows(
        brute_force(rows)
    ) and input_counts == [4]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
