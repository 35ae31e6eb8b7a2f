import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passagemill.functions import prompts, text, vectors
from passagemill.functions.sampling import is_sampled
from passagemill.plans.corpus import sort_by_length
from tests.awkward_tables import write_tables
from tests.support import create_df


def evaluate(spark, column_fn, values, data_type):
    df = create_df(spark, list(enumerate(values)), f"no int, x {data_type}")
    return [row[1] for row in sorted(df.select("no", column_fn(F.col("x"))).collect())]


def test_keywords_are_literal_case_sensitive_substrings(spark):
    texts = [
        "hardware for a game",
        "endgame hardwares",
        "Game hardware",
        "game",
        "",
        None,
    ]
    matches = evaluate(
        spark, lambda x: text.contains_all(x, ["game", "hardware"]), texts, "string"
    )
    assert matches == [True, True, False, False, False, False]


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.text(), min_size=20, max_size=40), size=st.integers(1, 6))
def test_chunks_are_consecutive_code_point_slices(spark, texts, size):
    texts = [*texts, "a😀b\r\n😀\u2028"]
    chunked_texts = evaluate(
        spark, lambda x: text.split_chunks(x, size), texts, "string"
    )
    for source_text, chunks in zip(texts, chunked_texts):
        assert "".join(chunks) == source_text
        assert len(chunks) == math.ceil(len(source_text) / size)
        assert all(len(chunk) == size for chunk in chunks[:-1])


def test_chunk_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        text.split_chunks(F.col("x"), 0)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("default", [0.12346, -0.12345, 0.5, -0.49999, 0.0, 0.0, 2.0**100]),
        ("nearest", [0.12346, -0.12346, 0.5, -0.5, -0.00001, 0.0, 2.0**100]),
    ],
)
def test_quantization(spark, mode, expected):
    vector = [0.123456, -0.123456, 0.5, -0.5, -0.00001, 0.000004, 2.0**100]
    quantized = evaluate(
        spark, lambda x: vectors.quantize(x, mode), [vector], "array<float>"
    )
    assert quantized == [expected]


def test_status_reports_first_validation_error(spark):
    cases = [
        (None, "null_vector"),
        ([math.nan], "wrong_dimension"),
        ([None, 0.0], "not_finite"),
        ([-math.inf, 1.0], "not_finite"),
        ([math.nan, 1.0], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([4e-6, -1.4e-5], "zero_quantized"),
        ([0.0, -1.6e-5], "ok"),
    ]
    inputs, expected = zip(*cases)
    assert evaluate(
        spark, lambda x: vectors.status(x, 2), inputs, "array<float>"
    ) == list(expected)


def test_cosine_and_hit_score_are_null_for_a_zero_vector(spark):
    inputs = [[2.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [3.0, 4.0], [0.0, 0.0]]

    def compute_scores(x):
        cosine = vectors.cosine(x, F.lit([1.0, 0.0]))
        return F.array(cosine, vectors.hit_score(cosine))

    expected = [[1.0, 1.0], [0.0, 0.5], [-1.0, 0.0], [0.6, 0.8], [None, None]]
    assert evaluate(spark, compute_scores, inputs, "array<float>") == expected


def test_template_values_are_substituted_literally(spark):
    def render_template(x):
        return prompts.fill("{{{question}}} {context}", question=x, context=F.lit("c"))

    assert evaluate(spark, render_template, ["{context} %s $1 \\"], "string") == [
        "{{context} %s $1 \\} c"
    ]


@pytest.mark.parametrize(
    "template", ["{other}", "{}", "{question!r}", "{question.__class__}"]
)
def test_template_rejects_unsupported_placeholders(template):
    with pytest.raises(ValueError):
        prompts.check_template(template, "question")


def test_stop_command_ignores_case_but_not_whitespace(spark):
    inputs = ["bye", "BYE", "bYe", "bye ", "bye!", "goodbye", "bye\n", ""]
    assert (
        evaluate(spark, prompts.is_stop, inputs, "string") == [True] * 3 + [False] * 5
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(seed, n_partitions):
        df = spark.range(20_000, numPartitions=n_partitions)
        return {
            row.id for row in df.filter(is_sampled(F.col("id"), 0.05, seed)).collect()
        }

    sampled_ids = sample_ids(1, 1)
    assert sampled_ids == sample_ids(1, 7) != sample_ids(2, 1)
    assert abs(len(sampled_ids) - 1000) < 5 * math.sqrt(950)


def test_corpus_is_sorted_by_length_desc_then_id_with_nulls_last(spark, tmp_path):
    texts = {7: "🎮🎮🎮", 2: "abc", 9: None, 4: "", 5: "abcd", 1: None, 8: "ab"}
    data_dir = write_tables(
        tmp_path,
        {"answers": [(answer_id, 1, text, 0) for answer_id, text in texts.items()]},
    )
    rows = sort_by_length(spark, data_dir).collect()
    assert [row.answer_id for row in rows] == [5, 2, 7, 8, 4, 1, 9]
