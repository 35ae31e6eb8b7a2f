"""Tests for peak memory usage in Python tasks. All texts and chat turns are synthetic."""

import tracemalloc
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from passagemill.functions.prompts import PROMPT_TEMPLATE
from passagemill.models.extractive import ExtractiveModel
from passagemill.models.latent import Vocabulary
from passagemill.operators.chat import Chatbot, replay
from passagemill.operators.training import sum_over_batches
from tests.brute_force import compute_digest_answer
from tests.support import create_df, collect_sorted_tuples

TURNS_SCHEMA = "session_id bigint, turn_no int, question string, passages string"


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def statement(no):
    return " ".join([f"item{no}", *(f"w{i}" for i in range(100))])


def test_extractive_model_word_cache_is_bounded():
    model = ExtractiveModel()

    def generate_answers():
        for i in range(15_000):
            prompt = PROMPT_TEMPLATE.format(
                context=f"\n AI: {statement(i)}", question=f"item{i}?"
            )
            assert model.generate([prompt]) == [statement(i)]

    assert measure_peak_memory_mb(generate_answers) < 80


def test_term_weighting_memory_does_not_scale_with_batch_size():
    vocabulary = Vocabulary(np.arange(512), np.ones(512), 512)
    texts = list(map(statement, range(10_000)))

    def compute_weights(n_texts):
        assert (
            sum(len(block) for _, block in vocabulary.weigh(texts[:n_texts])) == n_texts
        )

    compute_weights(1)
    assert measure_peak_memory_mb(
        lambda: compute_weights(10_000)
    ) < 1.5 * measure_peak_memory_mb(lambda: compute_weights(2500))


def test_sum_is_complete_when_task_output_spans_multiple_batches(spark):
    shape = (700, 1000)

    def compute_partial_sum(batch: pa.RecordBatch):
        return batch.num_rows * np.arange(700_000).reshape(shape)

    total = sum_over_batches(
        spark.range(10, numPartitions=2), compute_partial_sum, shape
    )
    assert np.array_equal(total.ravel(), 10 * np.arange(700_000))


@dataclass(frozen=True)
class TotalPromptLengthModel:
    """Fake model that answers each prompt with the total length of all prompts in its batch."""

    name: str = "call-size"
    batch_size: int = 10_000

    def generate(self, prompts):
        return [str(sum(map(len, prompts)))] * len(prompts)


def test_replay_limits_prompt_batches_to_a_few_megabytes(spark):
    n_sessions = 80 * max(8, spark.sparkContext.defaultParallelism)
    turns = spark.range(n_sessions).selectExpr(
        "id AS session_id",
        "0 AS turn_no",
        "'q' AS question",
        "rpad(id, 100000, 'x') AS passages",
    )
    sizes = [
        int(size)
        for (size,) in collect_sorted_tuples(
            replay(turns, Chatbot(TotalPromptLengthModel())), "answer"
        )
    ]
    assert len(sizes) == n_sessions and 1_000_000 < max(sizes) < 4_500_000


def test_replay_preserves_full_context_for_large_session(spark):
    passages = ["a" * 3_000_000, "b" * 5_000_000, "", "c" * 2_000_000]
    context, expected = "", []
    for turn_no, passage in enumerate(passages):
        context += passage
        expected.append((turn_no, compute_digest_answer(context, "q")))
        context += f"\n User: q \n AI: {expected[-1][1]}"
    turns = create_df(
        spark,
        [(1, turn_no, "q", passage) for turn_no, passage in enumerate(passages)],
        TURNS_SCHEMA,
    )
    assert (
        collect_sorted_tuples(replay(turns, Chatbot()), "turn_no", "answer") == expected
    )
