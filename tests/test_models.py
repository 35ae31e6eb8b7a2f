"""Tests for models and inference. All questions, answers and the auth token are synthetic."""

import hashlib
import json
import sys
import unicodedata
from dataclasses import dataclass, field
from itertools import groupby
from urllib.error import HTTPError

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from passagemill.functions.prompts import PROMPT_TEMPLATE
from passagemill.jobs.configured_models import (
    load_configured_embedder,
    load_configured_language_model,
)
from passagemill.models.embedding import HashingEmbedder
from passagemill.models.extractive import NO_ANSWER, ExtractiveModel
from passagemill.models.generation import DigestModel
from passagemill.models.served import ServedEmbedder, ServedLanguageModel
from passagemill.models.words import spaced
from passagemill.operators import inference
from passagemill.sources.endpoint import Endpoint
from tests.support import create_df, settings, collect_sorted_tuples


def extract_words(text):
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(run) for is_word, run in runs if is_word]


@given(st.lists(st.text(), min_size=1, max_size=8))
@example(["", " ", "a_b e\u0301 ½", "ΟΔΟΣ İx", "🎮game🎮 GAME"])
def test_hashing_embedder_matches_reference_implementation(texts):
    expected = np.zeros((len(texts), 64))
    for row, text in zip(expected, texts):
        for word in extract_words(text):
            word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
            row[word_hash % 64] += -1 if word_hash // 64 % 2 else 1
    assert (HashingEmbedder().embed_documents(texts) == expected).all()


def test_tokenizer_keeps_exactly_unicode_letters_and_numbers():
    all_chars = " ".join(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point < 0xE000
    )
    assert [word.decode() for word in spaced(all_chars).split()] == extract_words(
        all_chars
    )


@dataclass(frozen=True)
class AsymmetricEmbedder:
    name: str = "two-faced"
    dim: int = 2
    batch_size: int = 3

    def embed_documents(self, texts):
        assert len(set(texts)) == len(texts) <= self.batch_size
        return [[len(text), 0] for text in texts]

    def embed_queries(self, texts):
        return [[0, len(text)] for text in texts]


def test_chunks_and_questions_use_separate_embed_methods_in_bounded_batches(spark):
    texts = [("x" * (i % 8),) for i in range(200)]
    chunks_df = inference.embed_chunks(
        create_df(spark, texts, "chunk string"), AsymmetricEmbedder()
    )
    questions_df = inference.embed_questions(
        create_df(spark, texts, "question string"), AsymmetricEmbedder()
    )
    assert collect_sorted_tuples(chunks_df) == [
        (text, [len(text), 0]) for (text,) in sorted(texts)
    ]
    assert collect_sorted_tuples(questions_df) == [
        (text, [0, len(text)]) for (text,) in sorted(texts)
    ]


@pytest.mark.parametrize(
    ("reply", "complaint"),
    [([], "0 vectors for 1 texts"), ([[1.0]], "1 components, not 2")],
)
def test_wrong_vector_count_or_dimension_fails_job(spark, reply, complaint):
    class FaultyEmbedder(AsymmetricEmbedder):
        def embed_documents(self, texts):
            return reply

    with pytest.raises(Exception, match=complaint):
        inference.embed_chunks(
            create_df(spark, [("a",)], "chunk string"), FaultyEmbedder()
        ).collect()


@pytest.mark.parametrize(
    ("reply", "complaint"), [(["a", "b"], "2 answers to 1"), ([None], "not text")]
)
def test_wrong_answer_count_or_type_fails_job(spark, reply, complaint):
    class FaultyModel(DigestModel):
        def generate(self, prompts):
            return reply

    with pytest.raises(Exception, match=complaint):
        inference.answer_questions(
            create_df(spark, [("a",)], "question string"), FaultyModel()
        ).collect()


def test_output_schema_is_enforced(spark):
    schema = "chunk int, embedding array<double>"
    enforced_df = inference.enforce_schema(create_df(spark, [(1, [0.5])], schema))
    assert enforced_df.dtypes == [("chunk", "string"), ("embedding", "array<float>")]
    assert not enforced_df.schema["chunk"].nullable
    with pytest.raises(Exception, match="a chunk is null"):
        inference.enforce_schema(create_df(spark, [(None, [0.5])], schema)).collect()


def test_extractive_model_returns_most_relevant_statement():
    context = "\n AI: buy a quiet fan\n AI: soup needs salt\n User: which quiet fan? \n AI: none"
    prompts = [
        PROMPT_TEMPLATE.format(context=ctx, question="which fan?")
        for ctx in (context, "")
    ]
    assert ExtractiveModel().generate(prompts) == ["buy a quiet fan", NO_ANSWER]


@dataclass(frozen=True)
class FakeModelServer(Endpoint):
    """In-process endpoint that raises an HTTP error per status in ``faults``, then succeeds."""

    first_pause_seconds: float = 0.0
    faults: list[int] = field(default_factory=list)

    def exchange(self, request):
        if self.faults:
            raise HTTPError(request.full_url, self.faults.pop(), "", {}, None)
        body = json.loads(request.data)
        if request.full_url == "http://models.test/v1/embeddings":
            items = [
                {"index": i, "embedding": [len(text), 1]}
                for i, text in enumerate(body["input"])
            ]
            return json.dumps({"data": items[::-1]}).encode()
        assert request.full_url == "http://models.test/v1/chat/completions"
        content = f"{request.get_header('Authorization')}: {body['messages'][0]['content'].upper()}"
        return json.dumps({"choices": [{"message": {"content": content}}]}).encode()


def test_served_models_run_inside_tasks(spark):
    server = FakeModelServer("http://models.test/v1/")
    questions_df = create_df(
        spark, [("",), ("a",), ("abc",)], "question string"
    ).coalesce(1)
    embedded_df = inference.embed_questions(
        questions_df, ServedEmbedder(server, "e", 2, query_prefix="q: ")
    )
    answers_df = inference.answer_questions(
        embedded_df, ServedLanguageModel(server, "m"), "{question}"
    )
    assert collect_sorted_tuples(answers_df, "embedding", "answer") == [
        ([0, 0], "None: "),
        ([4, 1], "None: A"),
        ([6, 1], "None: ABC"),
    ]


def test_transient_errors_are_retried_with_auth_header_from_environment(monkeypatch):
    monkeypatch.setenv("MODEL_AUTH", "Bearer made-up")
    server = FakeModelServer("http://models.test/v1", "MODEL_AUTH", faults=[503, 429])
    assert ServedLanguageModel(server, "m").generate(["hi"]) == ["Bearer made-up: HI"]


@pytest.mark.parametrize("faults", [[400], [503] * 5])
def test_raises_on_non_retryable_error_or_exhausted_retries(faults):
    with pytest.raises(HTTPError):
        ServedLanguageModel(
            FakeModelServer("http://models.test/v1", faults=faults), "m"
        ).generate(["hi"])


def test_models_are_loaded_from_spark_conf(spark):
    assert (
        load_configured_embedder(spark) is None
        and load_configured_language_model(spark) is None
    )
    conf = {"embedder.url": "u", "embedder.name": "e", "embedder.dim": 8}
    conf |= {"languageModel.url": "v", "languageModel.name": "m"}
    with settings(
        spark, {f"spark.passagemill.{key}": value for key, value in conf.items()}
    ):
        assert load_configured_embedder(spark) == ServedEmbedder(Endpoint("u"), "e", 8)
        assert load_configured_language_model(spark) == ServedLanguageModel(
            Endpoint("v"), "m"
        )
