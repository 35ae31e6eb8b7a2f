"""Tests for the chatbot and answer quality evaluation. All chat turns are synthetic."""

import json
from dataclasses import dataclass

import pytest

from passagemill.models.served import ServedEmbedder, ServedLanguageModel
from passagemill.operators.answer_quality import score_answer_pairs, summarize_scores
from passagemill.operators.chat import Chatbot, replay
from passagemill.plans import chat
from passagemill.sources.endpoint import Endpoint
from tests.awkward_tables import START_TIME, write_tables
from tests.brute_force import load_answered_sessions
from tests.support import create_df, collect_sorted_tuples

TURNS_SCHEMA = "session_id bigint, turn_no int, question string, passages string"
PAIRS_SCHEMA = (
    "session_id bigint, turn_no int, question string, reply string, "
    "plain_answer string, rag_answer string"
)


@dataclass(frozen=True)
class EchoModel:
    name: str = "echo"
    batch_size: int = 4

    def generate(self, prompts):
        assert len(prompts) <= self.batch_size
        return [f"<{prompt}>" for prompt in prompts]


def test_passages_and_answers_are_appended_to_context_in_turn_order(spark):
    turns_df = create_df(
        spark,
        [(1, 7, "q2", "\n AI: c2"), (1, 0, "q1", "\n AI: c1"), (2, 0, "q", "")],
        TURNS_SCHEMA,
    )
    second_context = "\n AI: c1\n User: q1 \n AI: <q1|\n AI: c1>\n AI: c2"
    assert collect_sorted_tuples(
        replay(turns_df, Chatbot(EchoModel(), "{question}|{context}"))
    ) == [
        (1, 0, "q1", 8, "<q1|\n AI: c1>"),
        (1, 7, "q2", len(second_context), f"<q2|{second_context}>"),
        (2, 0, "q", 0, "<q|>"),
    ]


@pytest.mark.parametrize(
    ("limit", "answers"), [(0, ["<>", "<>"]), (3, ["<c🎮e>", "<e>x>"])]
)
def test_context_is_left_truncated_to_limit(spark, limit, answers):
    turns_df = create_df(spark, [(1, 0, "q", "abc🎮e"), (1, 1, "q", "x")], TURNS_SCHEMA)
    answers_df = replay(turns_df, Chatbot(EchoModel(), "{context}", limit))
    assert collect_sorted_tuples(answers_df, "turn_no", "answer") == list(
        enumerate(answers)
    )


def test_model_calls_are_batched_across_sessions(spark):
    class BatchSizeModel(EchoModel):
        def generate(self, prompts):
            return [str(len(prompts))] * len(prompts)

    turns_df = create_df(
        spark, [(session_id, 0, "q", "") for session_id in range(400)], TURNS_SCHEMA
    )
    assert max(
        collect_sorted_tuples(replay(turns_df, Chatbot(BatchSizeModel())), "answer")
    ) == ("4",)


@pytest.mark.parametrize(
    "options", [{"template": "{history}"}, {"max_context_chars": -1}]
)
def test_chatbot_rejects_invalid_options_on_init(options):
    with pytest.raises(ValueError):
        Chatbot(**options)


def test_answers_are_scored_on_applicable_criteria(spark):
    class StubJudge(EchoModel):
        def generate(self, prompts):
            return [
                "A." if "Answer A:\nquiet fan" in prompt else "B" for prompt in prompts
            ]

    rows = [
        (1, 0, "Which fan?", "a quiet fan", "no idea", "quiet fan"),
        (1, 1, "?", None, "x", "y"),
    ]
    assert collect_sorted_tuples(
        score_answer_pairs(create_df(spark, rows, PAIRS_SCHEMA), StubJudge())
    ) == [
        (1, 0, "model_preference", 0.0, 1.0),
        (1, 0, "question_coverage", 0.0, 0.5),
        (1, 0, "reply_agreement", 0.0, 0.8),
        (1, 1, "model_preference", 0.5, 0.5),
    ]


def test_long_session_does_not_dominate_verdict(spark):
    rows = [(0, "lopsided", 0.0, 1.0)] * 100 + [(1, "lopsided", 1.0, 0.0)]
    rows += [
        (session_id, "gain", 0.25, 0.5 + session_id / 100) for session_id in range(5)
    ]
    rows += [(session_id, "loss", 0.5, session_id / 100) for session_id in range(5)]
    scores_df = create_df(
        spark,
        rows,
        "session_id int, criterion string, plain_score double, rag_score double",
    )
    summary_df = summarize_scores(scores_df)
    assert collect_sorted_tuples(
        summary_df, "criterion", "n_sessions", "n_rag_better", "verdict"
    ) == [
        ("gain", 5, 5, "better"),
        ("lopsided", 2, 100, "undecided"),
        ("loss", 5, 0, "worse"),
    ]


def test_rag_reports_offline_model_names_without_served_models(spark, any_tables):
    rows = chat.served_model_rag(spark, any_tables).collect()
    assert len(rows) == sum(map(len, load_answered_sessions(any_tables)))
    assert all(row.answer and row.language_model == "extractive" for row in rows)
    assert all(row.embedding_model.startswith("latent-") for row in rows)


def test_offline_model_is_scored_without_verdict(spark, sample_tables):
    verdicts = collect_sorted_tuples(
        chat.answer_quality_review(spark, sample_tables), "criterion", "verdict"
    )
    assert verdicts == [
        ("question_coverage", "not_judged"),
        ("reply_agreement", "not_judged"),
    ]


# Map each question to its relevant passage in the synthetic corpus, with no lexical overlap.
ADVICE_BY_QUESTION = {
    "too loud?": "game hardware: a quiet fan",
    "so blurry?": "game hardware: new monitor",
}


@dataclass(frozen=True)
class FakeServer(Endpoint):
    """In-process endpoint that embeds question/advice pairs identically and replies by model name."""

    def exchange(self, request):
        body = json.loads(request.data)
        if request.full_url.endswith("/embeddings"):
            vectors = [
                [float(text in pair) for pair in ADVICE_BY_QUESTION.items()]
                for text in body["input"]
            ]
            items = [
                {"index": i, "embedding": vector} for i, vector in enumerate(vectors)
            ]
            return json.dumps({"data": items})
        prompt = body["messages"][0]["content"]
        top_passage = prompt.partition("\n AI: ")[2].partition("\n")[0]
        reference_answer = next(
            advice
            for question, advice in ADVICE_BY_QUESTION.items()
            if question in prompt
        )
        reply = {
            "trusts-passages": top_passage or "no idea",
            "confused-by-passages": "no idea" if top_passage else reference_answer,
            "grader": "A" if f"Answer A:\n{reference_answer}" in prompt else "B",
        }[body["model"]]
        return json.dumps({"choices": [{"message": {"content": reply}}]})


SERVER = FakeServer("http://models.test/v1")
EMBEDDER = ServedEmbedder(SERVER, "by-meaning", dim=len(ADVICE_BY_QUESTION))


@pytest.fixture
def advice_tables(spark, tmp_path):
    answers = [
        (i, 1, advice, 0) for i, advice in enumerate(ADVICE_BY_QUESTION.values())
    ]
    turns = [
        (i, 0, START_TIME, *pair, None)
        for i, pair in enumerate([*ADVICE_BY_QUESTION.items()] * 2)
    ]
    return write_tables(tmp_path, {"answers": answers, "chat_turns": turns})


def test_served_models_answer_from_semantic_search_results(spark, advice_tables):
    model = ServedLanguageModel(SERVER, "trusts-passages")
    answers_df = chat.served_model_rag(spark, advice_tables, EMBEDDER, model)
    columns = ("question", "answer", "n_hits", "embedding_model", "language_model")
    assert collect_sorted_tuples(answers_df, *columns) == (
        sorted(
            [
                (*pair, 2, "by-meaning", "trusts-passages")
                for pair in ADVICE_BY_QUESTION.items()
            ]
            * 2
        )
    )


@pytest.mark.parametrize(
    ("name", "verdict"),
    [("trusts-passages", "better"), ("confused-by-passages", "worse")],
)
def test_review_reports_whether_retrieval_improves_or_degrades_answers(
    spark, advice_tables, name, verdict
):
    models = (
        ServedLanguageModel(SERVER, model_name) for model_name in (name, "grader")
    )
    review_df = chat.answer_quality_review(spark, advice_tables, EMBEDDER, *models)
    assert collect_sorted_tuples(review_df, "criterion", "verdict") == [
        ("model_preference", verdict),
        ("question_coverage", "undecided"),
        ("reply_agreement", verdict),
    ]
