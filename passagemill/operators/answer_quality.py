"""Evaluate whether retrieval improves a chatbot's answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.functions.prompts import fill
from passagemill.models.generation import LanguageModel
from passagemill.operators.inference import generate_answer

PREFERENCE_PROMPT = (
    "Question:\n{question}\n\nAnswer A:\n{first}\n\nAnswer B:\n{second}\n\n"
    "Which answer is more helpful and accurate? Reply with the single letter A or B."
)

# A mean gain beyond this many standard errors is significant at the 95% confidence level.
_Z_SCORE_95 = 1.96


def score_answer_pairs(
    pairs: DataFrame, grader: LanguageModel | None = None
) -> DataFrame:
    """Return one row per turn and ``criterion``, with ``plain_score`` and ``rag_score`` in [0, 1].

    ``pairs`` holds ``session_id, turn_no, question, reply, plain_answer, rag_answer``. Criteria
    that do not apply to a turn are omitted.

    - ``question_coverage``: the fraction of the question's words that appear in the answer.
    - ``reply_agreement``: the word overlap (F1) with the recorded reply.
    - ``model_preference``: requires a ``grader``. The answers are graded in both orders to cancel
      out position bias.
    """
    answer_cols = ("plain_answer", "rag_answer")
    tokenized = pairs.withColumns(
        {
            f"{name}_words": _words(F.col(name))
            for name in ("question", "reply", *answer_cols)
        }
    )
    question_words = F.col("question_words")
    reply_words = F.col("reply_words")
    answer_words = [F.col(f"{name}_words") for name in answer_cols]
    scores = {
        "question_coverage": [
            F.try_divide(
                _intersection_size(question_words, words), F.size(question_words)
            )
            for words in answer_words
        ],
        "reply_agreement": [
            F.try_divide(
                2 * _intersection_size(reply_words, words),
                F.array_size(reply_words) + F.size(words),
            )
            for words in answer_words
        ],
    }
    if grader is not None:
        tokenized = tokenized.withColumns(
            {
                "vote": _grader_vote(grader, *answer_cols),
                "swapped_vote": _grader_vote(grader, *answer_cols[::-1]),
            }
        )
        rag_preference = (
            _vote_to_score("vote", "B", "A") + _vote_to_score("swapped_vote", "A", "B")
        ) / 2
        scores["model_preference"] = [1 - rag_preference, rag_preference]

    score_structs = [
        F.struct(
            F.lit(name).alias("criterion"),
            plain.alias("plain_score"),
            rag.alias("rag_score"),
        )
        for name, (plain, rag) in scores.items()
    ]
    return tokenized.select(
        "session_id", "turn_no", F.inline(F.array(*score_structs))
    ).dropna()


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Aggregate wins, losses and mean scores per ``criterion``, with a ``verdict`` on retrieval.

    Turns within a session are correlated, so the means and the ``std_error`` of ``mean_gain`` are
    computed over equally weighted sessions.
    """
    gain = F.col("rag_score") - F.col("plain_score")
    session_scores = scores.groupBy("criterion", "session_id").agg(
        F.count("*").alias("n_turns"),
        F.count_if(gain > 0).alias("n_rag_better"),
        F.count_if(gain < 0).alias("n_plain_better"),
        F.avg("plain_score").alias("plain_score"),
        F.avg("rag_score").alias("rag_score"),
    )
    summary = session_scores.groupBy("criterion").agg(
        F.count("*").alias("n_sessions"),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "n_rag_better", "n_plain_better")
        ),
        *(F.avg(name).alias(f"mean_{name}") for name in ("plain_score", "rag_score")),
        F.avg(gain).alias("mean_gain"),
        (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("std_error"),
    )
    margin_of_error = _Z_SCORE_95 * F.col("std_error")
    mean_gain = F.col("mean_gain")
    verdict = F.when(mean_gain > margin_of_error, "better").when(
        mean_gain < -margin_of_error, "worse"
    )
    return summary.withColumn("verdict", verdict.otherwise("undecided"))


def _words(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return F.array_size(F.array_intersect(left, right))


def _grader_vote(grader: LanguageModel, first_col: str, second_col: str) -> Column:
    fields = {
        "question": F.col("question"),
        "first": F.col(first_col),
        "second": F.col(second_col),
    }
    return F.regexp_extract(
        generate_answer(fill(PREFERENCE_PROMPT, **fields), grader), r"\b([AB])\b", 1
    )


def _vote_to_score(column: str, win_label: str, loss_label: str) -> Column:
    return (
        F.when(F.col(column) == win_label, 1.0)
        .when(F.col(column) == loss_label, 0.0)
        .otherwise(0.5)
    )
