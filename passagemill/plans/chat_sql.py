"""DuckDB reference queries for the exact (non-approximate) plans in `passagemill.plans.chat`."""

from passagemill.plans.common_sql import (
    CHUNK_TIEBREAK_ORDER,
    select_top_k,
    with_embedding,
    prompt,
    score_pairs,
    topic_chunks,
)
from passagemill.plans.search_sql import NEAREST_CHUNKS

_PASSAGES = r"coalesce(string_agg(E'\n AI: ' || chunk, '' ORDER BY hit_rank), '')"

_HISTORY = r"""coalesce(
    string_agg(E'\n User: ' || question || E' \n AI: ' || coalesce(reply, ''), '') OVER (
        PARTITION BY session_id ORDER BY turn_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '')"""


def _with_stop_turn(turns: str) -> str:
    return f"""(
    SELECT *, min(turn_no) FILTER (lower(question) = 'bye') OVER (PARTITION BY session_id) AS stop
    FROM {turns})"""


def _filter_before_stop(turns: str) -> str:
    return (
        f"(SELECT * FROM {_with_stop_turn(turns)} WHERE stop IS NULL OR turn_no < stop)"
    )


def _replay_turns(turns: str) -> str:
    """Build a recursive CTE that answers turns with ``passages``, one per session per iteration."""
    return rf"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY turn_no) AS step FROM {turns}
    ), chat(session_id, step, context_chars, answer, context) AS (
        SELECT DISTINCT session_id, 0::BIGINT, 0::BIGINT, '', '' FROM numbered
        UNION ALL
        SELECT t.session_id, t.step, length(context || passages),
            md5({prompt("context || passages", "question")}) AS said,
            context || passages || E'\n User: ' || question || E' \n AI: ' || said
        FROM chat JOIN numbered t ON t.session_id = chat.session_id AND t.step = chat.step + 1)
    SELECT * EXCLUDE (context) FROM numbered JOIN chat USING (session_id, step))"""


def _with_passages(hits: str) -> str:
    return f"""(
    SELECT session_id, turn_no, t.question, count(hit_rank)::INT AS n_hits, {_PASSAGES} AS passages
    FROM {_TURNS} t LEFT JOIN {hits} USING (session_id, turn_no) GROUP BY ALL)"""


_DEDUPLICATED_TURNS = "(SELECT DISTINCT ON (session_id, turn_no) * FROM chat_turns)"
_TURNS = _filter_before_stop(_DEDUPLICATED_TURNS)
_PLAIN_REPLAY = _replay_turns(
    f"(SELECT session_id, turn_no, question, '' AS passages FROM {_TURNS})"
)

SESSION_ENDINGS = f"""
SELECT session_id, stop AS stop_turn_no,
    count(*) FILTER (stop IS NULL OR turn_no < stop) AS n_answered,
    count(*) FILTER (turn_no > stop) AS n_ignored
FROM {_with_stop_turn(_DEDUPLICATED_TURNS)} GROUP BY ALL
"""

RECORDED_CONTEXTS = (
    f"SELECT session_id, turn_no, question, {_HISTORY} AS context FROM {_TURNS}"
)

_TRANSCRIPT_TURNS = """(
    SELECT conv_id AS session_id, turn AS turn_no, text AS question,
        CASE WHEN lead(role) OVER w = 'assistant' THEN lead(text) OVER w END AS reply
    FROM (
        SELECT * FROM conversations
        WHERE role IN ('user', 'assistant') AND turn IS NOT NULL AND text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY role, text) = 1)
    WINDOW w AS (PARTITION BY conv_id ORDER BY turn) QUALIFY role = 'user')"""

TRANSCRIPT_PROMPTS = f"""
SELECT session_id AS conv_id, turn_no AS turn, {prompt(_HISTORY, "question")} AS prompt
FROM {_filter_before_stop(_TRANSCRIPT_TURNS)}
"""

ANSWERS_WITHOUT_CONTEXT = f"""
SELECT DISTINCT request_id, {prompt("''", "question")} AS prompt, md5(prompt) AS answer
FROM search_requests
"""

RETRIEVED_CONTEXTS = f"""
SELECT question_id, question, count(hit_rank)::INT AS n_hits,
    coalesce(list(chunk_id ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS hit_ids,
    {_PASSAGES} AS context
FROM saved_questions LEFT JOIN ({NEAREST_CHUNKS}) USING (question_id) GROUP BY ALL
"""

ANSWERS_FROM_PASSAGES = f"""
SELECT question_id, hit_ids, context, md5({prompt("context", "question")}) AS answer
FROM ({RETRIEVED_CONTEXTS})
"""

PLAIN_CHAT = (
    f"SELECT session_id, turn_no, question, context_chars, answer FROM {_PLAIN_REPLAY}"
)

_CORPUS_PAIRS = score_pairs(
    with_embedding(f"(SELECT session_id, turn_no, question FROM {_TURNS})", "question"),
    with_embedding(topic_chunks()),
)

CHAT_OVER_CORPUS = f"""
SELECT session_id, turn_no, context_chars, answer
FROM {_replay_turns(_with_passages(select_top_k(_CORPUS_PAIRS, "session_id, turn_no", CHUNK_TIEBREAK_ORDER)))}
"""

_STORED_PAIRS = score_pairs(
    f"(SELECT session_id, turn_no, embedding FROM {_TURNS})", "chunk_vectors"
)

PLAIN_VS_RAG_ANSWERS = f"""
SELECT session_id, turn_no, rag.question, n_hits,
    plain.answer AS plain_answer, rag.answer AS rag_answer
FROM {_replay_turns(_with_passages(select_top_k(_STORED_PAIRS, "session_id, turn_no")))} rag
JOIN {_PLAIN_REPLAY} plain USING (session_id, turn_no)
"""
