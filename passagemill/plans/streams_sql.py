"""DuckDB reference queries for the final output of exact plans in `passagemill.plans.streams`."""

from passagemill.plans.chat_sql import PLAIN_CHAT
from passagemill.plans.common_sql import UPDATED_ANSWERS, with_embedding, topic_chunks
from passagemill.plans.indexing_sql import ALL_VALID_ENTRIES
from passagemill.plans.search_sql import NEAREST_CHUNKS

CURRENT_CHUNKS = f"""
SELECT answer_id, chunk_no, chunk, embedding FROM {with_embedding(topic_chunks(UPDATED_ANSWERS))}
"""

LATEST_ENTRY_PER_TEXT = f"""{ALL_VALID_ENTRIES}
QUALIFY row_number() OVER (PARTITION BY chunk ORDER BY exec_date DESC, chunk_id DESC) = 1
"""

LOAD_ACTIVITY = """
SELECT time_bucket(INTERVAL 10 MINUTES, sent_at) AS window_start,
    count(*) AS n_attempts,
    count(*) FILTER (attempt_no > 1) AS n_retries,
    count(*) FILTER (attempt_no >= 3 AND NOT succeeded) AS n_abandoned,
    sum(if(succeeded, n_rows, 0))::BIGINT AS rows_indexed
FROM (
    SELECT DISTINCT *, coalesce(n_failed = 0 AND error_text IS NULL, false) AS succeeded
    FROM bulk_attempts)
GROUP BY ALL
"""

STANDING_QUERY_HITS = (
    f"SELECT question_id, hit_rank, chunk_id, score FROM ({NEAREST_CHUNKS})"
)

CHAT_ANSWERS = f"SELECT session_id, turn_no, context_chars, answer FROM ({PLAIN_CHAT})"
