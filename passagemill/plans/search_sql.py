"""What the exact plans of `passagemill.plans.search` return, in DuckDB SQL."""

from passagemill.plans.common_sql import (
    LATER_CHUNK_WINS,
    best,
    chunks,
    cosine,
    embedded,
    nonzero,
    scored,
    topic_chunks,
    usable,
)
from passagemill.plans.indexing_sql import CELL_MEMBERSHIP

_PAIRS = scored("saved_questions", "chunk_vectors")
_TRUE_HITS = best(_PAIRS, "question_id")
_QUESTION_TEXTS = embedded(
    "(SELECT question_id, question FROM saved_questions)", "question"
)
_TOPIC_PAIRS = scored(_QUESTION_TEXTS, embedded(topic_chunks()))
_TYPED = embedded("(SELECT 'choices of gaming pc' AS question)", "question")

BEST_PASSAGES_FOR_TYPED_QUESTION = f"""
SELECT hit_rank, answer_id, chunk_no, chunk, score
FROM {best(scored(_TYPED, embedded(chunks("answers"))), "question", LATER_CHUNK_WINS)}
"""

BEST_TOPIC_PASSAGES = f"""
SELECT question_id, hit_rank, answer_id, chunk_no, chunk, score
FROM {best(_TOPIC_PAIRS, "question_id", LATER_CHUNK_WINS)}
"""

_BEST_OF_EACH_THREAD = f"""(
    SELECT * EXCLUDE (hit_rank)
    FROM {best(_TOPIC_PAIRS, "question_id, thread_id", LATER_CHUNK_WINS, k="1")}
    WHERE thread_id IS NOT NULL)"""

BEST_THREADS = f"""
SELECT question_id, hit_rank, thread_id, answer_id, chunk_no, score
FROM {best(_BEST_OF_EACH_THREAD, "question_id", LATER_CHUNK_WINS)}
"""

NEAREST_CHUNKS = (
    f"SELECT question_id, hit_rank, chunk_id, chunk, score FROM {_TRUE_HITS}"
)

INDEX_SCORES = f"""
SELECT question_id, hit_rank, chunk_id, round_even((1 + score) / 2, 3) AS score FROM {_TRUE_HITS}
"""

_REQUEST_PAIRS = scored(
    "(SELECT DISTINCT ON (request_id) request_id, topn, embedding FROM search_requests)",
    "(SELECT chunk_id, embedding FROM chunk_vectors)",
)

EXACT_HITS_OF_REQUESTS = f"""
SELECT request_id, hit_rank, chunk_id, score, chunk
FROM {best(_REQUEST_PAIRS, "request_id", k="coalesce(topn, 10)")}
JOIN chunk_vectors USING (chunk_id)
"""

_MATCHING_PAIRS = f"""(
    SELECT * FROM {_PAIRS} JOIN (
        SELECT set_id, chunk_id FROM keyword_sets, chunk_vectors
        WHERE len([word FOR word IN keywords IF NOT contains(chunk, word)]) = 0
    ) USING (chunk_id))"""

NEAREST_MATCHING_CHUNKS = f"""
SELECT set_id, question_id, hit_rank, chunk_id, score
FROM {best(_MATCHING_PAIRS, "set_id, question_id")}
"""

_BEST_OF_EACH_TEXT = f"""(
    SELECT *, count(*) OVER (PARTITION BY question_id, chunk) AS n_copies FROM {_PAIRS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY question_id, chunk ORDER BY score DESC, chunk_id DESC))"""

NEAREST_DISTINCT_TEXTS = f"""
SELECT question_id, hit_rank, chunk_id, chunk, score, n_copies
FROM {best(_BEST_OF_EACH_TEXT, "question_id")}
"""

HITS_PER_SNAPSHOT = f"""
WITH hits AS (
    SELECT *, dense_rank() OVER (ORDER BY exec_date) AS day_no
    FROM {best(_PAIRS, "exec_date, question_id")})
SELECT exec_date, question_id, hit_rank, chunk_id, score, NOT EXISTS (
    FROM hits b WHERE (b.question_id, b.chunk, b.day_no) = (a.question_id, a.chunk, a.day_no - 1)
) AS is_new
FROM hits a
"""

_CENTROIDS = "(SELECT cell_id, centroid AS embedding FROM start_centroids)"

_PROBES = f"""(
    SELECT question_id, cell_id,
        row_number() OVER (PARTITION BY question_id ORDER BY score DESC, cell_id) AS probe_no
    FROM {scored("saved_questions", _CENTROIDS)})"""

_PLACED_PAIRS = f"""(
    SELECT * FROM {_PAIRS}
    LEFT JOIN ({CELL_MEMBERSHIP}) USING (chunk_id)
    LEFT JOIN {_PROBES} USING (question_id, cell_id))"""

NEAREST_IN_FOUR_CELLS = f"""
SELECT question_id, hit_rank, chunk_id, cell_id, score
FROM {best(f"(SELECT * FROM {_PLACED_PAIRS} WHERE probe_no <= 4)", "question_id")}
"""

RECALL_BY_PROBES = f"""
SELECT n_probes,
    count(*) FILTER (hit_rank <= 10) AS n_true,
    count(*) FILTER (hit_rank <= 10 AND probe_no <= n_probes) AS n_found,
    count(*) FILTER (probe_no <= n_probes) AS n_scanned,
    n_found / nullif(n_true, 0) AS recall
FROM unnest([1, 2, 4, 8, 16, 32]) AS settings(n_probes)
LEFT JOIN {best(_PLACED_PAIRS, "question_id", k="hit_rank")} ON true
GROUP BY n_probes
"""

_WITH_USABLE = f"""
WITH q AS MATERIALIZED {usable("saved_questions")}, v AS MATERIALIZED {usable("chunk_vectors")}"""

_CUT_PAIRS = f"""(
    SELECT question_id, chunk_id, width,
        round({cosine("q.embedding[:width]", "v.embedding[:width]")}, 9) AS score
    FROM q, v, unnest([5, 10, 32, 64]) AS widths(width)
    WHERE {nonzero("q.embedding[:width]")} AND {nonzero("v.embedding[:width]")})"""

RECALL_BY_WIDTH = f"""{_WITH_USABLE}, hits AS {best(_CUT_PAIRS, "question_id, width")}
SELECT q.question_id, n_dims, count(whole.chunk_id)::INT AS n_true,
    count(cut.chunk_id)::INT AS n_found
FROM q CROSS JOIN unnest([5, 10, 32]) AS settings(n_dims)
LEFT JOIN hits whole ON whole.question_id = q.question_id AND whole.width = 64
LEFT JOIN hits cut
    ON cut.question_id = q.question_id AND cut.width = n_dims AND cut.chunk_id = whole.chunk_id
GROUP BY ALL
"""

# The cosine's last digits are noise, which would hide that a score such as 437.5 is an exact half.
_CLEAN_COSINE = f"round({cosine('q.embedding', 'v.embedding')}, 14)"

SCORE_HISTOGRAM = f"""{_WITH_USABLE}, counts AS (
    SELECT question_id, round_even(1000 * (1 + {_CLEAN_COSINE}) / 2, 0)::INT AS score_milli,
        count(*) AS n_chunks
    FROM q, v GROUP BY ALL)
SELECT *,
    sum(n_chunks) OVER (PARTITION BY question_id ORDER BY score_milli DESC)::BIGINT AS n_at_least
FROM counts
"""
