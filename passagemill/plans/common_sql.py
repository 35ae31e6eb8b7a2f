"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

The SQL is deliberately brute force and spells out its own constants, so that it shares no logic
with the plans that it checks.
"""

ON_TOPIC = "contains(text, 'game') AND contains(text, 'hardware')"


def finite(vector: str) -> str:
    return f"len([x FOR x IN {vector} IF isfinite(x)]) = len({vector})"


def nonzero(vector: str) -> str:
    return f"len([x FOR x IN {vector} IF x <> 0]) > 0"


def usable(table: str, vector: str = "embedding") -> str:
    return f"""(
    SELECT * FROM {table} WHERE len({vector}) = 64 AND {finite(vector)} AND {nonzero(vector)})"""


def quantized(vector: str, cut: str = "trunc") -> str:
    return f"[{cut}(y::DOUBLE * 100000 + 0.5) / 100000 FOR y IN {vector}]"


def dot(left: str, right: str) -> str:
    return f"list_dot_product(({left})::DOUBLE[], ({right})::DOUBLE[])"


def norm(vector: str) -> str:
    return f"sqrt({dot(vector, vector)})"


def cosine(left: str, right: str) -> str:
    return f"list_cosine_similarity(({left})::DOUBLE[], ({right})::DOUBLE[])"


def chunks(corpus: str) -> str:
    return f"""(
    SELECT * EXCLUDE (text), substr(text, chunk_no * 512 + 1, 512) AS chunk
    FROM (SELECT *, unnest(range((length(text) + 511) // 512))::INT AS chunk_no FROM {corpus}))"""


def topic_chunks(corpus: str = "answers") -> str:
    return chunks(
        f"(SELECT * REPLACE (left(text, 5120) AS text) FROM {corpus} WHERE {ON_TOPIC})"
    )


def embedded(table: str, text: str = "chunk") -> str:
    """The table with the word-hashing ``embedding`` of a text column."""
    return rf"""(
    SELECT * EXCLUDE (hashes),
        [coalesce(list_sum([1 - 2 * (h // 64 % 2) FOR h IN hashes IF h % 64 = i]), 0)
         FOR i IN range(64)]::FLOAT[] AS embedding
    FROM (
        SELECT *, [('0x' || left(md5(word), 8))::BIGINT
                   FOR word IN regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')] AS hashes
        FROM {table}))"""


def scored(questions: str, rows: str) -> str:
    """Every pair of a usable question and a usable row, with its ``score``."""
    return f"""(
    WITH q AS MATERIALIZED {usable(questions)}, r AS MATERIALIZED {usable(rows)}
    SELECT q.* EXCLUDE (embedding), r.* EXCLUDE (embedding),
        round({cosine("q.embedding", "r.embedding")}, 9) AS score
    FROM q, r)"""


def best(pairs: str, group: str, ties: str = "chunk_id DESC", k: str = "10") -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY score DESC, {ties})::INT AS hit_rank
    FROM {pairs} QUALIFY hit_rank <= {k})"""


def prompt(context: str, question: str) -> str:
    return (
        rf"E'\nWith the conversation context: ' || {context}"
        rf" || E'\nPlease answer ' || {question} || E'\n\n'"
    )


LATER_CHUNK_WINS = "answer_id DESC, chunk_no DESC"

INDEXABLE = f"""(
    SELECT * FROM (SELECT *, {quantized("embedding")} AS em FROM {usable("chunk_vectors")})
    WHERE {nonzero("em")})"""

UPDATED_ANSWERS = """(
    SELECT *, NULL::TIMESTAMP AS changed_at FROM answers ANTI JOIN answer_updates USING (answer_id)
    UNION ALL
    SELECT answer_id, thread_id, text, votes, changed_at FROM answer_updates
    QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT is_deleted)"""
