"""Python reference implementations of search and chat, for checks that SQL cannot express."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from tests.support import read_rows


def is_valid_vector(vector) -> bool:
    is_complete = vector is not None and len(vector) == 64 and None not in vector
    return is_complete and all(map(math.isfinite, vector)) and any(vector)


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class ReferenceVectorStore:
    """In-memory store of the ``chunk_vectors`` rows that have valid embeddings."""

    def __init__(self, data_dir: str, quantized: bool = False):
        rows = [
            row
            for row in read_rows(data_dir, "chunk_vectors")
            if is_valid_vector(row["embedding"])
        ]
        if quantized:
            for row in rows:
                row["embedding"] = [
                    math.trunc(x * 100000 + 0.5) / 100000 for x in row["embedding"]
                ]
            rows = [row for row in rows if any(row["embedding"])]
        self.place = {row["chunk_id"]: i for i, row in enumerate(rows)}
        self.text = {row["chunk_id"]: row["chunk"] for row in rows}
        self.vectors = np.array([row["embedding"] for row in rows]).reshape(-1, 64)
        self.units = l2_normalize(self.vectors)

    def check_hits(self, searches: list[tuple], excluding_self: bool = False) -> None:
        """Check ``(vector, k, hit_ids)`` triples for count, uniqueness, order and recall >= 95%."""
        n_hits = n_correct = 0
        for vector, k, hit_ids in searches:
            n_expected = (
                max(0, min(k, len(self.place) - excluding_self))
                if is_valid_vector(vector)
                else 0
            )
            assert len(hit_ids) == len(set(hit_ids)) == n_expected
            if n_expected:
                scores = self.units @ l2_normalize(vector)
                hit_scores = scores[[self.place[chunk_id] for chunk_id in hit_ids]]
                assert (np.diff(hit_scores) <= 1e-9).all()
                cutoff_rank = n_expected + excluding_self
                n_correct += (
                    hit_scores
                    >= np.partition(scores, -cutoff_rank)[-cutoff_rank] - 1e-6
                ).sum()
                n_hits += n_expected
        assert n_correct >= 0.95 * n_hits


def load_answered_sessions(data_dir: str) -> list[list[dict]]:
    sessions = defaultdict(dict)
    for turn in read_rows(data_dir, "chat_turns"):
        sessions[turn["session_id"]][turn["turn_no"]] = turn
    answered_sessions = []
    for turns in sessions.values():
        answered_sessions.append([])
        for _, turn in sorted(turns.items()):
            if turn["question"].lower() == "bye":
                break
            answered_sessions[-1].append(turn)
    return answered_sessions


def compute_digest_answer(context: str, question: str) -> str:
    prompt = (
        "\nWith the conversation context: "
        + context
        + "\nPlease answer "
        + question
        + "\n\n"
    )
    return hashlib.md5(prompt.encode()).hexdigest()


def check_and_pair_turns(
    data_dir: str, store: ReferenceVectorStore, results: list[dict]
) -> list[list[tuple]]:
    """Check result completeness and hit quality; return ``(turn, result)`` pairs per session."""
    results_by_turn = {(row["session_id"], row["turn_no"]): row for row in results}
    sessions = [
        [(turn, results_by_turn[turn["session_id"], turn["turn_no"]]) for turn in turns]
        for turns in load_answered_sessions(data_dir)
    ]
    pairs = [pair for session in sessions for pair in session]
    assert len(results) == len(pairs)
    assert all(row["n_hits"] == len(row["hit_ids"]) for row in results)
    store.check_hits([(turn["embedding"], 10, row["hit_ids"]) for turn, row in pairs])
    return sessions


def check_indexed_chat(
    data_dir: str, results: list[dict], max_context_chars: int | None = None
) -> None:
    """Check hit quality and that each answer matches the one recomputed from the hits."""
    store = ReferenceVectorStore(data_dir)
    for session in check_and_pair_turns(data_dir, store, results):
        context = ""
        for turn, row in session:
            context += "".join(
                "\n AI: " + store.text[chunk_id] for chunk_id in row["hit_ids"]
            )
            prompt_context = (
                context if max_context_chars is None else context[-max_context_chars:]
            )
            assert row["answer"] == compute_digest_answer(
                prompt_context, turn["question"]
            )
            assert row.get("context_chars", len(prompt_context)) == len(prompt_context)
            context += "\n User: " + turn["question"] + " \n AI: " + row["answer"]


def check_request_hits(
    data_dir: str, store: ReferenceVectorStore, hit_ids: dict[int, list[int]]
) -> None:
    requests = {
        row["request_id"]: row for row in read_rows(data_dir, "search_requests")
    }
    assert hit_ids.keys() <= requests.keys()
    store.check_hits(
        [
            (
                row["embedding"],
                10 if row["topn"] is None else row["topn"],
                hit_ids.get(request_id, []),
            )
            for request_id, row in requests.items()
        ]
    )
