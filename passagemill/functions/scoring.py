"""Top-k cosine similarity search between a block of questions and a block of stored vectors.

A float32 matrix product prefilters the block, and only pairs that could be in the top k are
rescored in float64. The prefilter includes a tolerance for its own rounding error, so it never
changes the result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from passagemill.functions.matrices import row_dots, normalize_rows, factorize

# Compare similarities at nine decimal places so that mathematically equal scores tie.
SCORE_DECIMALS = 9

# These sizes keep the intermediate matrices within the CPU cache.
_QUESTION_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 4096
_RESCORE_BATCH_ELEMENTS = 1 << 15

_STRIPES_PER_HIT = 8


class Pairs(NamedTuple):
    """Scored pairs, as indices into the question block and the stored vector block."""

    question: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def take(self, indices: np.ndarray) -> "Pairs":
        return Pairs(*(column[indices] for column in self))


class _Candidates(NamedTuple):
    """Pairs that passed the prefilter, with their unit vectors and search parameters."""

    pairs: Pairs
    questions: np.ndarray
    rows: np.ndarray
    depth: np.ndarray
    labels: np.ndarray | None


def top_k_pairs(
    questions: np.ndarray,
    rows: np.ndarray,
    k: np.ndarray,
    labels: np.ndarray | None = None,
    floor: np.ndarray | float = -np.inf,
) -> Pairs:
    """Return the ``k[i]`` most similar rows for each question ``i``, breaking ties by row order.

    With ``labels``, only the best row per label is considered. Rows scoring below their question's
    ``floor`` by more than the rounding tolerance are excluded.
    """

    def select_exact(batch: _Candidates) -> tuple[Pairs, np.ndarray]:
        pairs = _rescore(batch.pairs, batch.questions, batch.rows)
        pairs = pairs._replace(score=pairs.score.round(SCORE_DECIMALS) + 0.0)
        pairs = _keep_top_k(pairs, batch.depth, batch.labels)
        return pairs, pairs.score

    return _search_in_batches(questions, rows, k, labels, floor, select_exact)[0]


def exact_candidates(
    questions: np.ndarray, rows: np.ndarray, depth: np.ndarray, floor: np.ndarray
) -> tuple[Pairs, np.ndarray]:
    """Return the result of `top_k_pairs` and its ranking scores, which equal the pair scores."""
    pairs = top_k_pairs(questions, rows, depth, floor=floor)
    return pairs, pairs.score


def rough_candidates(
    questions: np.ndarray, rows: np.ndarray, depth: np.ndarray, floor: np.ndarray
) -> tuple[Pairs, np.ndarray]:
    """Like `exact_candidates`, but rank in float32 and leave the pair scores unrounded."""

    def select_approx(batch: _Candidates) -> tuple[Pairs, np.ndarray]:
        pairs = _keep_top_k(batch.pairs, batch.depth, None)
        return _rescore(pairs, batch.questions, batch.rows), pairs.score

    return _search_in_batches(questions, rows, depth, None, floor, select_approx)


def _search_in_batches(
    questions: np.ndarray,
    rows: np.ndarray,
    depth: np.ndarray,
    labels: np.ndarray | None,
    floor: np.ndarray | float,
    select_pairs: Callable[[_Candidates], tuple[Pairs, np.ndarray]],
) -> tuple[Pairs, np.ndarray]:
    """Prefilter rows per question batch, apply ``select_pairs`` and concatenate the results."""
    depth, floor = np.minimum(depth.astype(np.int64), len(rows)), np.broadcast_to(
        floor, len(depth)
    )
    row_indices = _prune_duplicate_vectors(rows, labels, depth.max())
    labels = None if labels is None else labels[row_indices]
    rows = normalize_rows(rows[row_indices])
    rows_f32 = rows.astype(np.float32)

    results = []
    for start in range(0, len(questions), _QUESTION_BATCH_SIZE):
        span = slice(start, start + _QUESTION_BATCH_SIZE)
        batch = normalize_rows(questions[span])
        candidates = _find_candidate_pairs(
            batch.astype(np.float32), rows_f32, depth[span], labels, floor[span]
        )
        pairs, rank_scores = select_pairs(
            _Candidates(candidates, batch, rows, depth[span], labels)
        )
        results.append(
            (pairs.question + start, row_indices[pairs.row], pairs.score, rank_scores)
        )
    *columns, rank_scores = map(np.concatenate, zip(*results))
    return Pairs(*columns), rank_scores


def _prune_duplicate_vectors(
    rows: np.ndarray, labels: np.ndarray | None, depth: int
) -> np.ndarray:
    """Return the indices of the first ``depth`` copies of each vector, at most one per label.

    Later duplicates can never rank in the top ``depth``.
    """
    as_bytes = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes),
        len(rows),
        [None, pa.py_buffer(np.ascontiguousarray(rows))],
    )
    vector_ids = factorize(as_bytes)
    indices = np.arange(len(rows))
    if labels is not None:
        indices = np.flatnonzero(_cumcount(vector_ids << 32 | labels) == 0)
    return indices[_cumcount(vector_ids[indices]) < depth]


def _find_candidate_pairs(
    questions: np.ndarray,
    rows: np.ndarray,
    depth: np.ndarray,
    labels: np.ndarray | None,
    min_scores: np.ndarray,
) -> Pairs:
    """Return the pairs that could rank in the top ``depth``, in row order for each question."""
    tolerance = np.finfo(np.float32).eps * (rows.shape[1] + 4)
    max_depth = depth.max()
    question_ids = np.arange(len(questions))
    top_scores = np.full((len(questions), max_depth), -np.inf, np.float32)
    # Each label may contribute only one top score, so process labelled rows in a single batch.
    batch_size = max(_ROW_BATCH_SIZE, max_depth) if labels is None else len(rows)
    results = []
    for start in range(0, len(rows), batch_size):
        scores = rows[start : start + batch_size] @ questions.T
        top_scores = np.sort(
            np.hstack([top_scores, _group_max_scores(scores, max_depth, labels).T])
        )[:, -max_depth:]
        floor = (
            np.maximum(
                top_scores[question_ids, max_depth - depth],
                min_scores,
                dtype=np.float32,
            )
            - tolerance
        )
        candidate_indices = np.flatnonzero(scores >= floor)
        row, question = np.divmod(candidate_indices, len(questions))
        results.append((question, row + start, scores.ravel()[candidate_indices]))
    pairs = Pairs(*map(np.concatenate, zip(*results)))
    pairs = pairs.take(pairs.score >= floor[pairs.question])
    if labels is None:
        return pairs
    # One label may dominate a block, so keep only rows within tolerance of their label's best score.
    group_keys = (pairs.question, labels[pairs.row])
    label_max_scores = np.full((len(questions), labels.max() + 1), -np.inf, np.float32)
    np.maximum.at(label_max_scores, group_keys, pairs.score)
    return pairs.take(pairs.score >= label_max_scores[group_keys] - tolerance)


def _group_max_scores(
    scores: np.ndarray, depth: int, labels: np.ndarray | None
) -> np.ndarray:
    """Return the maximum scores of disjoint row groups, which is much cheaper than an exact top k."""
    n_rows, n_questions = scores.shape
    n_groups = min(n_rows, _STRIPES_PER_HIT * depth)
    if labels is None:
        return (
            scores[: n_rows - n_rows % n_groups]
            .reshape(-1, n_groups, n_questions)
            .max(axis=0)
        )
    order = np.argsort(labels % n_groups)
    boundaries = np.flatnonzero(np.diff(labels[order] % n_groups)) + 1
    return np.stack(
        [scores[indices].max(axis=0) for indices in np.split(order, boundaries)]
    )


def _rescore(pairs: Pairs, questions: np.ndarray, rows: np.ndarray) -> Pairs:
    scores = np.empty(len(pairs.row))
    batch_size = max(1, _RESCORE_BATCH_ELEMENTS // rows.shape[1])
    for start in range(0, len(scores), batch_size):
        span = slice(start, start + batch_size)
        scores[span] = row_dots(questions[pairs.question[span]], rows[pairs.row[span]])
    return pairs._replace(score=scores)


def _keep_top_k(pairs: Pairs, k: np.ndarray, labels: np.ndarray | None) -> Pairs:
    pairs = pairs.take(np.lexsort((-pairs.score, pairs.question)))
    if labels is not None:
        pairs = pairs.take(_cumcount(pairs.question << 32 | labels[pairs.row]) == 0)
    return pairs.take(_cumcount(pairs.question) < k[pairs.question])


def _cumcount(values: np.ndarray) -> np.ndarray:
    """Count the prior occurrences of each value. Values must be non-negative."""
    order = np.argsort(values, kind="stable")
    indices = np.arange(len(values))
    run_starts = np.where(np.diff(values[order], prepend=-1) != 0, indices, 0)
    counts = np.empty_like(indices)
    counts[order] = indices - np.maximum.accumulate(run_starts)
    return counts
