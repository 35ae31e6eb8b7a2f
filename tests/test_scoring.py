import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.functions.scoring import top_k_pairs, rough_candidates
from tests.brute_force import l2_normalize


def brute_force(queries, vectors, k_values, labels):
    expected = []
    for query_idx, scores in enumerate(
        (l2_normalize(queries) @ l2_normalize(vectors).T).round(9)
    ):
        order = np.argsort(-scores, kind="stable")
        if labels is not None:
            order = order[np.sort(np.unique(labels[order], return_index=True)[1])]
        expected += [(query_idx, row_idx) for row_idx in order[: k_values[query_idx]]]
    return expected


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    n_questions=st.sampled_from([1, 7, 300]),
    n_rows=st.sampled_from([1, 5, 90, 5000]),
    n_labels=st.sampled_from([None, 1, 4, 500]),
    many_ties=st.booleans(),
)
def test_top_k_pairs_matches_brute_force(
    seed, n_questions, n_rows, n_labels, many_ties
):
    rng = np.random.default_rng(seed)

    def generate_vectors(count):
        values = (
            rng.choice([-1, 1, 2], (count, 4))
            if many_ties
            else rng.normal(size=(count, 24))
        )
        return values.astype(np.float32)

    queries = generate_vectors(n_questions)
    vectors = generate_vectors(n_rows)
    k_values = rng.choice([1, 10, 10, 40], n_questions)
    labels = None if n_labels is None else rng.integers(n_labels, size=n_rows)
    pairs = top_k_pairs(queries, vectors, k_values, labels)
    assert list(zip(pairs.question, pairs.row)) == brute_force(
        queries, vectors, k_values, labels
    )


def test_top_k_pairs_resolves_score_differences_below_float32_precision():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 64)).astype(np.float32)
    vectors = (query + rng.normal(size=(3000, 64)) * 3e-4).astype(np.float32)
    pairs = top_k_pairs(query, vectors, np.array([10]))
    assert list(zip(pairs.question, pairs.row)) == brute_force(
        query, vectors, [10], None
    )


def test_rough_candidates_returns_exact_unrounded_cosine_similarities():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 64))
    vectors = rng.normal(size=(500, 64))
    pairs, approx_scores = rough_candidates(
        query, vectors, np.array([5]), np.array([-np.inf])
    )
    expected_scores = np.sort(l2_normalize(vectors) @ l2_normalize(query[0]))[::-1][:5]
    np.testing.assert_allclose(pairs.score, expected_scores, rtol=0, atol=1e-14)
    np.testing.assert_allclose(approx_scores, expected_scores, rtol=0, atol=1e-6)

    filtered_pairs, _ = rough_candidates(
        query, vectors, np.array([5]), expected_scores[2:3]
    )
    assert filtered_pairs.row.tolist() == pairs.row[:3].tolist()
