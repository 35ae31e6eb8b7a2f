import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passagemill.llm import prefix_filter
from passagemill.llm.arrays import mix64, lengths_to_offsets
from passagemill.llm.components import connected_components
from passagemill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from passagemill.llm.prefix_filter import PrefixFilter
from passagemill.llm.set_sketch import JointLikelihood, shingle_sets, compute_sketches
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, settings, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles_of(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def is_near_duplicate(left, right):
    n_common = len(left & right)
    return n_common > 0 and 100 * n_common >= 75 * (len(left) + len(right) - n_common)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def brute_force(rows):
    sets = [shingles_of(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    for i, members in find_connected_components(range(len(rows)), edges).items():
        min_doc_id = min({rows[member][0] for member in members} - {None}, default=None)
        yield rows[i][0], len(sets[i]), min_doc_id, rows[i][0] == min_doc_id


def sketches(*sets, n_registers=128):
    elements = mix64(np.concatenate(sets).astype(np.uint64))
    return compute_sketches(
        elements, lengths_to_offsets(list(map(len, sets))), n_registers
    )


@hypothesis_settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉ  \n"), min_size=2, max_size=6))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    hashed = [set(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])]
    expected = list(map(shingles_of, texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hashed[a] & hashed[b]) == len(expected[a] & expected[b])


@pytest.mark.parametrize("size", [2, 50, 200_000])
def test_sketch_of_union_equals_elementwise_max(size):
    elements = np.arange(size)
    left, right, empty = sketches(
        elements[: size // 2], elements[size // 3 :], elements[:0]
    )
    assert (np.maximum(left, right) == sketches(elements)[0]).all() and not empty.any()


@pytest.mark.parametrize(
    ("n_left", "n_right", "n_common"), [(70, 70, 60), (30, 400, 25), (4, 3, 3)]
)
def test_joint_estimate_is_unbiased_and_register_collisions_are_independent(
    n_left, n_right, n_common
):
    starts = 1000 * np.arange(1, 601)
    left = sketches(*(start + np.arange(n_left) for start in starts))
    right = sketches(
        *(start + n_left - n_common + np.arange(n_right) for start in starts)
    )
    similarity = n_common / (n_left + n_right - n_common)
    estimates = JointLikelihood(
        left, right, np.full(600, n_left), np.full(600, n_right)
    ).estimate()
    collision_rates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 1.02 * collision_rates.std()
    assert collision_rates.std() == pytest.approx(
        (similarity * (1 - similarity) / 128) ** 0.5, rel=0.15
    )


def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_dissimilar_pairs():
    def get_candidate_mask(n_shared_words):
        sides = [
            [
                f"{generate_text(i, n_shared_words)} {generate_text(seed_offset + i, 74 - n_shared_words)}"
                for i in range(500)
            ]
            for seed_offset in (1000, 2000)
        ]
        (n_left, _, left), (n_right, _, right) = (
            SimilarityConfig().sketches(pa.array(s)) for s in sides
        )
        return SimilarityConfig().plausible(
            left, right, pa.array(n_left), pa.array(n_right)
        )[0]

    assert get_candidate_mask(64).all() and not get_candidate_mask(34).any()


def test_edge_cases_clusters_chains_and_boilerplate_match_brute_force(spark):
    base_text = generate_text(10, 120)
    boilerplate = generate_text(11, 70)
    chain_words = generate_text(12, 400).split()
    texts = [apply_random_edits(base_text, i, i % 7) for i in range(150)]
    texts += [f"{boilerplate} {generate_text(100 + i, 6 + i % 40)}" for i in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        generate_text(13, 34),
        generate_text(13, 44),
        generate_text(14, 34),
        generate_text(14, 45),
    ]
    random.Random(0).shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    assert collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == sort_rows(brute_force(rows))


def test_prefix_filter_has_no_false_negatives_and_skips_boilerplate_only_pairs(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randrange(1, 14))) for _ in range(80)]
    sets += [{*range(100, 160), *range(1000 * i, 1000 * i + 11)} for i in range(1, 200)]
    sets_df = create_df(
        spark, list(enumerate(map(list, sets))), "set_id bigint, shingles array<bigint>"
    )
    singleton_label = F.col("set_id").alias("label")
    candidate_dfs = PrefixFilter(sets_df, 75).propose(
        lambda df: df.select("*", singleton_label)
    )
    pairs = [
        pair
        for candidate_df in candidate_dfs
        for pair in collect_sorted_tuples(candidate_df)
    ]
    true_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_near_duplicate(sets[a], sets[b])
    }
    assert (
        len(true_pairs) > 100 and true_pairs <= set(pairs) and max(map(max, pairs)) < 80
    )


def test_prefix_filter_avoids_cluster_self_join_when_hub_is_in_another_cluster(
    spark, monkeypatch
):
    short_sets = [(i, [*range(40), 1000 + i]) for i in range(300)]
    long_sets = [(i, [*range(100, 240), 1000 + i]) for i in range(300, 700)]
    combined_set = (700, [*range(40), *range(100, 240)])
    unclustered_set = (701, [*range(40), 5000])
    sets_df = create_df(
        spark,
        [*short_sets, *long_sets, combined_set, unclustered_set],
        "set_id bigint, shingles array<bigint>",
    )
    label = F.expr(
        "CASE WHEN set_id < 300 THEN 0 WHEN set_id <= 700 THEN 300 ELSE set_id END"
    )
    join_input_counts = []
    original_pairs = prefix_filter._pairs

    def spy_pairs(df, *args):
        join_input_counts.append(df.count())
        return original_pairs(df, *args)

    monkeypatch.setattr(prefix_filter, "_pairs", spy_pairs)
    candidate_dfs = PrefixFilter(sets_df, 75).propose(
        lambda df: df.withColumn("label", label)
    )
    pairs = [
        pair
        for candidate_df in candidate_dfs
        for pair in collect_sorted_tuples(candidate_df)
    ]
    assert pairs == [(set_id, 701) for set_id, _ in short_sets] and max(
        join_input_counts
    ) < 40 * len(short_sets)


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(150)] + [(500, 501 + i) for i in range(150)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    with settings(spark, {"spark.passagemill.lastLinks.maxRows": 60}):
        labels = collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        len(labels) == len(expected)
        and find_connected_components(expected, labels) == expected
    )
    assert len({label for _, label in labels}) == len(set(expected.values()))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
