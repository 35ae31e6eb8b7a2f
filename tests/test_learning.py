"""Validate trained centroids, projections, codes and word vectors against NumPy or held-out data."""

import random

import numpy as np
import pytest

from passagemill.index.store import load_cells
from passagemill.jobs.indexing import train_and_store_cells
from passagemill.models.words import spaced
from passagemill.operators import text_model
from passagemill.operators.clustering import train_index_cells
from passagemill.operators.training import sum_over_batches
from passagemill.plans import embedding, indexing, vectors
from passagemill.sources.tables import read_table
from tests.brute_force import ReferenceVectorStore, is_valid_vector, l2_normalize
from tests.support import create_df, read_rows


def start_centroids(data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "start_centroids")
        if is_valid_vector(row["centroid"])
    ]
    rows.sort(key=lambda row: row["cell_id"])
    matrix = np.array([row["centroid"] for row in rows]).reshape(-1, 64)
    return [row["cell_id"] for row in rows], l2_normalize(matrix)


def group_by_nearest_centroid(unit_vectors, centroids):
    assignments = (
        (unit_vectors @ centroids.T).round(9).argmax(axis=1) if len(centroids) else []
    )
    return [unit_vectors[assignments == cell] for cell in range(len(centroids))]


def assert_cell_stats_match(rows, unit_vectors):
    centroids = np.array([row.centroid for row in rows]).reshape(-1, 64)
    for row, centroid, members in zip(
        rows, centroids, group_by_nearest_centroid(unit_vectors, centroids)
    ):
        assert np.linalg.norm(centroid) == pytest.approx(1)
        assert row.n_chunks == len(members)
        assert row.mean_cosine == (
            pytest.approx((members @ centroid).mean()) if row.n_chunks else None
        )


def build_matrix_in_store_order(table, column, store, dim):
    values_by_id = dict(zip(table["chunk_id"].to_pylist(), table[column].to_pylist()))
    assert table.num_rows == len(values_by_id) == len(store.place)
    matrix = np.array([values_by_id[chunk_id] for chunk_id in store.place]).reshape(
        -1, dim
    )
    output_by_vector = {}
    for vector, output in zip(store.vectors, matrix):
        assert (output_by_vector.setdefault(tuple(vector), output) == output).all()
    return matrix


def test_refine_centroids_matches_five_spherical_k_means_iterations(spark, any_tables):
    unit_vectors, (cell_ids, centroids) = ReferenceVectorStore(
        any_tables
    ).units, start_centroids(any_tables)
    for _ in range(5):
        for cell, members in enumerate(
            group_by_nearest_centroid(unit_vectors, centroids)
        ):
            if members.sum(axis=0).any():
                centroids[cell] = l2_normalize(members.sum(axis=0))
    rows = sorted(indexing.refine_centroids(spark, any_tables).collect())
    assert [row.cell_id for row in rows] == cell_ids
    assert np.allclose(
        np.reshape([row.centroid for row in rows], (-1, 64)), centroids, atol=1e-12
    )
    assert_cell_stats_match(rows, unit_vectors)


def test_trained_cells_are_non_empty_and_no_worse_than_initial_centroids(
    spark, any_tables
):
    unit_vectors, (_, initial_centroids) = ReferenceVectorStore(
        any_tables
    ).units, start_centroids(any_tables)
    rows = sorted(indexing.train_index_centroids(spark, any_tables).collect())
    assert [row.cell_no for row in rows] == list(range(len(rows)))
    assert len(rows) <= len(read_rows(any_tables, "start_centroids"))
    assert all(row.n_chunks for row in rows) and sum(
        row.n_chunks for row in rows
    ) == len(unit_vectors)
    assert_cell_stats_match(rows, unit_vectors)
    baseline = sum(
        np.linalg.norm(members.sum(axis=0))
        for members in group_by_nearest_centroid(unit_vectors, initial_centroids)
    )
    assert sum(row.n_chunks * row.mean_cosine for row in rows) >= baseline - 1e-6


def test_cells_are_trained_and_stored_without_initial_centroids(
    spark, sample_tables, tmp_path
):
    vectors_df = read_table(spark, sample_tables, "chunk_vectors")
    path = str(tmp_path / "cells")
    clustering, n_skipped = train_and_store_cells(vectors_df, path, 64, n_cells=12)
    assert n_skipped == vectors_df.count() - len(
        ReferenceVectorStore(sample_tables).place
    )
    stored_cells = load_cells(spark, path)
    assert (
        len(stored_cells) == 12 and stored_cells.capacity == clustering.cells.capacity
    )
    assert np.allclose(stored_cells.centroids, clustering.cells.centroids)


def test_reduce_dimensions_finds_optimal_orthonormal_projection(spark, any_tables):
    store = ReferenceVectorStore(any_tables)
    table = vectors.reduce_dimensions(spark, any_tables).toArrow()
    reduced = build_matrix_in_store_order(table, "reduced", store, 16)
    if len(reduced):
        centred = store.vectors - store.vectors.mean(axis=0)
        max_sum_of_squares = np.square(
            np.linalg.svd(centred, compute_uv=False)[:16]
        ).sum()
        assert np.square(reduced).sum() == pytest.approx(max_sum_of_squares, rel=1e-9)
        assert np.abs(reduced.mean(axis=0)).max() <= 1e-9 * np.abs(centred).max()
        norms = [np.linalg.norm(matrix, axis=1) for matrix in (reduced, centred)]
        assert (norms[0] <= norms[1] * (1 + 1e-9)).all()


def test_product_quantization_codes_decode_close_to_original_vectors(spark, any_tables):
    store = ReferenceVectorStore(any_tables)
    table = vectors.compress_vectors(spark, any_tables).toArrow()
    codes = build_matrix_in_store_order(table, "code", store, 16)
    decoded = build_matrix_in_store_order(table, "decoded", store, 64)
    assert ((0 <= codes) & (codes <= 255)).all()
    codebook = {}
    for code, subvectors in zip(codes, decoded.reshape(-1, 16, 4).tolist()):
        for codebook_key, subvector in zip(enumerate(code), subvectors):
            assert codebook.setdefault(codebook_key, subvector) == subvector
    assert (l2_normalize(decoded) * store.units).sum() >= 0.95 * len(codes)


def test_trained_word_vectors_match_held_out_texts_without_word_overlap(
    spark, tmp_path
):
    rng = random.Random(0)
    topics = [[f"topic{topic}word{i}" for i in range(30)] for topic in range(8)]
    fillers = [f"filler{i}" for i in range(20)]
    texts = [
        (" ".join(rng.sample(words, 6) + rng.sample(fillers, 6)),)
        for words in topics * 100
    ]
    path = str(tmp_path / "model")
    trained_model = text_model.train_embedder(
        create_df(spark, texts, "chunk string"), dim=10
    )
    text_model.save_embedder(spark, path, trained_model)
    model = text_model.load_embedder(spark, path)
    assert model.name == trained_model.name

    passage_vectors = model.embed_documents(
        [" ".join(words[:5] + fillers[:3]) for words in topics]
    )
    query_vectors = model.embed_queries(
        [" ".join(rng.sample(words[5:], 2)) for words in topics * 20]
    )
    assert (
        np.mean(
            (query_vectors @ passage_vectors.T).argmax(axis=1) == np.tile(range(8), 20)
        )
        >= 0.95
    )
    assert not model.embed_queries(["", "never seen"]).any()


def test_trained_model_embeds_every_chunk_and_question(spark, any_tables):
    table = embedding.train_text_embedder(spark, any_tables).toArrow()
    n_chunks = sum(
        -(-len(row["text"] or "") // 512) for row in read_rows(any_tables, "answers")
    )
    assert table["kind"].to_pylist().count("chunk") == n_chunks
    assert table.num_rows == n_chunks + len(read_rows(any_tables, "saved_questions"))
    norms = np.linalg.norm(np.reshape(table["embedding"].to_pylist(), (-1, 64)), axis=1)
    has_word = [bool(spaced(text).split()) for text in table["text"].to_pylist()]
    is_chunk = np.array(table["kind"]) == "chunk"
    assert (
        set(norms.round(5)) <= {0, 1} and (norms.round(5) == has_word)[is_chunk].all()
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"word{i}" for i in range(80_000)]
    texts = [
        (" ".join(words[start : start + 40]),) for start in range(0, len(words), 40)
    ]
    model = text_model.train_embedder(
        create_df(spark, texts, "chunk string"), dim=4, passes=1
    )
    assert model.embed_documents(words).any(axis=1).all()


def test_training_raises_when_model_exceeds_broadcast_limit(spark, tiny_limits):
    df = spark.range(20_000).selectExpr(
        "'text' AS chunk", "array(float(1), float(id)) embedding"
    )
    with pytest.raises(ValueError, match="word features are needed"):
        text_model.train_embedder(df)
    with pytest.raises(ValueError, match="24 centroids are needed"):
        train_index_cells(df, 2)


def test_index_cells_are_trained_on_all_valid_vectors(spark):
    vectors = np.random.default_rng(0).normal(1, 1, size=(9000, 3)).astype(np.float32)
    vectors_with_nulls = [None] * 50_000 + vectors.tolist()
    vectors_df = create_df(
        spark, list(zip(vectors_with_nulls)), "embedding array<float>"
    )
    (centroid,) = train_index_cells(vectors_df, 3, n_cells=1).centroids
    assert centroid == pytest.approx(
        l2_normalize(l2_normalize(vectors).sum(axis=0)), abs=1e-12
    )


def test_sum_over_batches_aggregates_large_arrays(spark):
    pattern = np.arange(3 * 1500.0).reshape(3, 1500) * [[1], [0], [1]]
    total = sum_over_batches(
        spark.range(10), lambda batch: pattern * len(batch), pattern.shape
    )
    assert (total == 10 * pattern).all()
