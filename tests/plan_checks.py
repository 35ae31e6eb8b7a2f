"""Validate approximate plan results against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from passagemill.models.embedding import HashingEmbedder
from passagemill.plans import chat, corpus, indexing_sql, search, streams
from tests import brute_force
from tests.brute_force import ReferenceVectorStore, l2_normalize
from tests.support import read_rows, run_sql


def collect_results(plan, spark, data_dir):
    return plan(spark, data_dir).toArrow().to_pylist()


def group_hits_by_key(rows, key_col, hit_col):
    hits_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["hit_rank"]):
        hits_by_key[row[key_col]].append(row[hit_col])
        assert row["hit_rank"] == len(hits_by_key[row[key_col]])
    return hits_by_key


def check_ann_search(spark, data_dir):
    store = ReferenceVectorStore(data_dir, quantized=True)
    rows = collect_results(search.ann_search, spark, data_dir)
    brute_force.check_request_hits(
        data_dir, store, group_hits_by_key(rows, "request_id", "chunk_id")
    )
    query_vectors = {
        row["request_id"]: row["embedding"]
        for row in read_rows(data_dir, "search_requests")
    }
    for row in rows:
        cosine = store.units[store.place[row["chunk_id"]]] @ l2_normalize(
            query_vectors[row["request_id"]]
        )
        assert row["score"] == round(row["score"], 3)
        assert row["score"] == pytest.approx((1 + cosine) / 2, abs=0.00050001)
        assert row["chunk"] == store.text[row["chunk_id"]]


def check_neighbour_graph(spark, data_dir):
    store = ReferenceVectorStore(data_dir)
    rows = collect_results(search.neighbour_graph, spark, data_dir)
    neighbours = group_hits_by_key(rows, "chunk_id", "neighbour_id")
    assert neighbours.keys() <= store.place.keys()
    searches = [
        (store.vectors[i].tolist(), 10, neighbours[chunk_id])
        for chunk_id, i in store.place.items()
    ]
    store.check_hits(searches, excluding_self=True)
    for row in rows:
        chunk_idx = store.place[row["chunk_id"]]
        neighbour_idx = store.place[row["neighbour_id"]]
        assert (
            chunk_idx != neighbour_idx
            and abs(row["cosine"] - store.units[chunk_idx] @ store.units[neighbour_idx])
            < 1e-12
        )


def check_indexed_chat(spark, data_dir):
    brute_force.check_indexed_chat(
        data_dir, collect_results(chat.rag_chat_indexed, spark, data_dir)
    )


def check_daily_index_chat(spark, data_dir):
    entries = run_sql(data_dir, indexing_sql.ENTRIES_AFTER_TWO_RUNS).to_pydict()
    unit_vectors = l2_normalize(np.reshape(entries["em"], (-1, 64)))
    chunk_counts = Counter(entries["chunk"])
    chunk_to_idx = {chunk: i for i, chunk in enumerate(entries["chunk"])}
    rows = collect_results(chat.daily_index_chat, spark, data_dir)
    rows_by_turn = {(row["session_id"], row["turn_no"]): row for row in rows}
    sessions = brute_force.load_answered_sessions(data_dir)
    n_true_positives = 0
    assert len(rows) == sum(map(len, sessions))
    for session in sessions:
        context = ""
        for turn in session:
            row, question = (
                rows_by_turn[turn["session_id"], turn["turn_no"]],
                turn["question"],
            )
            (query_vector,) = HashingEmbedder().embed_queries([question])
            n_expected_hits = min(10, len(unit_vectors)) if query_vector.any() else 0
            assert row["n_hits"] == len(row["hits"]) == n_expected_hits
            assert all(
                row["hits"].count(chunk) <= chunk_counts[chunk] for chunk in row["hits"]
            )
            if n_expected_hits:
                cosines = unit_vectors @ l2_normalize(query_vector)
                hit_cosines = cosines[[chunk_to_idx[chunk] for chunk in row["hits"]]]
                assert (np.diff(hit_cosines) <= 1e-9).all()
                n_true_positives += (
                    hit_cosines
                    >= np.partition(cosines, -n_expected_hits)[-n_expected_hits] - 1e-6
                ).sum()
            context += "".join("\n AI: " + chunk for chunk in row["hits"])
            assert row["answer"] == brute_force.compute_digest_answer(context, question)
            context += "\n User: " + question + " \n AI: " + row["answer"]
    assert n_true_positives >= 0.95 * sum(row["n_hits"] for row in rows)


def check_capped_chat(spark, data_dir):
    brute_force.check_indexed_chat(
        data_dir, collect_results(chat.rag_chat_capped, spark, data_dir), 8000
    )


def check_streamed_chat(spark, data_dir):
    brute_force.check_indexed_chat(
        data_dir, collect_results(streams.stream_rag_chat, spark, data_dir)
    )


def check_streamed_search(spark, data_dir):
    rows = collect_results(streams.stream_search, spark, data_dir)
    request_ids = {row["request_id"] for row in read_rows(data_dir, "search_requests")}
    assert sorted(row["request_id"] for row in rows) == sorted(request_ids)
    assert all(row["n_hits"] == len(row["hit_ids"]) for row in rows)
    hit_ids = {row["request_id"]: row["hit_ids"] for row in rows}
    brute_force.check_request_hits(data_dir, ReferenceVectorStore(data_dir), hit_ids)


def check_context_growth(spark, data_dir):
    store = ReferenceVectorStore(data_dir)
    rows = collect_results(chat.rag_context_growth, spark, data_dir)
    for session in brute_force.check_and_pair_turns(data_dir, store, rows):
        seen, n_chars = set(), 0
        for turn, row in session:
            texts = [store.text[chunk_id] for chunk_id in row["hit_ids"]]
            n_chars += sum(6 + len(text) for text in texts)
            assert row["context_chars"] == n_chars
            assert row["n_repeated"] == len(texts) - len(set(texts) - seen)
            seen.update(texts)
            n_chars += 15 + len(turn["question"]) + len(turn["reply"] or "")


def check_distinct_estimate(spark, data_dir):
    texts = [row["text"] for row in read_rows(data_dir, "answers") if row["text"]]
    texts_by_scope = {
        "all": texts,
        "kept": [t[:5120] for t in texts if "game" in t and "hardware" in t],
    }
    rows = collect_results(corpus.distinct_chunk_estimate, spark, data_dir)
    assert sorted(row["scope"] for row in rows) == ["all", "kept"]
    for row in rows:
        chunks = [
            t[start : start + 512]
            for t in texts_by_scope[row["scope"]]
            for start in range(0, len(t), 512)
        ]
        assert row["n_chunks"] == len(chunks)
        assert row["est_distinct"] == pytest.approx(len(set(chunks)), rel=0.02)
