import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.llm.decontamination import drop_contaminated, find_contamination
from passagemill.llm.words import NON_SPACE, Words
from passagemill.llm.wu_manber import WuManber
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan, create_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def brute_force(rows, items, ngram_size=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


class ConstantHashWords(Words):
    """Forces hash collisions, so that only direct comparison can distinguish words."""

    def hashes(self, words=slice(None)):
        return np.zeros(len(self.starts[words]), np.uint64)


class HashCountingWords(Words):
    n_hashed = 0

    def hashes(self, words=slice(None)):
        self.n_hashed += len(self.starts[words])
        return super().hashes(words)


def build_matcher(patterns, width, words_cls=Words):
    pattern_words = words_cls(pa.array(patterns), NON_SPACE)
    return WuManber(pattern_words, pattern_words.offsets[:-1], width)


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    width=st.integers(1, 10),
    kind=st.sampled_from([Words, ConstantHashWords]),
)
def test_matcher_finds_all_exact_matches_despite_hash_collisions(seed, width, kind):
    rng = random.Random(seed)
    texts = [rng.choices("abc", [6, 3, 1], k=rng.randrange(200)) for _ in range(4)]
    patterns = [rng.choices("abc", [6, 3, 1], k=width) for _ in range(6)]
    words = kind(pa.array(map(" ".join, texts)), NON_SPACE)
    expected = [
        (words.offsets[text_idx] + start, pattern_idx)
        for text_idx, text in enumerate(texts)
        for start in range(len(text))
        for pattern_idx, pattern in enumerate(patterns)
        if text[start : start + width] == pattern
    ]
    assert (
        sorted(zip(*build_matcher(map(" ".join, patterns), width, kind).find(words)))
        == expected
    )


def test_matcher_skips_most_words_in_clean_text():
    words = HashCountingWords(pa.array([generate_text(0, 20_000)]), NON_SPACE)
    positions, _ = build_matcher(
        [generate_text(seed, 10) for seed in range(1, 200)], 10
    ).find(words)
    assert len(positions) == 0 and words.n_hashed < len(words) / 2


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_with_whole_or_split_benchmark(spark, part_bytes):
    words = generate_text(1, 40).split()
    items = [
        (10, " ".join(words[3:16]).upper()),
        (9, ", ".join(words[14:18])),
        (9, ", ".join(words[14:18])),
        (100, " ".join(words[3:13])),
        (None, " ".join(words[30:])),
        (3, " ".join([*words[20:29], "differs"])),
        (4, "SHORT"),
        (5, "É ß"),
        (6, None),
        (7, "?!"),
    ]
    benchmark = create_documents_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, make_edge_case_rows()),
        benchmark,
        part_bytes=part_bytes,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force(make_edge_case_rows(), items)
    )


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "c"), (3, "a b c"), (4, None)])
    clean_df = drop_contaminated(docs, create_df(spark, [(0, "b c")], ITEMS_SCHEMA))
    assert "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df
    ) == collect_sorted_tuples(docs.filter("doc_id != 3"))


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    benchmark = create_df(spark, [(0, "a")], ITEMS_SCHEMA)
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark.limit(0)), *RESULT_COLUMNS
    ) == [(1, 2, [], [])]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
