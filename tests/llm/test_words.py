import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.llm.tasks import split_batch
from passagemill.llm.words import (
    ALPHANUMERIC_OR_NON_ASCII,
    NON_SPACE,
    Words,
    rolling_hashes,
)

TEXTS = st.lists(st.none() | st.text() | st.text("ab \n\x00é"), min_size=1, max_size=6)


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_OR_NON_ASCII, r"[0-9A-Za-z\x80-\U0010ffff]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_word_splitting_matches_regex(word_bytes, pattern, texts):
    words = Words(pa.array(["cut off", *texts], pa.string()).slice(1), word_bytes)
    expected = [re.findall(pattern, text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    actual = words.spell(np.arange(len(words))).cast(pa.string()).to_pylist()
    assert actual == [word for matches in expected for word in matches]


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = [
        f"{'a' * n_before}b{'a' * n_after}"
        for n_before in range(20)
        for n_after in range(20)
    ]
    words += ["a", "a\x00", "a\x00\x00", "12345678abcdefgh", "abcdefgh12345678"]
    hashes = Words(pa.array([" ".join(words), *words]), NON_SPACE).hashes()
    joined_hashes, standalone_hashes = np.split(hashes, 2)
    assert (joined_hashes == standalone_hashes).all() and len(
        set(joined_hashes)
    ) == len(words)


def test_rolling_hash_depends_on_word_order():
    hashes = rolling_hashes(Words(pa.array(["a b a b"]), NON_SPACE).hashes(), 2)
    assert len(hashes) == 3 and hashes[0] == hashes[2] != hashes[1]


def test_split_batch_keeps_all_rows_and_respects_byte_and_row_limits():
    batch = pa.record_batch({"text": ["a" * size for size in (3, 3, 50, 1, 1, 1, 1)]})
    assert [len(chunk) for chunk in split_batch(batch, max_bytes=6, max_rows=3)] == [
        2,
        1,
        3,
        1,
    ]
