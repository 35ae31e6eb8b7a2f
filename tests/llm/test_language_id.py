import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.llm.language_id import (
    UNDETERMINED,
    identify_language,
    filter_by_language,
    train_language_id_model,
    letter_vectors,
    compute_trigram_profiles,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support import collect_sorted_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages. The first two use the same letters in reverse order.
SYLLABLES = {
    "ab": ["tra", "lok", "mis"],
    "ba": ["art", "kol", "sim"],
    "cy": ["при", "вет", "мир"],
}


def generate_sentence(lang, seed, n_words=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


def make_training_rows():
    return [
        (i, generate_sentence(lang, i), lang) for i in range(20) for lang in SYLLABLES
    ]


def compute_reference_profile(text, dim):
    def get_sign_vector(char):
        bits = np.unpackbits(letter_vectors(np.array([ord(char)]), dim).view(np.uint8))
        return 1 - 2 * bits.astype(int)

    letters = "".join(
        char.lower()[0] if char.isalpha() else " " for char in f" {text or ''} "
    )
    profile = np.zeros(dim)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        if b != " ":
            profile += (
                count.bit_length()
                * np.roll(get_sign_vector(a), 128)
                * np.roll(get_sign_vector(b), 64)
                * get_sign_vector(c)
            )
    return profile


@settings(max_examples=40, deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aAb İ"), min_size=1, max_size=5))
def test_trigram_profiles_match_reference(texts):
    texts = [*texts, "".join(random.Random(0).choices("abcdefghijkl ", k=900))]
    expected = [compute_reference_profile(text, 192) for text in texts]
    assert (
        compute_trigram_profiles(pa.array(texts, pa.string()), 192) == expected
    ).all()


def test_identifies_language_of_unseen_documents_from_full_text(spark):
    edge_cases = [(None, None, "ab"), (1, "12 34", "digits"), (2, "unlabelled", None)]
    model = train_language_id_model(
        create_documents_df(
            spark, [*make_training_rows(), *edge_cases], LABELLED_DOCS_SCHEMA
        )
    )
    reordered_model = train_language_id_model(
        create_documents_df(
            spark, make_training_rows()[::-1], LABELLED_DOCS_SCHEMA
        ).repartition(5)
    )
    assert (
        model.languages == list(SYLLABLES)
        and (model.prototypes == reordered_model.prototypes).all()
    )

    rows = [
        (i, generate_sentence(lang, i, 3).upper(), lang)
        for i in range(50, 70)
        for lang in SYLLABLES
    ]
    rows.append((0, f"{'1 ' * 600_000}{generate_sentence('ba', 0)}", "ba"))
    predictions = identify_language(
        create_documents_df(spark, rows, LABELLED_DOCS_SCHEMA), model
    )
    assert all(
        row.lang_pred == row.lang and 0.3 < row.score <= 1
        for row in predictions.collect()
    )


def test_handles_edge_cases_and_ties(spark):
    model = train_language_id_model(
        create_documents_df(spark, [(1, "w", "z"), (2, "w", "y")], LABELLED_DOCS_SCHEMA)
    )
    predictions = identify_language(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("y" if has_letter else UNDETERMINED)
        assert 0 <= row.score <= has_letter


def test_filter_drops_unknown_scripts_and_unselected_languages(spark):
    model = train_language_id_model(
        create_documents_df(spark, make_training_rows(), LABELLED_DOCS_SCHEMA)
    )
    texts = [
        generate_sentence("ab", 99),
        generate_sentence("cy", 99),
        "αβγ δεζ ηθι",
        "123",
        None,
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert collect_sorted_tuples(
        filter_by_language(docs, model)
    ) == collect_sorted_tuples(docs.filter("doc_id < 2"))
    assert collect_sorted_tuples(
        filter_by_language(docs, model, languages=["cy"]), "doc_id"
    ) == [(1,)]


def test_handles_empty_training_data_and_empty_input(spark):
    model = train_language_id_model(
        create_documents_df(spark, [], LABELLED_DOCS_SCHEMA)
    )
    docs = create_documents_df(spark, [(1, "text")])
    assert collect_sorted_tuples(
        identify_language(docs, model), "lang_pred", "score"
    ) == [(UNDETERMINED, 0)]
    assert identify_language(docs.limit(0), model).count() == 0
