"""Tests for toxicity scoring and lexicon fitting. The abusive and obfuscated texts are synthetic."""

import random
from collections import Counter

import pytest

from martwright.llm.folding import extract_normalised_words
from martwright.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import make_df, collect_row_counts

LEXICON = Lexicon(
    {"fool": 1.0, "old fool": 0.5, "old": 0.25, "wretch*": 2.0},
    ("gooseberry fool", "fool proof"),
)
OBFUSCATED_TEXTS = [
    "IDIOT LOSERS",
    "1d10t l0s3r$",
    "іdіоt 1οsеrs",
    "ｉｄｉｏｔ 𝐥𝐨𝐬𝐞𝐫𝐬",
    "i\u0336d\u0336iot,lo\u200bsers!",
    "id!ot 455 losers",
]


@pytest.mark.parametrize("disguised", OBFUSCATED_TEXTS)
def test_obfuscated_text_normalises_to_plain_spelling(disguised):
    assert extract_normalised_words(disguised) == extract_normalised_words(
        "idiot losers"
    )


def test_normalisation_preserves_composed_and_decomposed_accents():
    assert (
        extract_normalised_words("AÑO")
        == extract_normalised_words("an\u0303o")
        != extract_normalised_words("ano")
    )


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("Fool! f00l, FOOL.", 3.0),
        ("foolish tomfool", 0),
        ("wretched wretch", 4.0),
        ("old\n\nfool", 1.5),
        ("a gooseberry fool is fool-proof", 0),
        ("a gooseberry fool, you fool", 1.0),
    ],
)
def test_lexicon_matches_whole_words_stems_and_phrases_outside_allowlist(
    text, evidence
):
    assert LEXICON.measure(text)[0] == evidence


def test_scores_decrease_with_length_and_cover_full_text(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + power, f"{generate_text(1, 10**power)} idiot") for power in range(6)),
    ]
    scores = dict(
        score_toxicity(create_documents_df(spark, rows))
        .select("doc_id", "score")
        .collect()
    )
    toxic_scores = [scores.pop(100 + power) for power in range(6)]
    assert (
        toxic_scores == sorted(set(toxic_scores), reverse=True)
        and 0 < toxic_scores[-1] < 0.5 < toxic_scores[0] < 1
    )
    assert set(scores.values()) == {0.0}


def test_drop_toxic_preserves_clean_rows_and_input_columns(spark):
    clean_df = create_documents_df(spark, make_edge_case_rows()).withColumnRenamed(
        "weight", "score"
    )
    assert collect_row_counts(
        drop_toxic(clean_df.union(create_documents_df(spark, [(50, "you moron")])))
    ) == collect_row_counts(clean_df)
    assert collect_row_counts(drop_toxic(clean_df, Lexicon({}))) == collect_row_counts(
        clean_df
    )


def test_fitted_lexicon_classifies_unseen_documents(spark):
    rng = random.Random(1)

    def make_example(doc_id):
        words = [*generate_text(doc_id, rng.choice([20, 100, 400])).split(), "jerk"]
        for _ in range(rng.randint(1, 3) * (doc_id % 8 == 0)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["zorp", "grelch", "smarf", "quib"]),
            )
        return doc_id, " ".join(words)

    # A rare word must not be learned as toxic just because it appears in a heavily duplicated toxic document.
    duplicate_rows = [
        (8 * i, f"zorp {generate_text(0, 9)} heron {generate_text(1, 9)}")
        for i in range(1000, 1100)
    ]
    train_rows = [
        *map(make_example, range(100, 900)),
        *duplicate_rows,
        *make_edge_case_rows(),
    ]
    labels = [
        (doc_id, int(doc_id > 99 and doc_id % 8 == 0 and doc_id < 10**6))
        for doc_id, _ in train_rows
        if doc_id
    ]
    labels = make_df(spark, "doc_id long, toxic int", [*labels, (None, 1), (101, None)])
    lexicon = fit_lexicon(create_documents_df(spark, train_rows), labels)

    test_rows = [*map(make_example, range(2000, 2400)), (3001, "a heron")]
    filtered_df = drop_toxic(create_documents_df(spark, test_rows), lexicon)
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in test_rows if doc_id % 8
    )


def test_fit_falls_back_to_default_lexicon_without_both_classes(spark):
    labels_df = make_df(spark, "doc_id long, toxic int", [(1, 1), (2, 0)])
    assert fit_lexicon(create_documents_df(spark, []), labels_df) == ENGLISH_LEXICON
    assert (
        fit_lexicon(create_documents_df(spark, [(1, None), (2, "")]), labels_df)
        == ENGLISH_LEXICON
    )
    assert score_toxicity(create_documents_df(spark, [])).isEmpty()
