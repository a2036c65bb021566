"""Tests for substring deduplication against a brute-force reference."""

import random
from collections import Counter
from math import inf

import pytest

from martwright.llm.substring_dedup import (
    remove_duplicate_spans,
    measure_duplicate_lengths,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import collect_row_counts


def make_overlapping_docs() -> list[tuple[int, str]]:
    """Generate documents with variable-length spans from shared sources, plus some with a two-word vocabulary."""
    rng = random.Random(1)
    sources = [generate_text(seed, 200).split() for seed in range(4)]

    def sample_span() -> str:
        start = rng.randrange(150)
        return " ".join(
            rng.choice(sources)[start : start + rng.choice([3, 7, 8, 12, 13, 14, 50])]
        )

    texts = [
        f"{sample_span()} {generate_text(100 + i, i % 4)}\n{sample_span()}"
        for i in range(120)
    ]
    texts += [generate_text(i, 100, vocabulary=2) for i in range(20)]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


def word_ngrams(text, length):
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_dedup(rows, window):
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(word_ngrams(text, window), doc_id))
    for doc_id, text in rows:
        current_id, words = inf if doc_id is None else doc_id, split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(text, window))
            if min_id_by_ngram.get(ngram, inf) < current_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for n, word in enumerate(words) if n not in removed
        )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 3000), (13, 1 << 20), (1, 3000), (50, 3000)]
)
def test_span_removal_matches_brute_force(spark, window, block_bytes):
    rows = [*make_edge_case_rows(), *make_overlapping_docs()]
    deduped_df = remove_duplicate_spans(
        create_documents_df(spark, rows),
        window=window,
        keep_layout=False,
        block_bytes=block_bytes,
    )
    assert collect_row_counts(deduped_df.drop("removed")) == Counter(
        brute_force_dedup(rows, window)
    )


def test_preserves_layout_and_reports_removed_spans_without_shuffling_text(spark):
    rows = [(1, " a b c\td "), (2, "  x\ny a b c d z\n\nb c d"), (3, "p q r p q r")]
    deduped_df = remove_duplicate_spans(create_documents_df(spark, rows), window=3)
    assert {row.doc_id: (row.text, row.removed) for row in deduped_df.collect()} == {
        1: (" a b c\td ", []),
        2: ("  x\ny z\n\n", [(2, 6), (7, 10)]),
        3: ("p q r p q r", []),
    }
    assert "Bucketed: false" not in get_physical_plan(deduped_df)


def test_window_doubles_until_no_duplicates_remain(spark):
    rows = [*make_overlapping_docs(), (1, None)]
    expected_lengths = [0] * 141
    for length in (4, 8, 16, 32, 64, 128):
        counts = Counter(
            ngram for _, text in rows for ngram in word_ngrams(text, length)
        )
        for i, (_, text) in enumerate(rows):
            if any(counts[ngram] > 1 for ngram in word_ngrams(text, length)):
                expected_lengths[i] = length
    lengths_df = measure_duplicate_lengths(
        create_documents_df(spark, rows), block_bytes=5000
    )
    assert collect_row_counts(lengths_df) == Counter(
        zip((doc_id for doc_id, _ in rows), expected_lengths)
    )


def test_handles_duplicate_free_and_empty_input(spark):
    deduped_df = remove_duplicate_spans(
        create_documents_df(
            spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))]
        )
    )
    assert collect_row_counts(deduped_df, "n_words", "n_removed") == {(30, 0): 2}
    assert remove_duplicate_spans(create_documents_df(spark, [])).isEmpty()
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("blocks_")
    ]
