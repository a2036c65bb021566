"""Tests for exact deduplication and Misra-Gries heavy-hitter detection."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    split_words,
)
from tests.support import make_df, collect_row_counts

ROWS = [
    *make_edge_case_rows(),
    *((100 + i, "hot" + " " * (i % 4) + "text") for i in range(300)),
    *((1000 + i, f"rare {i // 2}") for i in range(400)),
]


def group_duplicates(rows):
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault(
            hashlib.sha256("".join(split_words(text)).encode()).digest(), []
        ).append((doc_id, text))
    return groups


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (2, "a  b"), (3, "\tab\n"), (4, "a b"), (5, None), (6, " ")]
    )
    assert collect_row_counts(
        mark_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ]
    )


@pytest.mark.parametrize("counters", [8, 4096])
def test_marked_duplicates_match_brute_force_regardless_of_summary_size(
    spark, counters
):
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, ROWS), counters=counters
    )
    assert collect_row_counts(marked_df) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in group_duplicates(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        marked_df
    ) and "Python" not in get_physical_plan(marked_df)


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=8)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "digest", "rank"
    ) == Counter(
        (*group[0], "extra", "extra") for group in group_duplicates(ROWS).values()
    )


def test_merged_summaries_retain_all_heavy_hitters(spark):
    rng = random.Random(1)
    items = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    items_df = make_df(
        spark,
        "summary long, digest string",
        [(n // 50, str(item)) for n, item in enumerate(items)],
    )
    candidates = {
        int(row.digest)
        for row in misra_gries(items_df, summaries=100, counters=15).collect()
    }
    assert {
        item for item, count in Counter(items).items() if count > 5000 / 16
    } <= candidates
    assert 0 < len(candidates) <= 15


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, []).withColumnsRenamed(
        {"doc_id": "key", "text": "body"}
    )
    assert (
        mark_exact_duplicates(docs_df, "key", "body")
        .filter(F.isnotnull("key"))
        .isEmpty()
    )
    assert drop_exact_duplicates(docs_df, "key", "body").isEmpty()
