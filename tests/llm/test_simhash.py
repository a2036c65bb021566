"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.linking import reduce_to_star_edges
from martwright.llm.simhash import (
    _assign_buckets,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from martwright.storage.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    split_words,
)
from tests.support import (
    count_broadcast_rows,
    make_df,
    collect_row_counts,
    settings,
    shuffled_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *(
        (100 + n, f"{generate_text(n % 5, 400)} {generate_text(n, n % 7)}")
        for n in range(60)
    ),
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
        )
    )


def reference_components(ids, fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return compute_component_ids(
        ids,
        [
            (a, b)
            for a, b in pairs
            if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
        ],
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    expected = reference_components(ids, fingerprints, 3)
    assert len(set(expected)) < len(set(fingerprints))
    assert collect_row_counts(
        group_near_duplicates(create_documents_df(spark, ROWS))
    ) == Counter(zip(ids, fingerprints, expected))


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 48), (4, 1024), (0, 1024)]
)
def test_finds_all_matches_in_skewed_buckets_and_at_max_hamming_distance(
    spark, distance, bucket_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints, cluster_centre = [], rng.getrandbits(64)
    for count in [1, 2, 3, 4, 5] * 40:
        fingerprints += [base := rng.getrandbits(64), flip_random_bits(base, count)]
    fingerprints += [
        0,
        1 << 63,
        1 << 63 | 1 << 31 | 3,
        *(flip_random_bits(cluster_centre, 4, range(32)) for _ in range(150)),
    ]
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    ids = rng.sample(range(10_000), len(fingerprints))
    grouped_df = group_fingerprints(
        make_df(spark, "id long, fingerprint long", zip(ids, fingerprints)),
        distance,
        bucket_size,
    )
    assert collect_row_counts(grouped_df) == Counter(
        zip(ids, fingerprints, reference_components(ids, fingerprints, distance))
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "identity") == Counter(
        (doc_id, "extra") for doc_id in (1, 4, None, 7, 7, 8, 10, 11, -12, 2**62)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_star_edges_preserve_connected_components(edges):
    leaves, roots = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in enumerate(compute_component_ids(list(range(31)), edges))
        if node != root
    }
    assert dict(zip(leaves.tolist(), roots.tolist())) == expected


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled"), [("10MB", 0), ("-1", 201 + 1)]
)
def test_dedup_shuffles_each_document_at_most_once(spark, broadcast_limit, shuffled):
    docs_df = make_df(
        spark, "doc_id long, text string", [(i, f"text {i % 200}") for i in range(201)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduped_df = drop_near_duplicates(docs_df)
        assert shuffled_rows(deduped_df) == shuffled
    assert sorted(collect_row_counts(deduped_df, "doc_id").elements()) == list(
        zip(range(200))
    )


def test_bucket_assignment_does_not_broadcast_small_input(spark):
    nodes_df = materialize(
        spark.range(2000).selectExpr("xxhash64(id div 2) ^ (id % 2) AS node"), "nodes"
    )
    bucket_members_df = _assign_buckets(nodes_df, 3)
    assert count_broadcast_rows(bucket_members_df) == 0
    assert len(collect_row_counts(bucket_members_df, "node")) == 2000


def test_per_document_tables_are_not_broadcast(spark):
    fingerprints_df = spark.range(2000).selectExpr(
        "id", "xxhash64(id div 2) ^ (id % 2) AS fingerprint"
    )
    grouped_df = group_fingerprints(materialize(fingerprints_df, "fingerprints"))
    assert count_broadcast_rows(grouped_df) == 0
    assert collect_row_counts(grouped_df, "id", "component_id") == Counter(
        (i, i // 2 * 2) for i in range(2000)
    )
