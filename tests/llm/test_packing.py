"""Tests for best-fit sequence packing and its lower bounds on the bin count."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.bin_packing import best_fit_decreasing, lower_bound
from martwright.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support import make_df

INSTANCES = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.lists(st.integers(1, capacity), max_size=9), st.just(capacity)
    )
)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + length, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def assert_contiguous(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    partition_stats = {(row.partition, row.bins, row.lower_bound) for row in rows}
    assert len(sequences) == sum(
        bins for _, bins, bound in partition_stats if bins >= bound
    )
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(INSTANCES)
def test_lower_bound_never_exceeds_optimum(instance):
    lengths, capacity = instance
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 6 + [31] * 3), 100) == 7


@given(INSTANCES)
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(instance):
    (lengths, capacity), loads = instance, []
    for length in sorted(lengths, reverse=True):
        loads = sorted([*loads, 0], reverse=True)
        loads[
            next(n for n, load in enumerate(loads) if load + length <= capacity)
        ] += length
    bins = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(filter(None, loads))


def test_repacking_partitions_above_lower_bound_reduces_sequence_count(spark):
    lengths = np.random.default_rng(1).integers(15, 75, 2400).tolist()
    pieces_df = make_df(
        spark,
        "tag long, length long, offset string",
        [(n, size, "old") for n, size in enumerate(lengths)],
    )
    baseline, repacked = (
        pack_pieces(pieces_df, 100, 150, exchanges).collect() for exchanges in (0, 3)
    )
    assert sorted((row.tag, row.length) for row in repacked) == list(enumerate(lengths))
    assert assert_contiguous(repacked, 100) < assert_contiguous(baseline, 100)
    optimal_rows = {row for row in baseline if row.bins == row.lower_bound}
    assert optimal_rows and optimal_rows <= set(repacked)


def test_edge_case_documents_are_split_packed_and_assembled(spark, byte_tokenizers):
    tokenizer, reference_tokenizer = byte_tokenizers
    rows = [
        *make_edge_case_rows(),
        *((100 + n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "").ids, 2]
        stops = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for piece, stop in enumerate(stops):
            expected[
                doc_id,
                piece,
                max(stop - 64, 0),
                np.array(ids[max(stop - 64, 0) : stop], "<u4").tobytes(),
            ] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), tokenizer, 2, capacity=64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in packed_rows)
        == expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in packed_rows
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, byte_tokenizers):
    assert pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), byte_tokenizers[0], 2)
    ).isEmpty()
    for length in (None, 0, 1025):
        with pytest.raises(ValueError, match="length"):
            pack_pieces(make_df(spark, "length long", [(length,)]))
