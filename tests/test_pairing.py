"""Tests for the similarity join and basket pair counts against brute-force results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, product

import pytest

from martwright.operators.baskets import frequent_pairs
from martwright.operators.similarity import edit_distance_join
from martwright.quality.matching import match_sites_across_systems
from tests.landings import write_landing
from tests.support import count_broadcast_rows, make_df, collect_row_counts


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, start=1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def short_texts(generator):
    return {
        (
            generator.randrange(2),
            "".join(generator.choices("aé📦", k=generator.randrange(9))),
        )
        for _ in range(250)
    }


def one_long_street(generator):
    """Generate hundreds of synthetic addresses whose shared leading segments become skewed join keys."""
    spellings = ["quay row", "quay row", "quay row", "quay rw", "quuay row", "kay row"]
    return {
        (0, f"{generator.choice(spellings)} {generator.randrange(2000)}")
        for _ in range(450)
    }


@pytest.mark.parametrize(
    ("make", "max_edits"), [(short_texts, 2), (short_texts, 1), (one_long_street, 2)]
)
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, make, max_edits):
    generator = random.Random(3)
    left, right = make(generator), make(generator)
    expected = [
        (left_block, left_text, right_text, edits)
        for (left_block, left_text), (right_block, right_text) in product(left, right)
        if left_block == right_block
        and (edits := edit_distance(left_text, right_text)) <= max_edits
    ]
    input_dfs = (
        make_df(spark, "block int, text string", rows) for rows in (left, right)
    )
    pairs_df = edit_distance_join(*input_dfs, ["block"], "text", max_edits)
    assert collect_row_counts(
        pairs_df, "block", "text", "matched_text", "edits"
    ) == Counter(expected)


def test_site_matching_does_not_broadcast_addresses_or_segments(spark, tmp_path):
    # The addresses are synthetic.
    common_fields = {"extract_date": date(2024, 1, 1), "country_code": 1}
    premises = [
        {
            **common_fields,
            "source_table": table,
            "premises_code": code_offset + number,
            "city": f"Town {number}",
            "address1": street,
        }
        for table, code_offset, street in (
            ("retailer_site", 0, "Quay Row 1"),
            ("customer_store", 1000, "quay rw 1"),
        )
        for number in range(200)
    ]
    matched_df = match_sites_across_systems(
        spark, write_landing(tmp_path, premises=premises)
    )
    assert count_broadcast_rows(matched_df) == 0
    assert collect_row_counts(matched_df) == Counter(
        (number, 1000 + number, 1, 1) for number in range(200)
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 512), (3, 4), (1, 7), (5, 10)]
)
def test_pair_counts_are_exact_for_any_basket_size(spark, min_baskets, tile_size):
    generator = random.Random(4)
    sizes = [
        60,
        60,
        55,
        40,
        40,
        25,
        12,
        *(generator.randrange(1, 7) for _ in range(150)),
    ]
    baskets = [sorted(generator.sample(range(-5, 70), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]

    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        make_df(spark, "basket bigint, item bigint", items), min_baskets, tile_size
    )
    assert collect_row_counts(pairs_df) == Counter(expected)


def test_largest_baskets_are_not_exploded_into_pairs(spark):
    """Exploding the two large baskets into pairs would produce ten billion rows."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    items_df = large_baskets_df.union(
        make_df(spark, "basket bigint, item bigint", [(2, 5), (2, 7), (2, -1)])
    )
    assert collect_row_counts(frequent_pairs(items_df, min_baskets=3)) == Counter(
        [(5, 7, 3)]
    )
