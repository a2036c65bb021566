"""Tests for the join operators used to build conformed dimensions."""

from collections import Counter

from martwright.operators.joins import (
    flatten_snowflake,
    lookup,
    lookup_role,
    merge_sources,
    resolve_member,
)
from tests.support import make_df, collect_row_counts


def test_merge_sources_coalesces_columns_and_keeps_unmatched_rows(spark):
    shared_schema = "code int, a string, b string"
    stores = make_df(
        spark,
        f"{shared_schema}, store int",
        [(1, "A", None, 1)] * 3 + [(3, "", None, 3)],
    )
    sites = make_df(
        spark,
        f"{shared_schema}, site int",
        [(1, "B", "x", 1), (2, "C", "y", 2), (3, "D", None, 3)],
    )
    expected = [(1, "A", "x", 1, 1), (2, "C", "y", None, 2), (3, "", None, 3, 3)]
    assert collect_row_counts(merge_sources(stores, sites, ["code"])) == Counter(
        expected
    )


def test_flatten_snowflake_keeps_unmatched_rows_with_nulls(spark):
    products = make_df(
        spark, "product int, type int", [(1, 10), (2, 11), (3, 99), (4, None)]
    )
    product_types = make_df(spark, "type int, line int", [(10, 100), (11, 999)])
    product_lines = make_df(spark, "line int, name string", [(100, "Garden")])
    flattened_df = flatten_snowflake(
        products, (product_types, "type"), (product_lines, "line")
    )
    assert collect_row_counts(flattened_df, "product", "name") == Counter(
        [(1, "Garden"), (2, None), (3, None), (4, None)]
    )


def test_lookup_role_supports_role_playing_dimensions(spark):
    countries = make_df(spark, "country int, name string", [(1, "Here"), (2, "There")])
    sites = lookup(
        make_df(spark, "country int, hq_country int", [(1, 2)]), countries, "country"
    )
    assert collect_row_counts(
        lookup_role(sites, countries, "country", "hq_"), "name", "hq_name"
    ) == Counter([("Here", "There")])


def test_null_and_unmatched_keys_resolve_to_unknown_member(spark):
    resolved_df = resolve_member(
        make_df(spark, "k int", zip([0, 7, None])),
        make_df(spark, "k int, v int", [(0, 5)]),
        "k",
    )
    assert collect_row_counts(resolved_df) == Counter([(0, 5), (-1, None), (-1, None)])
