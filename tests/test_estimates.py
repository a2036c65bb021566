"""Tests that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from martwright.quality.profiling import (
    JOIN_KEYS,
    approx_hot_keys,
    profile_source_columns,
)
from martwright.reports.customers import approx_buying_sites
from martwright.reports.sales import approx_order_value_percentiles
from tests.landings import write_landing
from tests.support import collect_row_counts, get_sample_folder, run_reference_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_folder, empty_folder):
    return {
        "sample": get_sample_folder("sf0.1"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]


def exact(folder, query):
    return [tuple(row.values()) for row in run_reference_sql(folder, query).to_pylist()]


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_buying_sites_within_tolerance(spark, folder):
    query = """-- uses: priced_lines, named_products
        SELECT product_line_en, order_year, coalesce(quarter(order_date), 0),
            count(*), count(DISTINCT retailer_site_code)
        FROM priced_lines LEFT JOIN named_products USING (product_number)
        WHERE order_date IS NOT NULL AND retailer_site_code IS NOT NULL
        GROUP BY product_line_en, order_year, ROLLUP (quarter(order_date))"""
    expected = {row[:3]: row[3:] for row in exact(folder, query)}
    actual = approx_buying_sites(spark, folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        line_count, site_count = expected[row[:3]]
        assert row.line_count == line_count and is_within_tolerance(
            row.site_estimate, site_count
        )


def test_approx_order_value_percentiles_within_tolerance(spark, folder):
    query = """-- uses: priced_lines
        SELECT order_year, order_method_code, list(value ORDER BY value)
        FROM (SELECT order_year, order_method_code, order_number, sum(turnover) AS value FROM priced_lines GROUP BY ALL)
        WHERE order_year IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    expected = {(year, method): values for year, method, values in exact(folder, query)}
    actual = approx_order_value_percentiles(spark, folder).collect()
    assert len(actual) == len(expected)
    for year, method, count, *estimates in actual:
        values = expected[year, method]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1


def test_percentiles_preserve_cents_beyond_double_precision(spark, tmp_path):
    prices = [(1, 9e12)] * 10 + [(1, 0.01), (2, 2.5)]
    lines = [
        {"order_number": order, "quantity": 1, "unit_sale_price": price}
        for order, price in prices
    ]
    orders = [
        {"order_number": 1, "order_date": "2020-01-01"},
        {"order_number": 2, "order_date": "2021-01-01"},
    ]
    result_df = approx_order_value_percentiles(
        spark, write_landing(tmp_path, order_details=lines, order_header=orders)
    )
    large_total = Decimal("90000000000000.01")
    small_total = Decimal("2.50")
    assert set(collect_row_counts(result_df)) == {
        (2020, None, 1, large_total, large_total, large_total),
        (2021, None, 1, small_total, small_total, small_total),
    }


def test_approx_hot_keys_within_tolerance(spark, folder):
    estimates = {
        (column, key): estimate
        for column, key, estimate in approx_hot_keys(spark, folder).collect()
    }
    for table, column in (
        (table, column) for table, columns in JOIN_KEYS.items() for column in columns
    ):
        key_counts = dict(
            exact(
                folder,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
            )
        )
        row_count = sum(key_counts.values())
        for key, count in key_counts.items():
            if (estimate := estimates.pop((column, key), None)) is None:
                assert count < 0.01 * row_count
            else:
                assert (
                    count >= 0.005 * row_count
                    and abs(estimate - count) <= 0.005 * row_count
                )
    assert not estimates


def test_column_profiles(spark, folder):
    profiles = profile_source_columns(spark, folder).collect()
    assert len(profiles) == 29
    for table, column, row_count, null_count, estimate in profiles:
        ((expected_row_count, non_null_count, distinct_count),) = exact(
            folder,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert (row_count, null_count) == (
            expected_row_count,
            expected_row_count - non_null_count,
        )
        assert is_within_tolerance(estimate, distinct_count) and (estimate == 0) == (
            distinct_count == 0
        )
