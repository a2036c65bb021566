"""Tests for staging loads from real SQLite and CSV files, including failures and restarts. All rows are synthetic."""

import sqlite3
from collections import Counter

import pytest

from martwright.model.staging import FORECAST_FEED, STAGING_TABLES
from martwright.plans.feed_corrections import (
    get_corrected_spec,
    merge_corrections,
    get_quarantine_spec,
)
from martwright.sources.landing import Landing
from martwright.storage.appends import BATCH_COLUMNS
from martwright.storage.namespace import Namespace
from tests.landings import make_feed_lines, write_landing
from tests.support import collect_row_counts

FORECAST_HEADER = b"product_number,year,month,expected_volume"


def make_code_records(*pairs):
    return [{"source_table": table, "code": code} for table, code in pairs]


def landing(spark, tmp_path, name, **tables):
    return Landing(spark, write_landing(tmp_path / name, **tables))


def make_forecast_file(name, *lines):
    return make_feed_lines("product_forecast", name, FORECAST_HEADER, *lines)


def test_staging_schema_declares_all_tables_columns_and_foreign_keys():
    specs = STAGING_TABLES.values()
    assert (
        len(specs),
        sum(len(s.fields) for s in specs),
        sum(len(s.foreign_keys) for s in specs),
    ) == (31, 163, 33)


def test_merge_corrections_is_order_independent_idempotent_and_rewrites_only_affected_months(
    spark, namespace, tmp_path
):
    spec = get_corrected_spec(FORECAST_FEED)

    def merge_file(name, *lines):
        source = landing(
            spark, tmp_path, name, feed_line=make_forecast_file(name, *lines)
        )
        merge_corrections(namespace, FORECAST_FEED, source.read_lines(FORECAST_FEED))
        return (
            namespace.read(spec)
            .filter("month = 2")
            .selectExpr("input_file_name()")
            .first()
        )

    february_file = merge_file(
        "late", b"1,2020,1,30", b"1,2020,1,31", b"1,2020,2,7", b"1,2020,1,n/a"
    )
    assert merge_file("early", b"1,2020,1,10", b"1,20,13,5") == february_file
    merge_file("late", b"1,2020,1,30", b"1,2020,1,31", b"1,2020,2,7", b"1,2020,1,n/a")

    stored = collect_row_counts(
        namespace.read(spec),
        "month",
        "first_expected_volume",
        "expected_volume",
        "file_name",
    )
    assert stored == Counter(
        [(1, 10, 31, "late"), (2, 7, 7, "late"), (13, 5, 5, "early")]
    )
    quarantined = collect_row_counts(
        namespace.read(get_quarantine_spec(FORECAST_FEED)).drop(*BATCH_COLUMNS)
    )
    assert quarantined == Counter([("late", 5, "bad_number", b"1,2020,1,n/a")])
