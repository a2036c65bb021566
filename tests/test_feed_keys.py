"""Tests for duplicate and conflicting keys in feed files, using synthetic data."""

import random

from martwright.model.spec import LONG, TEXT, TableSpec
from martwright.model.staging import FORECAST_FEED, Feed
from martwright.sources import feeds
from tests.support import make_df, shuffled_rows, spy_on_materialize


def get_file_statuses(spark, feed, files, existing_rows=None):
    lines = [
        (name, line_no, ",".join(map(str, fields)).encode())
        for name, rows in files.items()
        for line_no, fields in enumerate([feed.table.columns, *rows], 1)
    ]
    parsed = feeds.parse_feed(
        feed,
        make_df(spark, "file_name string, line_no bigint, line_bytes binary", lines),
    )
    validated = feeds.validate_files(
        parsed, existing_rows and make_df(spark, feed.table.schema, existing_rows)
    )
    return dict(validated.verdicts.select("file_name", "status").collect())


def test_file_validation_does_not_shuffle_lines(spark, monkeypatch):
    months = {"a": 1, "b": 2, "c": 2}
    files = {
        name: [(product, 2024, month, 5) for product in range(6400)]
        for name, month in months.items()
    }
    materialized_dfs = spy_on_materialize(monkeypatch, feeds)
    assert get_file_statuses(spark, FORECAST_FEED, files) == {
        "a": "loaded",
        "b": "loaded",
        "c": "key_exists",
    }
    assert 0 < sum(map(shuffled_rows, materialized_dfs)) < 2000


def test_file_statuses_are_exact_across_block_boundaries(spark):
    rng = random.Random(1)
    products = [
        centre + offset for centre in (-(2**59), 0, 2**59) for offset in range(-70, 70)
    ]

    def make_random_rows():
        return [
            (rng.choice(products), 2024, rng.randint(1, 2), 5)
            for _ in range(rng.randint(1, 9))
        ]

    existing_rows = list(set(make_random_rows()))
    files = {f"{i:03d}": make_random_rows() for i in range(150)}
    files |= {"000": existing_rows[:1], "001": files["002"] * 2}
    expected, seen_rows = {}, set(existing_rows)
    for name, rows in files.items():
        if len(set(rows)) < len(rows):
            expected[name] = "repeated_key"
        else:
            expected[name] = "loaded" if seen_rows.isdisjoint(rows) else "key_exists"
            seen_rows.update(rows)
    assert set(expected.values()) == {"loaded", "repeated_key", "key_exists"}
    assert (
        get_file_statuses(
            spark, FORECAST_FEED, files, [*existing_rows, (None, 2024, 1, 5)]
        )
        == expected
    )


def test_file_validation_supports_non_numeric_keys(spark):
    feed = Feed(TableSpec("prices", {"label": TEXT, "price": LONG}, key=("label",)))
    files = {
        "a": [("x", 1), ("x", 2)],
        "b": [("x", 1), ("y", 1)],
        "c": [("z", 1), ("y", 2)],
    }
    assert get_file_statuses(spark, feed, files) == {
        "a": "repeated_key",
        "b": "loaded",
        "c": "key_exists",
    }
