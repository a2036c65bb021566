"""Tests for the Parquet column encodings of stored tables."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from martwright.model.spec import DATE, INT, LONG, MONEY, MONEY_TOTAL, TEXT, TableSpec
from tests.support import make_df, collect_row_counts

LINE = TableSpec(
    "line",
    {
        "code": LONG,
        "year": INT,
        "day": DATE,
        "price": MONEY,
        "total": MONEY_TOTAL,
        "label": TEXT,
    },
)


def test_numeric_columns_are_delta_encoded_and_round_trip_exactly(spark, namespace):
    max_price = Decimal("9999999999999.99")
    rows = [
        (
            -(2**63),
            2**31 - 1,
            date(1900, 1, 1),
            max_price,
            -max_price * 10**9,
            "a label",
        ),
        (2**63 - 1, -(2**31), date(2099, 12, 31), -max_price, max_price * 10**9, ""),
        (None,) * 6,
    ] * 500
    stored_df = namespace.replace(LINE, make_df(spark, LINE.schema, rows).coalesce(1))
    assert collect_row_counts(stored_df) == Counter(rows)

    (path,) = stored_df.inputFiles()
    parquet_file = pq.ParquetFile(path.removeprefix("file://"))
    assert Counter(
        tuple(row.values()) for row in parquet_file.read().to_pylist()
    ) == Counter(rows)
    encodings = {
        name: parquet_file.metadata.row_group(0).column(index).encodings
        for index, name in enumerate(LINE.columns)
    }
    assert all(
        "DELTA_BINARY_PACKED" in encodings[name]
        for name in ("code", "year", "day", "price")
    )
    assert "RLE_DICTIONARY" in encodings["label"]
