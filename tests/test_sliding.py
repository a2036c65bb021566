"""Tests for the sliding median against brute-force results, and for the late orders report that uses it."""

import random
from collections import Counter
from datetime import date
from statistics import median_low

import pytest

from martwright.operators.sliding import sliding_median
from martwright.quality.timeliness import late_entered_orders
from tests.landings import write_landing
from tests.support import make_df, collect_row_counts, settings


@pytest.mark.parametrize(
    ("size", "reach", "block_rows"),
    [(0, 2, 5), (4, 10, 10), (200, 3, 3), (200, 10, 17)],
)
def test_sliding_median_is_independent_of_block_size_and_partitioning(
    spark, size, reach, block_rows
):
    rng = random.Random(size)
    keys = sorted(rng.sample([-(2**63), 2**63 - 1, *range(-99, 99)], size))
    values = [rng.randrange(12) for _ in keys]
    df = make_df(
        spark, "key bigint, value bigint", rng.sample(list(zip(keys, values)), size)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_row_counts(
            sliding_median(df, ["key"], "value", reach, "median", block_rows),
            "key",
            "median",
        )
    windows = (values[max(0, i - reach) : i + reach + 1] for i in range(size))
    assert actual == Counter(zip(keys, map(median_low, windows)))


def test_late_orders_report_uses_31_day_threshold_and_ignores_undated_orders(
    spark, tmp_path
):
    order_dates = [
        "2023-03-01",
        *["soon"] * 25,
        "02-03-2023",
        "2023-04-01",
        "2023-04-05",
        "2023-04-05",
        "2023-04-05",
    ]
    orders = [
        {"order_number": n**3, "order_date": order_date, "sales_staff_code": 7}
        for n, order_date in enumerate(order_dates)
    ]
    late_orders_df = late_entered_orders(
        spark, write_landing(tmp_path, order_header=orders)
    )
    assert collect_row_counts(late_orders_df) == Counter(
        [(0, date(2023, 3, 1), date(2023, 4, 1), 31, 7, None)]
    )
