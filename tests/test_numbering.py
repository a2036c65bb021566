"""Tests for running totals and key generation across multiple partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from martwright.operators.numbering import (
    fill_null_keys,
    mint_keys,
    add_row_numbers,
    add_running_totals,
)
from tests.support import make_df, collect_row_counts, settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_totals_accumulate_across_range_partitions(spark):
    values = [random.Random(seed).randint(-50, 100) for seed in range(1000)]
    df = make_df(spark, "place int, value bigint", enumerate(values)).repartition(5)
    cumulative_df, totals = add_running_totals(
        df, [F.desc("place")], so_far=F.col("value")
    )
    assert [
        row.so_far for row in cumulative_df.orderBy(F.desc("place")).collect()
    ] == list(accumulate(reversed(values)))
    assert totals == {"so_far": sum(values)}


def test_row_numbers_are_consecutive_and_start_after_offset(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 3000, 3).repartition(4), ["id"], "n", after=10
    )
    assert collect_row_counts(numbered_df) == Counter(
        (3 * i, 11 + i) for i in range(1000)
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(50_000).withColumn("sk", F.when(F.col("id") < 5, F.col("id") + 1))
    keys = dict(mint_keys(df, "sk", ["id"], after=5).collect())
    assert keys == dict(mint_keys(df.repartition(7), "sk", ["id"], after=5).collect())
    assert len(set(keys.values())) == 50_000
    assert all(key == code + 1 if code < 5 else key > 5 for code, key in keys.items())


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([(4, "a"), (None, "b"), (9, "c")], [(4, "a"), (10, "b"), (9, "c")]),
        (
            [(None, "b"), (None, None), (None, "b"), (None, "a")],
            [(1, None), (2, "a"), (3, "b"), (4, "b")],
        ),
        ([(-5, "a"), (-5, "a"), (None, "b")], [(-5, "a"), (-5, "a"), (-4, "b")]),
        ([], []),
    ],
)
def test_null_keys_are_filled_sequentially_after_max_key(spark, given, expected):
    assert collect_row_counts(
        fill_null_keys(make_df(spark, "k bigint, v string", given), "k"), "k", "v"
    ) == Counter(expected)


def test_millions_of_identical_rows_are_numbered_across_partitions(spark):
    filled_df = fill_null_keys(
        spark.range(4_500_000).selectExpr("bigint(NULL) AS k", "'same' AS v"), "k"
    )
    summary_df = filled_df.selectExpr("min(k)", "max(k)", "count(*)", "sum(k)")
    assert tuple(summary_df.first()) == (
        1,
        4_500_000,
        4_500_000,
        4_500_000 * 4_500_001 // 2,
    )
    assert filled_df.select(F.spark_partition_id()).distinct().count() > 1
