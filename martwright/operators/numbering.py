"""Running totals, row numbers and surrogate keys, computed without a single-partition window."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import create_small_df
from martwright.storage.scratch import materialize

KEY_BUCKETS = 8192
_COPIES_PER_TASK = 1_000_000


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add a running total column for each named non-null expression; return the result and the grand totals.

    ``order_by`` must uniquely identify each row. Rows are range-partitioned and summed in parallel,
    and each partition is offset by the total of the preceding ones. The partitions are materialized
    first, because Spark resamples the range boundaries for every job.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sums = F.struct(*(F.sum(value).alias(name) for name, value in values.items()))
    subtotals = partitioned.groupBy("_range").agg(sums.alias("_before"))

    # One row per shuffle partition regardless of input size, so it is safe to collect and broadcast.
    offsets, totals = [], dict.fromkeys(values, 0)
    for partition_id, subtotal in sorted(subtotals.collect()):
        offsets.append({"_range": partition_id, "_before": totals})
        totals = {name: totals[name] + subtotal[name] for name in values}
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, subtotals.schema.toDDL())
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(value).over(window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets_df, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before"),
        totals,
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, in the given order. Rows must be distinct."""
    numbered, _ = add_running_totals(df, order_by, **{output_col: F.lit(1)})
    return numbered.withColumn(output_col, F.col(output_col) + after)


def get_max_key(df: DataFrame | None, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if there is none."""
    max_key = None if df is None else df.agg(F.max(key)).first()[0]
    return 0 if max_key is None else max_key


def mint_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign a surrogate key above ``after`` wherever ``key`` is null or absent. Other rows are not shuffled.

    Keys depend only on the rows' unique ``natural_key``, never on partitioning, so task retries are
    deterministic. Unlike ``add_row_numbers`` this takes one pass and leaves gaps: rows are hashed
    into buckets, and bucket ``n`` assigns ``n + 1``, ``n + 1 + KEY_BUCKETS`` and so on, offset by ``after``.
    """
    if key in df.columns:
        null_key_rows = df.filter(F.isnull(key)).drop(key)
        return df.filter(F.isnotnull(key)).unionByName(
            mint_keys(null_key_rows, key, natural_key, after)
        )
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*natural_key), F.lit(KEY_BUCKETS))
    )
    rank = F.row_number().over(Window.partitionBy("_lane").orderBy(*natural_key))
    return bucketed.withColumn(
        key, (rank.cast("bigint") - 1) * KEY_BUCKETS + F.col("_lane") + (after + 1)
    ).drop("_lane")


def fill_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Fill null keys with consecutive values above the maximum key, and add a ``was_filled`` flag.

    Keys are assigned in the sort order of the other columns, so input order does not matter. Duplicate
    rows are aggregated into one row with a count, then exploded in chunks to handle any number of duplicates.
    """
    non_key_cols = [name for name in df.columns if name != key]
    max_key = get_max_key(df, key)
    null_key_counts = (
        df.filter(F.isnull(key))
        .groupBy(*non_key_cols)
        .agg(F.count("*").alias("_copies"))
    )
    numbered, totals = add_running_totals(
        null_key_counts, non_key_cols, _last=F.col("_copies")
    )

    first = F.col("_last") - F.col("_copies") + 1
    last = F.col("_last")
    chunks = numbered.withColumn(
        "_chunk", F.explode(F.sequence(first, last, F.lit(_COPIES_PER_TASK)))
    )
    if (num_partitions := math.ceil(totals["_last"] / _COPIES_PER_TASK)) > 1:
        chunks = chunks.repartition(num_partitions, "_chunk")
    row_numbers = F.sequence(
        "_chunk", F.least(F.col("_chunk") + (_COPIES_PER_TASK - 1), last)
    )
    filled = chunks.withColumn("_number", F.explode(row_numbers)).withColumn(
        key, F.col("_number") + max_key
    )

    unchanged = df.filter(F.isnotnull(key)).withColumn("was_filled", F.lit(False))
    return unchanged.unionByName(
        filled.select(*df.columns, F.lit(True).alias("was_filled"))
    )
