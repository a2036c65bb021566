"""Single-pass profiling of the large tables, using sketches to avoid shuffling raw values.

Each scan task builds its own sketches, and a large table produces too many for a single task to merge.
They are merged in two stages: first within salt buckets, then across buckets.
"""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sketches import distinct_sketch
from martwright.functions.sql_text import quote_literal, stack
from martwright.operators.joins import union_all
from martwright.sources.base import Source
from martwright.sources.landing import open_source

LARGE_TABLES = ("order_header", "order_details", "returned_item", "product")

JOIN_KEYS = {
    "order_details": ("product_number",),
    "order_header": (
        "retailer_site_code",
        "retailer_contact_code",
        "sales_staff_code",
        "sales_branch_code",
    ),
}

_MERGE_BUCKETS = 1024

# A frequent-items sketch that tracks k values has a count error below 3 / k of the rows. Tracking
# this many values per possible hot key keeps the error below a tenth of the hot key threshold.
_TRACKED_PER_HOT_KEY = 40

# Report keys that reach this fraction of the hot key threshold, so estimation error causes no false negatives.
_SHARE_MARGIN = 0.8


def profile_source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column of the large tables."""
    source = open_source(spark, source)
    return union_all(
        [_profile_table(name, source.table(name)) for name in LARGE_TABLES]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    partial_agg_df = _group_with_salt(df).agg(
        F.count("*").alias("rows"),
        *(F.count(column).alias(f"{column}_values") for column in df.columns),
        *(distinct_sketch(column).alias(f"{column}_sketch") for column in df.columns),
    )
    totals_df = partial_agg_df.selectExpr(
        "zeroifnull(sum(rows)) AS rows",
        *(
            f"zeroifnull(sum(rows - {column}_values)) AS {column}_nulls"
            for column in df.columns
        ),
        *(
            f"hll_sketch_estimate(hll_union_agg({column}_sketch)) AS {column}_distinct"
            for column in df.columns
        ),
    )
    profiles = [
        (quote_literal(column), "rows", f"{column}_nulls", f"{column}_distinct")
        for column in df.columns
    ]
    return totals_df.selectExpr(
        f"'{table_name}' AS table_name",
        stack(profiles, "column_name", "row_count", "null_count", "distinct_estimate"),
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find join keys that account for at least ``share`` of the order rows and will skew a shuffle.

    There are no false negatives, but keys slightly below the threshold may also be returned.
    """
    source = open_source(spark, source)
    min_share = share * _SHARE_MARGIN
    max_keys = math.ceil(1 / min_share)

    key_dfs = [
        source.table(name).unpivot([], list(keys), "column_name", "key")
        for name, keys in JOIN_KEYS.items()
    ]
    partial_agg_df = _group_with_salt(
        union_all(key_dfs).filter("key IS NOT NULL"), "column_name"
    ).agg(
        F.count("*").alias("rows"),
        F.expr(
            f"approx_top_k_accumulate(key, {max_keys * _TRACKED_PER_HOT_KEY}) AS sketch"
        ),
    )
    merged_df = partial_agg_df.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * max_keys}) AS top"
        ),
    )
    estimates_df = merged_df.selectExpr(
        "column_name", "rows", "inline(top) AS (key_value, row_estimate)"
    )
    return estimates_df.filter(F.col("row_estimate") >= F.col("rows") * min_share).drop(
        "rows"
    )


def _group_with_salt(df: DataFrame, *columns: str) -> GroupedData:
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "lane", *columns
    )
