"""Join helpers for conforming sources: lookups, merges of overlapping systems, and unknown-member handling.

None of these joins forces a broadcast. Spark broadcasts a side that it estimates to be small; otherwise
it shuffles both sides and lets adaptive query execution (AQE) split skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_MEMBER = -1


def lookup(df: DataFrame, lookup_df: DataFrame, join_key: str | list[str]) -> DataFrame:
    """Left join to ``lookup_df``, which must be unique on ``join_key``. Unmatched rows get nulls.

    If ``lookup_df`` was just grouped, windowed or joined on ``join_key``, wrap it in ``prepare_for_skew_join``.
    """
    return df.join(lookup_df, join_key, "left")


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a derived DataFrame for a join in which the other side may be skewed.

    Spark splits a skewed join only if it shuffles both sides for that join. A DataFrame that is already
    partitioned by the join key would skip its shuffle and leave the hot key in a single task.
    """
    return df.hint("rebalance")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, so that neither side is collected into one process for a broadcast.

    Spark estimates size from the compressed source files and ignores rows added by a later explode. A side
    estimated at a few megabytes can therefore contain millions of rows.
    """
    return df.hint("merge")


def flatten_snowflake(df: DataFrame, *lookups: tuple[DataFrame, str]) -> DataFrame:
    """Denormalize through many-to-one lookups, each a table and its join key. Unmatched rows get nulls."""
    for lookup_df, join_key in lookups:
        df = lookup(df, lookup_df, join_key)
    return df


def lookup_role(
    df: DataFrame, dimension: DataFrame, join_key: str, prefix: str
) -> DataFrame:
    """Join a role-playing dimension on ``<prefix><join_key>``, prefixing the added columns."""
    return lookup(
        df,
        dimension.toDF(*(prefix + name for name in dimension.columns)),
        prefix + join_key,
    )


def semi_join(df: DataFrame, other: DataFrame, join_key: str | list[str]) -> DataFrame:
    """Keep the rows whose join key exists in ``other``, which must not be skewed on that key."""
    return df.join(other.select(join_key), join_key, "left_semi")


def resolve_member(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Join like ``lookup``, replacing null or unmatched keys with ``UNKNOWN_MEMBER``."""
    joined = lookup(df, dimension.withColumn("_listed_key", F.col(join_key)), join_key)
    return joined.withColumn(
        join_key, F.coalesce("_listed_key", F.lit(UNKNOWN_MEMBER))
    ).drop("_listed_key")


def merge_sources(
    preferred: DataFrame, fallback: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge two sources into one row per key, using the ``fallback`` value where ``preferred`` is null.

    Columns found in only one source are kept. Rows that share a key within a source must be exact duplicates.
    Aggregating a union instead of joining takes a single shuffle and deduplicates those rows map-side.
    """
    combined = preferred.withColumn("_preferred", F.lit(True)).unionByName(
        fallback, allowMissingColumns=True
    )
    attributes = [name for name in combined.columns if name not in (*key, "_preferred")]
    attribute_struct = F.struct(*attributes)
    grouped = combined.groupBy(*key).agg(
        F.any_value(F.when(F.col("_preferred"), attribute_struct), True).alias(
            "_first"
        ),
        F.any_value(F.when(F.isnull("_preferred"), attribute_struct), True).alias(
            "_second"
        ),
    )
    coalesce_exprs = (
        f"coalesce(_first.`{name}`, _second.`{name}`) AS `{name}`"
        for name in attributes
    )
    return grouped.selectExpr(*key, *coalesce_exprs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
