"""Exact text deduplication, with heavy hitters handled separately to avoid partition skew.

A Misra-Gries summary with ``k`` counters finds every digest that occurs in more than ``1 / (k + 1)`` of the rows. A
second pass counts those candidates exactly and picks their canonical rows. There are at most ``k`` of these, so they
are broadcast to resolve their duplicates map-side. Only the remaining digests are shuffled, and since ``k`` is at
least the number of shuffle partitions, none of them has more rows than an average partition.

Two texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The canonical row
is the one with the most code points, with ties broken by smallest id, nulls last. All processing runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.batches import get_temp_column_name
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize, materialize_measuring

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
NUM_COUNTERS = 4096
ROWS_PER_SUMMARY = 1 << 16
MERGE_FAN_IN = 32


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` flag and SHA-256 text ``digest``.

    Identical rows all count towards the size of their group, and exactly one row per group is marked as kept.
    Other columns are ignored, and an empty input gives an empty result.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(
        docs, id_column, text_column, counters
    )
    joined_df = digests.join(F.broadcast(heavy_hitters), "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter(F.isnull("winner")).withColumns(
        {
            "winner": F.min(F.struct("rank", "row")).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved_df = joined_df.filter(F.isnotnull("winner")).unionByName(infrequent_df)
    return resolved_df.select(
        F.col("rank.id").alias(id_column),
        F.col("winner.rank.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, preserving all input columns regardless of their names."""
    _, heavy_hitters = _compute_digests_and_heavy_hitters(
        docs, id_column, text_column, counters
    )
    digest, rank, min_rank, row_num = (
        get_temp_column_name(docs, name)
        for name in ("digest", "rank", "winner", "place")
    )
    canonical_df = heavy_hitters.select(
        F.col("digest").alias(digest), F.col("winner.rank").alias(min_rank)
    )
    keyed_df = docs.withColumns(
        {
            digest: text_digest(text_column),
            rank: _dedup_sort_key(id_column, text_column),
        }
    )
    candidates = keyed_df.join(F.broadcast(canonical_df), digest, "left").filter(
        f"{min_rank} IS NULL OR {min_rank} = {rank}"
    )
    digest_window = Window.partitionBy(digest).orderBy(rank, text_column)
    deduped_df = candidates.withColumn(
        row_num, F.row_number().over(digest_window)
    ).filter(F.col(row_num) == 1)
    return deduped_df.drop(digest, rank, min_rank, row_num)


def text_digest(text_column: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text with its ASCII whitespace removed."""
    text = F.coalesce(text_column, F.lit(""))
    for char in WHITESPACE_CHARS:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256))


def misra_gries(items: DataFrame, summaries: int, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``digest``, including all with a frequency above ``1 / (counters + 1)``.

    The ``summary`` column partitions the rows into about ``summaries`` groups of bounded size. Their summaries are
    merged by tree aggregation, which preserves that guarantee (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counts = _merge_counters(items.withColumn("count", F.lit(1)), counters)
    while True:
        summaries = math.ceil(summaries / MERGE_FAN_IN)
        counts = _merge_counters(
            counts.withColumn("summary", F.pmod(F.xxhash64("summary"), summaries)),
            counters,
        )
        if summaries == 1:
            return counts.select("digest")


def _merge_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Sum each summary's counts by digest, subtract the ``counters + 1``-th largest, and keep the positive ones."""
    totals = counts.groupBy("summary", "digest").agg(F.sum("count").alias("count"))
    ranked = F.sort_array(F.collect_list(F.struct("count", "digest")), asc=False)
    summaries = totals.groupBy("summary").agg(ranked.alias("ranked"))
    decrement = F.coalesce(F.get("ranked", counters)["count"], F.lit(0))
    top_counts = summaries.select(
        "summary", decrement.alias("excess"), F.inline(F.slice("ranked", 1, counters))
    )
    return top_counts.filter("count > excess").selectExpr(
        "summary", "digest", "count - excess AS count"
    )


def _dedup_sort_key(id_column: str, text_column: str) -> Column:
    neg_length = -F.length(F.coalesce(text_column, F.lit("")))
    return F.struct(
        neg_length.alias("shortness"),
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
    )


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, id_column: str, text_column: str, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's digest and sort key, and each heavy hitter's canonical row and group size."""
    counters = max(counters, get_shuffle_partitions(docs.sparkSession))
    digests = docs.select(
        text_digest(text_column).alias("digest"),
        _dedup_sort_key(id_column, text_column).alias("rank"),
        F.monotonically_increasing_id().alias("row"),
    )
    num_summaries = F.count_if(F.col("row") % ROWS_PER_SUMMARY == 0)
    digests, metrics = materialize_measuring(
        digests, "digests", all=F.count("*"), summaries=num_summaries
    )

    items = digests.selectExpr(f"row DIV {ROWS_PER_SUMMARY} AS summary", "digest")
    candidates = misra_gries(items, max(metrics["summaries"], 1), counters)
    groups = digests.join(F.broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    group_stats = groups.agg(
        F.min(F.struct("rank", "row")).alias("winner"), F.count("*").alias("group_size")
    )
    heavy_hitters = group_stats.filter(
        F.col("group_size") > max(1, metrics["all"] // (counters + 1))
    )
    return digests, materialize(heavy_hitters, "frequent")
