"""An exact edit distance join that avoids an all-pairs comparison within each block.

Two strings form a candidate pair only if they share a *signature*. Two signature schemes each
guarantee that no pair within ``k`` edits is missed:

* Segments: if one string is split into ``k + 1`` segments, the other must contain one of them unchanged,
  near the same position (Li et al., "Pass-Join", 2011). This needs few signatures per string, but many
  strings may share a segment, such as addresses on the same street.
* Deletions: both strings become equal after deleting at most ``k`` characters from each. This needs many
  signatures per string, but only near-duplicates share one.

Segment signatures are the default. Where a segment is so frequent that comparing its strings would cost
more than generating their deletion variants, deletion signatures are used instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import semi_join, disable_broadcast
from martwright.storage.scratch import materialize_measuring

_SMALL_BLOCK_THRESHOLD = 32


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
) -> DataFrame:
    """Join strings in the same block whose Levenshtein distance, in code points, is at most ``max_edits``.

    On each side, ``text_col`` must be non-null and unique within a block. The result has the columns of both
    sides, with the right ``text_col`` renamed to ``matched_text``, and the distance in ``edits``.
    """
    probes = _build_segment_probes(left, block_cols, text_col, max_edits)
    index = _build_segment_index(right, block_cols, text_col, max_edits)

    deletion_cost = F.pow(F.max(F.length(text_col)), max_edits) / math.factorial(
        max_edits
    )
    segment_stats = index.groupBy("_signature").agg(
        F.count("*").alias("texts"), deletion_cost.alias("deletions")
    )
    hot_keys = segment_stats.filter(
        F.col("texts") > F.greatest("deletions", F.lit(_SMALL_BLOCK_THRESHOLD))
    )
    hot_keys, metrics = materialize_measuring(
        hot_keys.select("_signature"), "crowded", segments=F.count("*")
    )

    candidates = _join_on_signature(
        probes, index.join(hot_keys, "_signature", "left_anti"), block_cols, text_col
    )
    if metrics["segments"]:
        sides = (
            semi_join(side, hot_keys, "_signature").drop("_signature").distinct()
            for side in (probes, index)
        )
        variants = (
            _build_deletion_signatures(side, text_col, max_edits) for side in sides
        )
        candidates = candidates.union(
            _join_on_signature(*variants, block_cols, text_col)
        )

    scored = candidates.withColumn(
        "edits", F.levenshtein(text_col, "matched_text", max_edits)
    )
    return scored.filter(F.col("edits") >= 0).distinct()


def _join_on_signature(
    left: DataFrame, right: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    matches = disable_broadcast(right.withColumnRenamed(text_col, "matched_text"))
    return left.join(matches, ["_signature", *block_cols]).drop("_signature")


def _build_segment_index(
    df: DataFrame, block_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    segment_specs = [(segment, 0, 0) for segment in range(max_edits + 1)]
    return _build_segment_signatures(df, block_cols, text_col, max_edits, segment_specs)


def _build_segment_probes(
    df: DataFrame, block_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Generate signatures for the substrings that could match an indexed segment.

    Shifts can be pruned because some unchanged segment always has no more edits than segments on each side of it.
    """
    offsets = range(-max_edits, max_edits + 1)
    segment_specs = [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    return _build_segment_signatures(df, block_cols, text_col, max_edits, segment_specs)


def _build_segment_signatures(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    segment_specs: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Hash one substring for each ``(segment, length_diff, shift)`` in ``segment_specs``.

    The substring has the bounds of that segment in a string ``length_diff`` characters shorter, offset by ``shift``.
    """
    length = F.length(text_col) - F.col("_growth")

    def get_segment_start(segment: Column) -> Column:
        return F.floor(segment * length / (max_edits + 1)).cast("int")

    start = get_segment_start(F.col("_segment"))
    end = get_segment_start(F.col("_segment") + 1)
    substring = F.substring(text_col, start + F.col("_shift") + 1, end - start)
    structs_sql = ", ".join(f"struct{spec}" for spec in segment_specs)
    return (
        df.selectExpr(
            "*", f"inline(array({structs_sql})) AS (_segment, _growth, _shift)"
        )
        .filter((length >= 0) & (start + F.col("_shift") >= 0))
        .select(
            *df.columns,
            F.xxhash64(*block_cols, length, "_segment", substring).alias("_signature"),
        )
    )


def _build_deletion_signatures(
    df: DataFrame, text_col: str, max_edits: int
) -> DataFrame:
    """Hash every variant with up to ``max_edits`` characters deleted. Deleting past the end is a no-op."""
    variants = df.withColumns({"_rest": F.col(text_col), "_place": F.lit(1)})
    for _ in range(max_edits):
        variants = variants.withColumn(
            "_place", F.explode(F.sequence("_place", F.length("_rest") + 1))
        )
        variants = variants.withColumn(
            "_rest", F.overlay("_rest", F.lit(""), "_place", 1)
        )
    return variants.select(
        *df.columns, F.xxhash64("_rest").alias("_signature")
    ).distinct()
