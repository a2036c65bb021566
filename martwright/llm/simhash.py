"""Near-duplicate detection with SimHash, using deletion variants of fingerprint segments to find candidates.

If two fingerprints within Hamming distance ``max_distance`` are split into ``max_distance // 2 + 1`` segments, at
least one segment differs by at most one bit. That segment matches either exactly or with one bit replaced by a
wildcard. All single-wildcard variants are indexed and equi-joined, and the resulting candidate pairs are verified.

No step is quadratic in the size of a duplicate group:

* Identical fingerprints collapse into one node, and variants are generated per distinct segment value. At most two
  values share a variant, so the join has no hot key and its output is smaller than its input.
* Each match defines a *bucket*: a bit ``mask`` and the ``key`` that its fingerprints share under that mask. Oversized
  buckets are repeatedly split on their remaining bits, without losing any near-duplicate pair.
* Tasks return a spanning forest of the verified edges rather than every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    get_lengths,
    iter_batch_slices,
)
from martwright.llm.batches import get_temp_column_name, with_computed_columns
from martwright.llm.linking import find_connected_components, reduce_to_star_edges
from martwright.operators.joins import (
    disable_broadcast,
    prepare_for_skew_join,
    union_all,
)
from martwright.storage.scratch import materialize, materialize_measuring

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_PAIRS_PER_BATCH = 1 << 20


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with each text's 64-bit SimHash, as a signed long.

    A bit is set if it is set in the XXH64 of over half of the shingles, counting duplicates, after ASCII lowercasing.
    Text shorter than a shingle is treated as one shingle. Text that is null or has no words gets fingerprint 0.
    """
    return with_computed_columns(
        docs,
        text_column,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        1 << 20,
    )


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any others. A row with a null id can connect other rows but never supplies
    the component id. Other columns are ignored, duplicate rows are preserved, and empty input gives an empty result.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(texts_df, "text", shingle_words).drop("text"), "fingerprints"
    )
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest id (nulls last).

    Rows that share an id are distinguished by their text, so each is deduplicated within its own group. Texts are
    shuffled at most once, and not at all if Spark finds the set of keys to drop small enough to broadcast.
    """
    key_column = get_temp_column_name(docs, "identity")
    rank_column = get_temp_column_name(docs, "place")
    docs = docs.withColumn(
        key_column, F.struct(F.isnull(id_column), id_column, F.xxhash64(text_column))
    )
    groups = group_near_duplicates(
        docs, key_column, text_column, shingle_words, max_distance
    )
    key_counts = groups.groupBy(
        key_column, (F.col(key_column) == F.col("component_id")).alias("wins")
    ).count()
    duplicate_keys, metrics = materialize_measuring(
        key_counts.filter("count > 1 OR NOT wins"), "surplus", wins=F.count_if("wins")
    )
    deduplicated = docs.join(duplicate_keys.select(key_column), key_column, "left_anti")
    if metrics["wins"]:
        tied_rows = docs.join(
            duplicate_keys.filter("wins").select(key_column), key_column, "left_semi"
        )
        ranked = tied_rows.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(id_column)),
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(rank_column) == 1).drop(rank_column)
        )
    return deduplicated.drop(key_column)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add the ``component_id`` to rows of ``id`` and ``fingerprint``. ``bucket_size`` does not affect the result."""
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_size at least 2 to its power"
        )
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("id").alias("first")
    )
    nodes = materialize(nodes, "nodes")
    members = _split_oversized_buckets(
        _assign_buckets(nodes, max_distance), max_distance, bucket_size
    )
    buckets = (
        members.groupBy("mask", "key")
        .agg(F.collect_set("node").alias("nodes"))
        .select("nodes")
    )
    edges = buckets.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node long, other long"
    )
    components = find_connected_components(nodes, edges).toDF(
        "fingerprint", "component_id"
    )
    grouped = disable_broadcast(fingerprints).join(
        prepare_for_skew_join(components), "fingerprint"
    )
    return grouped.select("id", "fingerprint", "component_id")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    words.joined[(words.joined >= ord("A")) & (words.joined <= ord("Z"))] += ord(
        "a"
    ) - ord("A")
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    nonempty_rows = np.flatnonzero(shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)[nonempty_rows]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[nonempty_rows[2 * votes > shingle_counts[nonempty_rows]]] |= (
            1 << bit
        )
    return [fingerprints.view(np.int64)]


def _get_set_bits(mask: int) -> list[int]:
    """Return a single-bit mask, as a signed long, for each bit set in ``mask``."""
    return [
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(_FINGERPRINT_BITS)
        if mask >> bit & 1
    ]


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of ``mask`` evenly into ``n_parts`` disjoint masks."""
    bits = _get_set_bits(mask)
    return [
        sum(bits[part * len(bits) // n_parts : (part + 1) * len(bits) // n_parts])
        for part in range(n_parts)
    ]


def _assign_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return a row of ``mask``, ``key``, ``node`` and ``size`` for each member of every bucket with multiple nodes."""
    segment_masks = _split_mask(-1, max_distance // 2 + 1)
    node_segments = nodes.select(
        "node", F.explode(F.lit(segment_masks).cast("array<long>")).alias("segment")
    )
    node_segments = node_segments.withColumn("value", F.expr("node & segment"))
    value_counts = node_segments.groupBy("segment", "value").agg(
        F.count("*").alias("size")
    )

    variants = value_counts.withColumn(
        "wildcard", F.explode(F.lit(_get_set_bits(-1)))
    ).filter("segment & wildcard != 0")
    variants = variants.selectExpr(
        "segment", "wildcard", "value & ~wildcard AS key", "value", "size"
    )
    bit_unset = variants.filter("value = key").drop("value")
    bit_set = (
        variants.filter("value != key").drop("value").withColumnRenamed("size", "more")
    )
    one_bit_matches = bit_unset.join(
        disable_broadcast(bit_set), ["key", "wildcard", "segment"]
    ).selectExpr(
        "segment",
        "explode(array(key, key | wildcard)) AS value",
        "size + more AS size",
        "segment ^ wildcard AS mask",
    )
    # Identical segments share all their variants, so a single bucket is enough.
    exact_matches = value_counts.filter("size > 1").withColumn("mask", F.col("segment"))
    members = disable_broadcast(node_segments).join(
        one_bit_matches.unionByName(exact_matches), ["segment", "value"]
    )
    return members.selectExpr("mask", "node & mask AS key", "node", "size")


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split buckets with more than ``bucket_size`` nodes, preserving every pair within ``max_distance``.

    The unmasked bits are split into ``max_distance + 1`` parts, so any such pair matches on at least one. The loop
    terminates because each iteration masks more bits, and ``n`` unmasked bits allow at most ``2 ** n`` nodes.
    """

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            [mask | part for part in _split_mask(~mask, max_distance + 1)]
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    results = []
    is_oversized = F.col("size") > bucket_size
    while True:
        members, metrics = materialize_measuring(
            members, "buckets", crowded=F.count_if(is_oversized)
        )
        results.append(members.filter(~is_oversized))
        if not metrics["crowded"]:
            return union_all(results)
        rebucketed = (
            members.filter(is_oversized)
            .select("node", F.explode(refine_masks("mask")).alias("mask"))
            .distinct()
        )
        rebucketed = rebucketed.withColumn("key", F.expr("node & mask"))
        sizes = (
            rebucketed.groupBy("mask", "key")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = rebucketed.join(prepare_for_skew_join(sizes), ["mask", "key"])


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = get_lengths(batch["nodes"]).astype(np.int64)
        for batch_slice in iter_batch_slices(sizes * sizes // 2, _PAIRS_PER_BATCH):
            nodes = batch["nodes"][batch_slice].flatten().to_numpy()
            next_indices = np.arange(len(nodes)) + 1
            pair_counts = (
                np.repeat(np.cumsum(sizes[batch_slice]), sizes[batch_slice])
                - next_indices
            )
            left = np.repeat(nodes, pair_counts)
            right = nodes[concat_ranges(next_indices, pair_counts)]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(reduce_to_star_edges(left[is_match], right[is_match])),
                ["node", "other"],
            )
