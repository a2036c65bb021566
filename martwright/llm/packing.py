"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing. A
partition is provably optimal if its bin count meets the lower bound. Partitions with an optimality gap are paired,
differently in each round, and repacked together. The new packing is accepted only if it uses fewer sequences. Packing
shuffles only ids and lengths; tokens are shuffled only if they are selected downstream.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    binary_array_from_offsets,
    lengths_to_offsets,
    concat_ranges,
    get_lengths,
    iter_batch_slices,
)
from martwright.llm.batches import MAX_CHUNK_BYTES, get_temp_column_name
from martwright.llm.bin_packing import best_fit_decreasing, lower_bound
from martwright.llm.bpe import BpeTokenizer, encode_documents
from martwright.operators.joins import union_all
from martwright.storage.scratch import materialize_measuring

SEQUENCE_CAPACITY = 1024
PIECES_PER_PARTITION = 1 << 16
REPACK_ROUNDS = 3

_PLACEMENT_SCHEMA = "tag long, length long, partition long, bin long, offset long, bins long, lower_bound long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into ``capacity``-token pieces; only the first may be shorter.

    Returns one row per piece with the document id, the ``piece`` index, its ``start`` and ``length`` in the document,
    and its token ``ids`` as little-endian uint32. A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows and rows with null ids are processed like any other document. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(get_lengths(batch["text"]), MAX_CHUNK_BYTES):
                tokens, doc_offsets = encode_documents(
                    tokenizer, batch["text"][chunk], eos_id
                )
                num_splits, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
                doc_indices = np.repeat(np.arange(len(remainders)), num_splits + 1)
                piece_indices = concat_ranges(0, num_splits + 1)
                lengths = np.where(
                    piece_indices == 0, remainders[doc_indices] + 1, capacity
                )
                piece_offsets = lengths_to_offsets(lengths)
                token_ids = binary_array_from_offsets(
                    tokens.astype("<u4"), piece_offsets
                ).cast(pa.binary())
                columns = [
                    batch["id"][chunk].take(doc_indices),
                    piece_indices.astype(np.int32),
                    piece_offsets[:-1] - doc_offsets[doc_indices],
                ]
                yield pa.record_batch(
                    [*columns, lengths, token_ids],
                    ["id", "piece", "start", "length", "ids"],
                )

    projected = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    schema = f"id {projected.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return projected.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    repack_rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Also adds the row's ``partition`` and that partition's number of ``bins`` and ``lower_bound``. These five columns
    overwrite existing columns of the same name. Rows of equal length are placed in read order, duplicate rows are
    placed separately, and empty input gives empty output. Raises ``ValueError`` unless all lengths are 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset", "partition", "bins", "lower_bound")
    row_id_column = get_temp_column_name(pieces, "tag")
    has_valid_length = F.col("length").between(1, capacity)
    indexed = pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    indexed, counts = materialize_measuring(
        indexed, "pieces", all=F.count("*"), fitting=F.count_if(has_valid_length)
    )
    if counts["fitting"] < counts["all"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    num_partitions = max(1, math.ceil(counts["all"] / pieces_per_partition))
    partitioned = indexed.select(
        F.col(row_id_column).alias("tag"), F.col("length").cast("long")
    )
    partitioned = partitioned.withColumn(
        "partition", F.pmod(F.xxhash64("tag"), num_partitions)
    )
    placements = partitioned.groupBy("partition").applyInArrow(
        lambda items: _pack_partition(items, capacity), _PLACEMENT_SCHEMA
    )

    optimal_placements = []
    has_gap = F.col("bins") > F.col("lower_bound")
    for round_index in range(min(repack_rounds, (num_partitions - 1).bit_length())):
        placements, counts = materialize_measuring(
            placements, "places", with_gap=F.count_if(has_gap)
        )
        if not counts["with_gap"]:
            break
        optimal_placements.append(placements.filter(~has_gap))
        partition_pairs = placements.filter(has_gap).groupBy(
            F.col("partition").bitwiseOR(1 << round_index)
        )
        placements = partition_pairs.applyInArrow(
            lambda items: _repack_partition_pair(items, capacity), _PLACEMENT_SCHEMA
        )

    final_placements = union_all([*optimal_placements, placements]).selectExpr(
        f"tag AS {row_id_column}",
        f"bin * {num_partitions} + partition AS sequence_id",
        "offset",
        "partition",
        "bins",
        "lower_bound",
    )
    return indexed.join(final_placements, row_id_column).drop(row_id_column)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``documents`` and ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", "ids", "length", F.col(id_column).alias("id"))
        )
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.id").alias("documents"),
        F.col("pieces.length").alias("lengths"),
    )


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("tag")
    bins = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return _build_placements(items, bins, items["partition"][0].as_py(), capacity)


def _repack_partition_pair(items: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together and, if that reduces the bin count, split the new bins between them.

    Full bins waste no space but may hold small pieces that could fill gaps, so repacking is tried with and without them.
    """
    items = items.sort_by("tag")
    partitions, partition_indices = np.unique(
        items["partition"].to_numpy(), return_inverse=True
    )
    if len(partitions) < 2:
        return items
    lengths = items["length"].to_numpy()
    current_bins = 2 * items["bin"].to_numpy() + partition_indices
    in_partial_bin = np.bincount(current_bins, lengths)[current_bins] < capacity
    repacked_bins = current_bins.copy()
    repacked_bins[in_partial_bin] = (
        current_bins.max() + 1 + best_fit_decreasing(lengths[in_partial_bin], capacity)
    )

    best_bins = min(
        current_bins,
        repacked_bins,
        best_fit_decreasing(lengths, capacity),
        key=lambda bins: len(np.unique(bins)),
    )
    if best_bins is current_bins:
        return items
    bins, partition_indices = np.divmod(np.unique(best_bins, return_inverse=True)[1], 2)
    partition_masks = (
        (partition_indices == index, partition)
        for index, partition in enumerate(partitions.tolist())
    )
    return pa.concat_tables(
        _build_placements(items.filter(mask), bins[mask], partition, capacity)
        for mask, partition in partition_masks
    )


def _build_placements(
    items: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Return each item's bin and offset, along with the partition's bin count and lower bound."""
    order = np.argsort(bins, kind="stable")
    bins, lengths = bins[order], items["length"].to_numpy()[order]
    starts = lengths_to_offsets(lengths)[:-1]
    placements = {"tag": items["tag"].take(order), "length": lengths, "bin": bins}
    placements["offset"] = starts - starts[np.searchsorted(bins, bins)]
    partition_stats = {
        "partition": partition,
        "bins": len(np.unique(bins)),
        "lower_bound": lower_bound(lengths, capacity),
    }
    return pa.table(
        placements
        | {
            name: np.full(len(bins), value, np.int64)
            for name, value in partition_stats.items()
        }
    )
