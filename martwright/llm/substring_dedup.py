"""Substring deduplication across a corpus, comparing word windows that double in length on each pass.

A window can only be a duplicate if every shorter window inside it is, so only the shortest windows are compared
across the whole corpus. Each pass keeps the *passages*, or contiguous runs of duplicate windows, that are long enough
for the next pass, which scans only those. Iteration stops when no passages remain.

Texts are stored once, in blocks, and never shuffled. On each pass, a block sends the hashes of its distinct windows,
packed by hash bucket, and receives a one-bit duplicate flag for each. Even a window with a billion copies therefore
costs one hash per block. Within a bucket, hashes have 32 bits for candidate filtering and 96 bits for final results.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    Words,
    to_binary_array,
    binary_array_from_offsets,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from martwright.llm.batches import (
    MAX_CHUNK_BYTES,
    arrow_schema,
    split_into_blocks,
    write_bucketed_by_block,
    to_record_batch,
)
from martwright.llm.feistel import mix64
from martwright.operators.joins import union_all
from martwright.session import get_shuffle_partitions

WINDOW_WORDS = 13
INITIAL_WINDOW_WORDS = 4
HASHES_PER_BUCKET = 1 << 20

_PASSAGES_SCHEMA = "block long, row int, id long, start long, n_words long, text binary"
_LOOKUP_REQUEST_SCHEMA = (
    "block long, bucket long, names binary, checks binary, ids binary"
)
_LOOKUP_RESPONSE_SCHEMA = "block long, bucket long, bits binary"
_CLEANED_SCHEMA = "id long, n_words long, n_removed long, text string, removed array<struct<start: long, stop: long>>"
_NULL_ID = np.iinfo(np.int64).max
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LANE_SEEDS = mix64(np.array([1, 2], np.uint64))


def remove_duplicate_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    keep_layout: bool = True,
    block_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: its id, ``n_words``, ``n_removed``, the remaining ``text`` and the ``removed``
    word index ranges. With ``keep_layout``, remaining words keep their trailing whitespace; otherwise they are joined
    by single spaces. All windows are compared on the original input. Doubling stops at ``window``, because a longer
    duplicate consists of duplicates of that length and would remove nothing more.

    Null text is treated as empty, and null ids sort last. Duplicates within a document or between rows with the same
    id do not count. Other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passages = documents = _to_passages(docs, id_column, text_column, block_bytes)
    length = min(INITIAL_WINDOW_WORDS, window)
    while (n_windows := _count_windows(passages, length)) and length < window:
        next_length = min(2 * length, window)
        passages = write_bucketed_by_block(
            _find_duplicate_spans(passages, n_windows, length, at_least=next_length)
        )
        length = next_length
    spans = (
        _find_duplicate_spans(
            passages, n_windows, window, window, exact=True, spare_first=True
        )
        if n_windows
        else passages.limit(0)
    )

    cogrouped = documents.groupBy("block").cogroup(
        _realias_columns(spans.drop("id", "text")).groupBy("block")
    )
    cleaned = cogrouped.applyInArrow(
        _make_span_remover(keep_layout, arrow_schema(_CLEANED_SCHEMA)), _CLEANED_SCHEMA
    )
    return cleaned.withColumnRenamed("id", id_column)


def measure_duplicate_lengths(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    initial_length: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Measure the length of duplicate spans in a corpus, to help choose a window size.

    Doubles ``initial_length`` until no window is duplicated. Returns each input row's id and ``repeat_length``, the
    largest tested length at which one of its windows occurs more than once in the corpus, or 0 if there is none.
    """
    passages = _to_passages(docs, id_column, text_column, block_bytes)
    length = initial_length
    pass_results = [passages.select("block", "row", "id", F.lit(0).alias("length"))]
    while n_windows := _count_windows(passages, length):
        passages = write_bucketed_by_block(
            _find_duplicate_spans(
                passages, n_windows, length, at_least=length, exact=True
            )
        )
        pass_results.append(
            passages.select("block", "row", "id", F.lit(length).alias("length"))
        )
        length *= 2
    max_lengths = (
        union_all(pass_results)
        .groupBy("block", "row", "id")
        .agg(F.max("length").alias("repeat_length"))
    )
    return max_lengths.select(F.col("id").alias(id_column), "repeat_length")


@dataclass(frozen=True)
class _PassConfig:
    length: int
    buckets: int
    exact: bool
    """Whether hashes are wide enough to treat a hash match as an exact text match."""
    spare_first: bool
    """Whether a window is a duplicate only if it occurs under a smaller id, rather than whenever it occurs twice."""


class _BlockWindows:
    """The windows of one block's passages, with their distinct hashes (``names``) in ascending order."""

    def __init__(self, passages: pa.Table, level: _PassConfig):
        self.words = Words.of(passages["text"])
        window_counts = np.maximum(self.words.counts - level.length + 1, 0)
        self.starts = concat_ranges(self.words.firsts[:-1], window_counts)
        self.passage = np.repeat(np.arange(len(passages)), window_counts)
        self.ids = (
            passages["id"].fill_null(_NULL_ID).to_numpy()[self.passage]
            if level.spare_first
            else None
        )

        hashes = _hash_windows(self.words, level.length, lanes=1 + level.exact).take(
            self.starts, axis=1
        )
        bucketed_hashes = ((hashes[0] >> 32) * level.buckets >> 32 << 32) | (
            hashes[0] & 0xFFFFFFFF
        )
        check_hashes = hashes[1] if level.exact else None
        self.group, unique_indices = _group_equal_hashes(bucketed_hashes, check_hashes)
        self.names = bucketed_hashes[unique_indices]
        self.checks = check_hashes[unique_indices] if level.exact else None
        self.buckets, self.bucket_sizes = np.unique(
            self.names >> 32, return_counts=True
        )


def _to_passages(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> DataFrame:
    def build_passage_columns(texts: pa.Array) -> list:
        return [
            np.zeros(len(texts), np.int64),
            Words.of(texts).counts,
            to_binary_array(texts),
        ]

    return split_into_blocks(
        docs,
        id_column,
        text_column,
        build_passage_columns,
        "start long, n_words long, text binary",
        block_bytes,
    )


def _count_windows(passages: DataFrame, length: int) -> int:
    return (
        passages.filter(F.col("n_words") >= length)
        .agg(F.sum(F.col("n_words") - length + 1))
        .first()[0]
        or 0
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression ids to avoid ambiguous references to the DataFrame they were derived from."""
    return df.toDF(*df.columns)


def _find_duplicate_spans(
    passages: DataFrame,
    n_windows: int,
    length: int,
    at_least: int,
    exact: bool = False,
    spare_first: bool = False,
) -> DataFrame:
    """Return the runs of duplicate ``length``-word windows in ``passages`` that span ``at_least`` words or more."""
    n_buckets = max(
        n_windows // HASHES_PER_BUCKET,
        4 * get_shuffle_partitions(passages.sparkSession),
    )
    level = _PassConfig(length, n_buckets, exact, spare_first)
    blocks = passages.filter(F.col("n_words") >= length).groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _build_lookup_requests(block, level), _LOOKUP_REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda bucket: _resolve_lookup_requests(bucket, level), _LOOKUP_RESPONSE_SCHEMA
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: _extract_duplicate_runs(
            block, block_responses, level, at_least
        ),
        _PASSAGES_SCHEMA,
    )


def _hash_words(words: Words, lanes: int) -> np.ndarray:
    """Return ``lanes`` independent 64-bit hashes per word. Hashing of short words is vectorized in 8-byte chunks."""
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    padded = np.concatenate((words.joined, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(words.joined), "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        ^ _LANE_SEEDS[:lanes, None]
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        chunks = (
            uint64_view[starts[remaining] + offset]
            & _BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[:, remaining] = mix64(hashes[:, remaining] ^ chunks)
        remaining = remaining[lengths[remaining] > offset + 8]
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(remaining, remaining + 1))
    )
    hashes[:, remaining] = np.frombuffer(digests, "<u8").reshape(-1, 2).T[:lanes]
    return hashes


def _hash_windows(words: Words, length: int, lanes: int) -> np.ndarray:
    """Return ``lanes`` independent 64-bit hashes for each sliding window of ``length`` words."""
    hashes = _hash_words(words, lanes)
    hashed_length = 1
    while step := min(hashed_length, length - hashed_length):
        hashes = mix64(hashes[:, :-step] + hashed_length) + hashes[:, step:]
        hashed_length += step
    return hashes


def _group_equal_hashes(
    hashes: np.ndarray, check_hashes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's group id, assigned in ascending hash order, and one representative index per group."""
    keys = (hashes,) if check_hashes is None else (check_hashes, hashes)
    order = np.argsort(hashes) if check_hashes is None else np.lexsort(keys)
    is_group_start = np.arange(len(order)) == 0
    for key in keys:
        is_group_start[1:] |= np.diff(key[order]) != 0
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def _min_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(group_ids.max() + 1, _NULL_ID)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids


def _is_duplicate(group_ids: np.ndarray, doc_ids: np.ndarray | None) -> np.ndarray:
    """Flag entries that share a group with another entry, which must have a smaller id if ``doc_ids`` is given."""
    return (
        (np.bincount(group_ids) > 1)[group_ids]
        if doc_ids is None
        else doc_ids > _min_id_per_group(group_ids, doc_ids)[group_ids]
    )


def _build_lookup_requests(passages: pa.Table, level: _PassConfig) -> pa.Table:
    """Pack a block's distinct window hashes into one request row per bucket."""
    windows = _BlockWindows(passages, level)
    offsets = lengths_to_offsets(windows.bucket_sizes)
    n_rows = len(windows.buckets)
    min_ids = (
        _min_id_per_group(windows.group, windows.ids) if level.spare_first else None
    )
    payload_columns = {
        name: (
            pa.nulls(n_rows, pa.binary())
            if values is None
            else binary_array_from_offsets(values, offsets).cast(pa.binary())
        )
        for name, values in {
            "names": windows.names.astype(np.uint32),
            "checks": windows.checks,
            "ids": min_ids,
        }.items()
    }
    key_columns = {
        "block": pa.repeat(passages["block"][0], n_rows),
        "bucket": windows.buckets.view(np.int64),
    }
    return pa.table(key_columns | payload_columns)


def _resolve_lookup_requests(requests: pa.Table, level: _PassConfig) -> pa.Table:
    """Return a bitmap per block, marking which of its hashes in this bucket duplicate those of another block."""
    hashes, offsets = flatten_bytes(requests["names"])
    check_hashes = (
        flatten_bytes(requests["checks"])[0].view(np.uint64) if level.exact else None
    )
    doc_ids = (
        flatten_bytes(requests["ids"])[0].view(np.int64) if level.spare_first else None
    )
    group_ids, _ = _group_equal_hashes(hashes.view(np.uint32), check_hashes)
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(_is_duplicate(group_ids, doc_ids), offsets[1:-1] // 4)
    ]
    return requests.select(["block", "bucket"]).append_column(
        "bits", pa.array(bitmaps, pa.binary())
    )


def _extract_duplicate_runs(
    passages: pa.Table, responses: pa.Table, level: _PassConfig, at_least: int
) -> pa.Table:
    """Return the runs of windows that are duplicated within the block or flagged in the lookup ``responses``."""
    windows = _BlockWindows(passages, level)
    bitmaps, offsets = flatten_bytes(responses.sort_by("bucket")["bits"])
    in_other_block = np.unpackbits(bitmaps).view(bool)[
        concat_ranges(8 * offsets[:-1], windows.bucket_sizes)
    ]
    is_duplicate = in_other_block[windows.group] | _is_duplicate(
        windows.group, windows.ids
    )

    continues_run = (
        is_duplicate[1:] & is_duplicate[:-1] & (np.diff(windows.passage) == 0)
    )
    run_starts = np.flatnonzero(
        is_duplicate & ~np.concatenate(([False], continues_run))
    )
    run_ends = np.flatnonzero(is_duplicate & ~np.concatenate((continues_run, [False])))
    lengths = run_ends - run_starts + level.length
    run_starts = run_starts[lengths >= at_least]
    lengths = lengths[lengths >= at_least]

    passage_indices = windows.passage[run_starts]
    word_starts = windows.starts[run_starts]
    runs = {
        name: passages[name].take(passage_indices) for name in ("block", "row", "id")
    }
    runs["start"] = (
        passages["start"].to_numpy()[passage_indices]
        + word_starts
        - windows.words.firsts[passage_indices]
    )
    runs["n_words"] = lengths
    runs["text"] = pa.array(
        list(windows.words.phrases(word_starts, word_starts + lengths)), pa.binary()
    )
    return pa.table(runs)


def _make_span_remover(keep_layout: bool, schema: pa.Schema):
    """Build the ``applyInArrow`` function that removes duplicate spans from a block's documents."""
    split_words, separator = (
        (re.compile(rb"(?:^\s+)?\S+\s*").findall, b"")
        if keep_layout
        else (bytes.split, b" ")
    )

    def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        if keep_layout and not spans:
            return text
        words = split_words(text)
        bounds = [0, *(bound for span in spans for bound in span), None]
        return separator.join(
            separator.join(kept_words)
            for start, stop in zip(bounds[::2], bounds[1::2])
            if (kept_words := words[start:stop])
        )

    def clean_block(documents: pa.Table, spans: pa.Table) -> pa.Table:
        spans_by_row = _merge_spans(spans)
        removed_spans = [spans_by_row[row] for row in documents["row"].to_pylist()]
        removed_counts = [
            sum(stop - start for start, stop in row_spans)
            for row_spans in removed_spans
        ]
        texts = pa.array(
            list(map(remove_spans, documents["text"].to_pylist(), removed_spans)),
            pa.binary(),
        ).view(pa.string())
        passthrough_columns = (
            documents[name].combine_chunks() for name in ("id", "n_words")
        )
        return pa.table(
            to_record_batch(
                [*passthrough_columns, removed_counts, texts, removed_spans], schema
            )
        )

    return clean_block


def _merge_spans(spans: pa.Table) -> defaultdict[int, list[tuple[int, int]]]:
    """Return each row's spans sorted by start, merging adjacent or overlapping spans."""
    spans_by_row, spans = defaultdict(list), spans.sort_by("start")
    for row, start, length in zip(
        *(spans[name].to_pylist() for name in ("row", "start", "n_words"))
    ):
        merged, stop = spans_by_row[row], start + length
        if merged and start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, stop))
    return spans_by_row
