"""Write token ids in training order to flat binary shards that a trainer reads sequentially.

Documents are sorted by id, terminated with an end token and concatenated into one stream, which is split into
fixed-length sequences. A keyed Feistel permutation maps sequence ``n`` to its *slot*, its position in the training
order, without a sort or a lookup table. Each slot range is one partition and writes one shard. Sequences have a fixed
byte size, so a reader can resume at any slot by computing its offset.

The output folder contains ``shard-*.bin``, a Parquet ``index`` with one row per slot, and ``manifest.json``. The
manifest is written last and marks the folder as complete. Shard writes are atomic and idempotent across task retries.
"""

import json
import math
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    binary_array_from_offsets,
    list_array_from_offsets,
    flatten_bytes,
    lengths_to_offsets,
)
from martwright.llm.batches import (
    MAX_CHUNK_BYTES,
    arrow_schema,
    split_into_blocks,
    to_record_batch,
)
from martwright.llm.bpe import BpeTokenizer, encode_documents
from martwright.llm.feistel import shuffle
from martwright.operators.numbering import add_running_totals
from martwright.storage.folders import Folder

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_SHARD = 1 << 14
MANIFEST_FILENAME = "manifest.json"

_BYTES_PER_SYNC = 4 << 20
_ENCODED_SCHEMA = "length long, hash long, tokens binary"
_SHARD_FRAGMENTS_SCHEMA = "shard int, places array<long>, lengths array<long>, documents array<long>, tokens binary"
_INDEX_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored in the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    """End-of-document token id, also used to pad the last sequence of the stream."""
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last shard can be partially filled."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_shards(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    folder: str,
    key: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    block_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Tokenize the documents, write them as shards to ``folder`` and return the index.

    ``folder`` must be new or empty, and accessible from every executor. For each ``slot``, the index records the
    ``sequence_id`` in the stream, the ``shard`` and ``byte_offset``, ``n_tokens`` excluding padding, a ``crc32``
    checksum and the source ``doc_ids``. The output depends only on the rows and the parameters, not on partitioning.

    Null or empty text is encoded as just ``end_id``. Null ids sort first, rows with duplicate ids are all written, and
    other columns are ignored. Empty input produces a manifest and no shards.
    """
    output_folder = Folder(docs.sparkSession, folder)
    address = output_folder.make()
    dtype = "<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4"
    if output_folder.names():
        raise FileExistsError(f"{address} is not empty")

    encode = partial(_encode_block, tokenizer, end_id, dtype)
    blocks = split_into_blocks(
        docs, id_column, text_column, encode, _ENCODED_SCHEMA, block_bytes
    )
    end_offsets, totals = add_running_totals(
        blocks.drop("tokens"), ["id", "hash", "block", "row"], end=F.col("length")
    )
    layout = ShardLayout(
        totals["end"], sequence_length, sequences_per_shard, dtype, end_id, key
    )

    cogrouped = blocks.groupBy("block").cogroup(
        end_offsets.select("block", "row", "end").groupBy("block")
    )
    fragment_schema = arrow_schema(_SHARD_FRAGMENTS_SCHEMA)
    fragments = cogrouped.applyInArrow(
        lambda block, ends: _split_block_by_shard(block, ends, layout, fragment_schema),
        _SHARD_FRAGMENTS_SCHEMA,
    )
    by_shard = fragments.repartitionById(max(layout.n_shards, 1), "shard")
    index = by_shard.mapInArrow(
        partial(_write_range, address, layout, arrow_schema(_INDEX_SCHEMA)),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{address}/index")
    output_folder.add_text(MANIFEST_FILENAME, json.dumps(asdict(layout)))
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(f"{address}/index")


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout from the manifest of a fully written folder."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Trainers can call this without a Spark session."""
    layout, (filesystem, path) = read_layout(folder), _resolve_filesystem(folder)
    for shard, slots in groupby(
        range(first_slot, layout.n_sequences),
        lambda slot: slot // layout.sequences_per_shard,
    ):
        with filesystem.open_input_file(f"{path}/{shard_filename(shard)}") as stream:
            stream.seek(
                max(first_slot - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(stream.read(layout.stride), layout.dtype)


def shard_filename(shard: int) -> str:
    """Return the filename for a shard number."""
    return f"shard-{shard:07}.bin"


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if urlsplit(address).scheme in ("", "file"):
        return fs.LocalFileSystem(), address.removeprefix("file:")
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _compress_tokens(tokens: np.ndarray) -> bytes:
    """Compress token ids with zstd. Spark's own compression gains little, as most matches are only two tokens long."""
    parameters = zstandard.ZstdCompressionParameters.from_level(3, min_match=4)
    return zstandard.ZstdCompressor(compression_params=parameters).compress(tokens)


def _encode_block(
    tokenizer: BpeTokenizer, end_id: int, dtype: str, texts: pa.Array
) -> list:
    """Return each document's token count and hash, with the whole block's compressed tokens in the first row."""
    token_ids, offsets = encode_documents(tokenizer, texts, end_id)
    token_ids = token_ids.astype(dtype)
    hashes = [
        xxhash.xxh3_64_intdigest(doc_tokens) >> 1
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    return [
        np.diff(offsets),
        hashes,
        [_compress_tokens(token_ids), *[None] * (len(texts) - 1)],
    ]


def _split_block_by_shard(
    block: pa.Table, end_offsets: pa.Table, layout: ShardLayout, fields: pa.Schema
) -> pa.Table:
    """Split a block's documents at sequence boundaries and pack the fragments into one row per target shard."""
    seq_len = layout.sequence_length
    block = block.sort_by("row")
    tokens = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_buffer()), layout.dtype
    )
    doc_ends = end_offsets.sort_by("row")["end"].to_numpy()
    doc_starts = doc_ends - block["length"].to_numpy()

    fragments_per_doc = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
    doc_indices = np.repeat(np.arange(len(block)), fragments_per_doc)
    sequence_ids = (doc_starts // seq_len - lengths_to_offsets(fragments_per_doc)[:-1])[
        doc_indices
    ] + np.arange(len(doc_indices))
    fragment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * seq_len)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * seq_len)
        - fragment_starts
    )
    shards, rows = np.divmod(
        shuffle(sequence_ids, layout.n_sequences, layout.key),
        layout.sequences_per_shard,
    )

    order = np.argsort(shards, kind="stable")
    shards, counts = np.unique(shards, return_counts=True)
    shard_offsets, (data, byte_offsets) = lengths_to_offsets(counts), flatten_bytes(
        binary_array_from_offsets(tokens, lengths_to_offsets(lengths)).take(order)
    )
    compressed = [
        _compress_tokens(chunk)
        for chunk in np.split(data, byte_offsets[shard_offsets[1:-1]])
    ]
    metadata = (
        (rows * seq_len + fragment_starts % seq_len)[order],
        lengths[order],
        block["id"].combine_chunks().take(doc_indices[order]),
    )
    return pa.table(
        to_record_batch(
            [
                shards,
                *(
                    list_array_from_offsets(values, shard_offsets)
                    for values in metadata
                ),
                compressed,
            ],
            fields,
        )
    )


def _write_range(
    address: str,
    layout: ShardLayout,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble the shard for one slot range from its fragments, write it and yield its index rows."""
    seq_len = layout.sequence_length
    records = (record for batch in batches for record in batch.to_pylist())
    for shard, shard_records in groupby(records, lambda record: record["shard"]):
        first_slot = shard * layout.sequences_per_shard
        rows = np.arange(
            min(layout.sequences_per_shard, layout.n_sequences - first_slot)
        )
        shard_tokens, doc_id_by_position = (
            np.full(len(rows) * seq_len, layout.end_id, layout.dtype),
            {},
        )
        for record in shard_records:
            tokens = np.frombuffer(zstandard.decompress(record["tokens"]), layout.dtype)
            for position, fragment in zip(
                record["places"], np.split(tokens, np.cumsum(record["lengths"]))
            ):
                shard_tokens[position : position + len(fragment)] = fragment
            doc_id_by_position.update(zip(record["places"], record["documents"]))
        _write_atomically(address, shard_filename(shard), shard_tokens)

        positions, sequence_ids = sorted(doc_id_by_position), shuffle(
            first_slot + rows, layout.n_sequences, layout.key, inverse=True
        )
        offsets = np.searchsorted(positions, np.arange(len(rows) + 1) * seq_len)
        location_columns = (
            first_slot + rows,
            sequence_ids,
            np.full(len(rows), shard),
            rows * layout.stride,
        )
        token_counts = np.minimum(layout.n_tokens - sequence_ids * seq_len, seq_len)
        checksums = [
            zlib.crc32(sequence) for sequence in shard_tokens.reshape(-1, seq_len)
        ]
        doc_ids = list_array_from_offsets(
            pa.array(
                [doc_id_by_position[position] for position in positions], pa.int64()
            ),
            offsets,
        )
        yield to_record_batch(
            [*location_columns, token_counts, checksums, doc_ids], fields
        )


def _write_atomically(address: str, filename: str, content: np.ndarray) -> None:
    filesystem, path = _resolve_filesystem(address)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    data = content.view(np.uint8)
    if isinstance(filesystem, fs.LocalFileSystem) and hasattr(os, "posix_fadvise"):
        _write_and_sync(temp_path, data)
    else:
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(data)
    filesystem.move(temp_path, f"{path}/{filename}")


def _write_and_sync(path: str, data: np.ndarray) -> None:
    """Write to a mounted disk, syncing each chunk for durability and evicting it to limit page cache usage."""
    with open(path, "xb") as stream:
        for chunk in np.split(data, range(_BYTES_PER_SYNC, len(data), _BYTES_PER_SYNC)):
            stream.write(chunk)
            stream.flush()
            os.fdatasync(stream.fileno())
            os.posix_fadvise(stream.fileno(), 0, 0, os.POSIX_FADV_DONTNEED)
