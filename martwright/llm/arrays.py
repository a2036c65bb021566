"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Cast strings to a single binary array, replacing nulls with empty values."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    return binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in to_binary_array(texts).to_pylist()
    ]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    binary = to_binary_array(texts)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array over ``data``. The ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across the batch."""

    joined: np.ndarray
    """The bytes of all words, each followed by one space."""
    offsets: np.ndarray
    """The start offset of each word in ``joined``, followed by the final end offset."""
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts into words, treating null texts as empty."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(to_binary_array(texts), empty, space)
        )
        whitespace_mask = is_whitespace(data)
        keep_mask = ~whitespace_mask
        keep_mask[1:] |= ~whitespace_mask[:-1]
        joined = data[keep_mask]
        word_ends = np.flatnonzero(is_whitespace(joined))
        joined[word_ends] = SPACE
        text_offsets = text_offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), text_offsets
        )
        return cls(
            joined,
            np.concatenate(([0], word_ends + 1)),
            np.searchsorted(word_ends, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words of each index range ``[start, stop)``."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
        )
        return map(self.joined.tobytes().__getitem__, slices)
