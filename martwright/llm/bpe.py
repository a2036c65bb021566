"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Token ids match the ``tokenizers`` library without added special tokens, truncation or padding; a special token that
appears literally in a text gets its own id. Texts are split into roughly word-sized chunks, and ``merge_tree`` merges
each distinct chunk once. The library is only used to normalise and pre-tokenize chunks that are not plain Latin words,
because that depends on its Unicode tables. There is no shuffle, and the vocabulary is serialised with the job, so
executors do not need the file.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    to_strings,
    binary_array_from_offsets,
    list_array_from_offsets,
    flatten_bytes,
    is_whitespace,
    lengths_to_offsets,
    get_lengths,
)
from martwright.llm.batches import with_computed_columns
from martwright.llm.merge_tree import MergeTable

# Expected config of tokenizers that lowercase text, drop whitespace and use an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_PLAIN_WORD_PATTERN = rb"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# Each task caches the token ids of the first chunks it sees, which include the frequent ones.
_CHUNK_CACHE_SIZE = 1 << 18


class BpeTokenizer:
    """A byte-level BPE tokenizer that either preserves case and whitespace, or drops them and marks word endings."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        self._drops_spaces = _drops_spaces(config)
        self._decodes_bytes = config["decoder"] is not None
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        vocab = model["vocab"]
        alphabet = _bytes_to_unicode()
        self._byte_of_letter = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        suffix = model["end_of_word_suffix"] or ""
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in pairs}
        )

        to_bytes = self._bytes_of if self._decodes_bytes else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.binary(),
        )
        self._remembered = (pa.array([], pa.large_binary()),) * 2

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name).read_text(
                "utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = self._chunk_bounds(data, text_offsets)
        cached_chunks, cached_ids = self._remembered
        chunks = pa.concat_arrays(
            [cached_chunks, binary_array_from_offsets(data, chunk_offsets)]
        ).dictionary_encode()
        new_ids = self._encode_chunks(chunks.dictionary[len(cached_chunks) :])
        chunk_ids = pa.concat_arrays(
            [
                cached_ids,
                binary_array_from_offsets(
                    new_ids.values.to_numpy(), new_ids.offsets.to_numpy()
                ),
            ]
        )
        self._remembered = (
            chunks.dictionary[:_CHUNK_CACHE_SIZE],
            chunk_ids[:_CHUNK_CACHE_SIZE],
        )

        ids, offsets = flatten_bytes(
            chunk_ids.take(chunks.indices[len(cached_chunks) :])
        )
        return (
            ids.view(np.int32),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by ``offsets``, skipping out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < self.size)
        tokens = list_array_from_offsets(
            self._spellings.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        if self._decodes_bytes:
            return pa.array(to_strings(pc.binary_join(tokens, b"")), pa.string())
        return pc.binary_join(tokens, b" ").view(pa.string())

    def _bytes_of(self, word: str) -> bytes:
        return word.translate(self._byte_of_letter).encode("latin-1")

    def _chunk_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split no word, whitespace run or special token, so chunks encode independently."""
        is_ascii_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_letter_end = is_ascii_letter.copy()
        is_letter_end[1:] |= (
            (data[:-1] == 0xC3) & (data[1:] >= 0x80) & ((data[1:] | 0x20) != 0xB7)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_letter_end[:-1] & (data[1:] < 0x80) & ~is_ascii_letter[1:]
        )
        is_boundary[1:-1] |= (
            (data[:-1] > 0x20) & (data[:-1] < 0x7F) & is_whitespace(data[1:])
        )
        is_boundary[text_offsets] = True
        is_boundary[1:-1] |= (
            is_boundary[:-2] & (data[:-1] == ord("\n")) & is_ascii_letter[1:]
        )

        if self.special_ids:
            pattern = "|".join(
                map(re.escape, sorted(self.special_ids, key=len, reverse=True))
            ).encode()
            for row in np.flatnonzero(
                pc.match_substring_regex(
                    binary_array_from_offsets(data, text_offsets), pattern
                )
            ):
                for match in re.compile(pattern).finditer(
                    data, text_offsets[row], text_offsets[row + 1]
                ):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[[match.start(), match.end()]] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain).view(pa.large_string())
        if self._drops_spaces:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))

        other_chunks = to_strings(chunks.filter(~is_plain))
        word_lists = [
            [] if chunk in self.special_ids else self._split(chunk)
            for chunk in other_chunks
        ]
        merged = self._encode_words(
            pa.array(
                [word for words in word_lists for word in words], pa.large_binary()
            )
        )
        other_ids = list_array_from_offsets(
            merged.values,
            merged.offsets.to_numpy()[
                lengths_to_offsets([len(words) for words in word_lists])
            ],
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], other_ids.type
        )

        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        special_indices = (
            pc.index_in(chunks, pa.array(list(self.special_ids), chunks.type))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(special_indices < 0, indices, len(chunks) + special_indices)
        return pa.concat_arrays(
            [self._encode_words(plain_words), other_ids, special_ids]
        ).take(indices)

    def _split(self, chunk: str) -> list[bytes]:
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        return [
            self._bytes_of(word) for word, _ in self._splitter.pre_tokenize_str(chunk)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        return list_array_from_offsets(*self._merges.apply(symbols, offsets))


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with each text's untruncated token ids. A null text gives an empty array."""
    return with_computed_columns(
        docs,
        text_column,
        lambda texts: [list_array_from_offsets(*tokenizer.encode(texts))],
        "ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` text column. Null arrays are treated as empty, and null ids are skipped.

    A tokenizer without a decoder joins its tokens with spaces.
    """

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        return [
            tokenizer.decode(
                id_lists.flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(get_lengths(id_lists)),
            )
        ]

    return with_computed_columns(df, ids_column, decode_batch, "decoded string")


def encode_and_decode(
    docs: DataFrame, tokenizer: BpeTokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass to show the model's input. The ``ids`` are packed as little-endian uint32."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.encode(texts)
        return [
            binary_array_from_offsets(ids.astype("<u4"), offsets),
            tokenizer.decode(ids, offsets),
        ]

    return with_computed_columns(
        docs, text_column, round_trip_batch, "ids binary, decoded string"
    )


def encode_documents(
    tokenizer: BpeTokenizer, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts like ``BpeTokenizer.encode``, appending ``eos_id`` to each."""
    ids, offsets = tokenizer.encode(texts)
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(0x100)
    ]


def _drops_spaces(config: dict) -> bool:
    """Return whether the tokenizer drops whitespace. Raise ``ValueError`` if its config is unsupported."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    component_types = (
        model["type"],
        last_step.get("type"),
        (config["decoder"] or last_step).get("type"),
    )
    if (
        component_types == ("BPE", "ByteLevel", "ByteLevel")
        and not any(options)
        and not last_step["add_prefix_space"]
    ):
        normalizers = config["normalizer"] and config["normalizer"].get(
            "normalizers", [config["normalizer"]]
        )
        pipeline = (
            normalizers,
            [split.get("pattern") for split in splits],
            last_step["use_regex"],
        )
        if pipeline == (None, [], True):
            return False
        if pipeline == (_WORD_NORMALIZERS, [_WORD_PATTERN], False):
            return True
    raise ValueError(
        "this is not one of the two supported kinds of byte-level BPE tokenizer"
    )
