"""Tests for keyed Feistel permutations and shuffled training shards."""

import zlib
from collections import Counter

import numpy as np
import pytest

from martwright.llm.feistel import permute_index, shuffle
from martwright.llm.shards import (
    read_layout,
    read_sequences,
    shard_filename,
    write_shards,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1000])
def test_feistel_networks_are_invertible_permutations(size):
    positions = shuffle(np.arange(size), size, "key")
    assert (
        sorted(positions)
        == list(range(size))
        == shuffle(positions, size, "key", inverse=True).tolist()
    )
    permuted = [permute_index(index, size, b"key", "tweak") for index in range(size)]
    assert (
        sorted(permuted)
        == list(range(size))
        == [permute_index(index, size, b"key", "tweak", True) for index in permuted]
    )


def test_shuffle_order_is_uncorrelated_and_key_dependent():
    indices = np.arange(100_000)
    first, second = (shuffle(indices, len(indices), key) for key in ("one", "other"))
    for pair in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.02


def test_shards_contain_full_token_stream_in_shuffled_order(
    spark, byte_tokenizers, tmp_path
):
    tokenizer, reference_tokenizer = byte_tokenizers
    rows = [(i, generate_text(i, i * 7 % 90)) for i in range(60)]
    folder = tmp_path / "with space"
    options = {"sequence_length": 50, "sequences_per_shard": 16, "block_bytes": 2000}
    index = (
        write_shards(
            create_documents_df(spark, rows),
            tokenizer,
            EOS_TOKEN_ID,
            str(folder),
            "key",
            **options,
        )
        .orderBy("slot")
        .collect()
    )

    stream = [
        (token, doc_id)
        for doc_id, text in rows
        for token in [*reference_tokenizer.encode(text).ids, EOS_TOKEN_ID]
    ]
    sequences = list(read_sequences(str(folder)))
    assert [row.slot for row in index] == list(range(-(-len(stream) // 50)))
    assert shuffle(
        np.array([row.sequence_id for row in index]), len(index), "key"
    ).tolist() == list(range(len(index)))
    for row, sequence in zip(index, sequences, strict=True):
        tokens, doc_ids = zip(*stream[50 * row.sequence_id :][:50])
        assert sequence.tolist() == [*tokens, *[EOS_TOKEN_ID] * (50 - row.n_tokens)]
        assert row.doc_ids == sorted(set(doc_ids))
        assert (
            zlib.crc32(
                (folder / shard_filename(row.shard)).read_bytes()[row.byte_offset :][
                    :100
                ]
            )
            == row.crc32
        )
    assert np.array_equal(list(read_sequences(str(folder), 37)), sequences[37:])


def test_edge_case_shards_are_independent_of_partitioning(
    spark, byte_tokenizers, tmp_path
):
    tokenizer, reference_tokenizer = byte_tokenizers
    for num_partitions in (1, 5):
        write_shards(
            create_documents_df(spark, make_edge_case_rows(), num_partitions),
            tokenizer,
            EOS_TOKEN_ID,
            str(tmp_path / str(num_partitions)),
            "key",
        )
    first, second = (
        np.concatenate(list(read_sequences(str(tmp_path / name)))) for name in "15"
    )
    expected = Counter(
        token
        for _, text in make_edge_case_rows()
        for token in reference_tokenizer.encode(text or "").ids
    )
    assert (
        np.array_equal(first, second)
        and Counter(first[first != EOS_TOKEN_ID].tolist()) == expected
    )
    assert read_layout(str(tmp_path / "1")).n_tokens == expected.total() + len(
        make_edge_case_rows()
    )


def test_accepts_empty_input_and_rejects_existing_output(
    spark, byte_tokenizers, tmp_path
):
    assert write_shards(
        create_documents_df(spark, []),
        byte_tokenizers[0],
        EOS_TOKEN_ID,
        str(tmp_path),
        "key",
    ).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_shards(
            create_documents_df(spark, []),
            byte_tokenizers[0],
            EOS_TOKEN_ID,
            str(tmp_path),
            "key",
        )
