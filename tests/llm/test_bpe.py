"""Test byte-pair encoding against the tokenizers library and a naive merge loop."""

import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.bpe import BpeTokenizer, decode, encode, encode_and_decode
from martwright.llm.merge_tree import MergeTable
from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support import make_df, collect_row_counts

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = [
    *"abT'sé×÷.1İΣß \n\r\t́  \x1c\x85😀",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


@pytest.mark.parametrize("words", [5, 3000])
def test_merges_leftmost_lowest_rank_pair_first(words):
    rng, merges = random.Random(words), {}
    for _ in range(40):
        merges.setdefault(
            (rng.randrange(3 + len(merges) // 3), rng.randrange(3 + len(merges) // 3)),
            3 + len(merges),
        )
    merges = dict(rng.sample(sorted(merges.items()), len(merges)))
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    def naive_merge(word):
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
        ]:
            i = min(candidates)[1]
            word = [*word[:i], merges[word[i], word[i + 1]], *word[i + 2 :]]
        return word

    inputs = [rng.choices(range(3), k=rng.randrange(40)) for _ in range(words)]
    tokens, offsets = MergeTable(merges).apply(
        np.array(sum(inputs, [])), lengths_to_offsets([len(word) for word in inputs])
    )
    assert [tokens[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        naive_merge(word) for word in inputs
    ]


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference(tokenizer_pairs, name, texts):
    tokenizer, reference = tokenizer_pairs[name]
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_400, 50_300), min_size=1))
def test_decode_matches_reference(tokenizer_pairs, name, ids):
    tokenizer, reference = tokenizer_pairs[name]
    decoded = tokenizer.decode(np.array(ids), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_encode_and_decode_handles_edge_case_documents(spark, tokenizer_pairs):
    tokenizer, reference = tokenizer_pairs[WORD_TOKENIZER]
    rows = encode_and_decode(
        create_documents_df(spark, make_edge_case_rows()), tokenizer
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert (row.decoded, row.computed) == (
            reference.decode(expected, skip_special_tokens=False),
            "extra",
        )


def test_byte_level_encoding_round_trips_without_shuffle(spark, byte_tokenizers):
    tokenizer = byte_tokenizers[0]
    decoded_df = decode(
        encode(
            make_df(spark, "ids long, text string", make_edge_case_rows()), tokenizer
        ),
        tokenizer,
    )
    assert all(row.decoded == (row.text or "") for row in decoded_df.collect())
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_handles_null_ids_and_empty_input(spark, byte_tokenizers):
    tokenizer = byte_tokenizers[0]
    ids_df = make_df(
        spark, "ids array<long>", [(None,), ([],), ([64, None, -5, 10**9, 65],)]
    )
    assert collect_row_counts(decode(ids_df, tokenizer), "decoded") == {
        ("",): 2,
        ("ab",): 1,
    }
    assert encode(create_documents_df(spark, []), tokenizer).isEmpty()


def test_rejects_unsupported_tokenizer_config(byte_tokenizers):
    config = json.loads(byte_tokenizers[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(json.dumps(config))
