"""The merge step of byte-pair encoding (BPE), using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank. Merging it updates
three leaves, each in O(log n), and merging stops when the root holds no pair. Symbols are stored in a doubly linked
list with a sentinel at each end, so merges at word boundaries need no special handling.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from martwright.llm.arrays import concat_ranges

_REMOVED_TOKEN = -1
_NO_RANK = (1 << 24) - 1
_LEAVES_PER_BATCH = 1 << 16
# Below this many words per batch, the overhead of vectorisation outweighs the speedup.
_MIN_VECTORISED_WORDS = 32


class MergeTable:
    """A tokenizer's BPE merge rules. ``merges`` maps each pair of token ids to its merged id, in rank order."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._merged = np.fromiter(merges.values(), np.int64, len(merges))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words in ``symbols``, delimited by ``offsets``. Return the tokens and new offsets."""
        tokens = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths + 1)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, min(len(bucket), len(bucket) * width // _LEAVES_PER_BATCH + 1)
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                leaves = concat_ranges(
                    np.arange(len(batch)) * width + 1, lengths[batch]
                )
                padded = np.full(len(batch) * width, _REMOVED_TOKEN)
                leaf_ranks = np.full(len(batch) * width, _NO_RANK)
                padded[leaves] = tokens[positions]
                leaf_ranks[leaves] = self._ranks(padded[leaves], padded[leaves + 1])
                if len(batch) >= _MIN_VECTORISED_WORDS:
                    self._merge_in_step(
                        padded,
                        _build_tournament_trees(leaf_ranks, len(batch)),
                        len(batch),
                    )
                else:
                    for word, word_ranks in zip(
                        padded.reshape(-1, width), leaf_ranks.reshape(-1, width)
                    ):
                        word[:] = self._merge_one(
                            word.tolist(),
                            _build_tournament_trees(word_ranks, 1).tolist(),
                        )
                tokens[positions] = padded[leaves]
        remaining_positions = np.flatnonzero(tokens != _REMOVED_TOKEN)
        return tokens[remaining_positions], np.searchsorted(
            remaining_positions, offsets
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right) & _NO_RANK

    def _merge_in_step(
        self, symbols: np.ndarray, tree: np.ndarray, num_words: int
    ) -> None:
        """Apply merges to a batch of words in place, merging each word's lowest-ranked pair per vectorised step."""
        size = len(symbols)
        prev_index = np.arange(-1, size - 1)
        next_index = np.arange(1, size + 1)
        no_pair_key = _NO_RANK * size

        def update_leaves(leaves: np.ndarray, keys: np.ndarray | int) -> None:
            nodes = leaves + size
            tree[nodes] = keys
            while nodes[0] >= 2 * num_words:
                keys = np.minimum(keys, tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = keys

        roots = tree[num_words : 2 * num_words]
        while (min_keys := roots[roots < no_pair_key]).size:
            ranks = min_keys // size
            left = min_keys - ranks * size
            merged_ids = self._merged[ranks]
            predecessor = prev_index[left]
            right = next_index[left]
            successor = next_index[right]
            symbols[left], symbols[right] = merged_ids, _REMOVED_TOKEN
            next_index[left], prev_index[successor] = successor, left
            update_leaves(right, no_pair_key)
            update_leaves(
                left, self._ranks(merged_ids, symbols[successor]) * size + left
            )
            update_leaves(
                predecessor,
                self._ranks(symbols[predecessor], merged_ids) * size + predecessor,
            )

    def _merge_one(self, symbols: list[int], tree: list[int]) -> list[int]:
        """Apply merges to a single word of any length."""
        size = len(symbols)
        prev_index = list(range(-1, size - 1))
        next_index = list(range(1, size + 1))

        def update_leaf(leaf: int) -> None:
            pair = symbols[leaf] << 32 | symbols[next_index[leaf]]
            node = leaf + size
            key = (
                self._pairs.get_loc(pair)
                if pair >= 0 and pair in self._pairs
                else _NO_RANK
            ) * size + leaf
            while node and tree[node] != key:
                tree[node] = key
                key = min(key, tree[node ^ 1])
                node >>= 1

        while tree[1] < _NO_RANK * size:
            rank, left = divmod(tree[1], size)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _REMOVED_TOKEN
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for leaf in (right, left, prev_index[left]):
                update_leaf(leaf)
        return symbols


def _build_tournament_trees(ranks: np.ndarray, num_words: int) -> np.ndarray:
    """Build trees for equal-width words in one heap array. Roots start at ``num_words``; ``2n`` is a child of ``n``."""
    size = len(ranks)
    tree = np.zeros(2 * size, np.int64)
    tree[size:] = ranks * size + np.arange(size)
    while size > num_words:
        tree[size // 2 : size] = np.minimum(
            tree[size : 2 * size : 2], tree[size + 1 : 2 * size : 2]
        )
        size //= 2
    return tree
