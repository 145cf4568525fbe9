"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from payloom.llm.tasks import lengths_to_offsets
from payloom.llm.tokenizing import TOKEN_ID_DTYPE

# The decoder reads 32 bits from the byte in which a code starts, and the whole code must fit in that read.
_MAX_DECODABLE_BITS = 25


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, JACM 1990). When counts are tied, the lower id
    gets a code at least as long as that of the higher id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= _MAX_DECODABLE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {_MAX_DECODABLE_BITS} and leave room for {len(used_ids)} ids."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    is_leaf_by_level, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(is_leaf_by_level):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned by ascending length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        # Number of full-width bit patterns that have each code as a prefix.
        self._patterns = 1 << (self._width - self.lengths[self._ids].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each full-width bit pattern to the id whose code is its prefix."""
        return np.repeat(self._ids.astype(TOKEN_ID_DTYPE), self._patterns)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode sequences of ``ids``, most significant bit first, starting each sequence on a byte boundary.

        Returns the encoded bytes, the byte offsets of the sequences, and the bit offset of each id.
        """
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (byte_offsets * 8 - unpadded_offsets[offsets])[:-1], np.diff(offsets)
        )

        # Merge codes that start in the same 32-bit word into 64 bits; the lower half overflows into the next word.
        word_indices = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        merged = np.bitwise_or.reduceat(
            self._left_aligned_codes[ids] >> (bit_offsets & 31).view(np.uint64),
            group_starts,
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = merged >> np.uint64(32)
        words[word_indices[group_starts] + 1] |= merged.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, encoded: np.ndarray, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of ``encoded`` that start at bit offsets ``checkpoints`` and hold ``block_sizes`` ids.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        padded = np.concatenate([encoded, np.zeros(4, np.uint8)])
        word_at_byte = np.ndarray(len(encoded) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = checkpoints[longest_first].astype(np.int64)
        output_offsets = lengths_to_offsets(block_sizes)[longest_first]
        active_block_counts = len(block_sizes) - np.cumsum(np.bincount(block_sizes))

        ids = np.empty(block_sizes.sum(), TOKEN_ID_DTYPE)
        for step, n_active in enumerate(active_block_counts[:-1]):
            cursors = bit_offsets[:n_active]
            decoded_ids = self._table[
                (word_at_byte[cursors >> 3] >> (32 - self._width - (cursors & 7)))
                & (2**self._width - 1)
            ]
            ids[output_offsets[:n_active] + step] = decoded_ids
            cursors += self.lengths[decoded_ids]
        return ids
