"""Canonical Huffman codes of limited length, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code, 0 for symbols without a count.

    No code is longer than ``limit``, and no other such code packs the counted
    symbols into fewer bits (package-merge).
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    leaves, packages, levels = counts[used], np.empty(0, np.int64), []
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[:len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.int64)
    lengths[used] = len(used) == 1
    wanted = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:max(wanted, 0)])
        lengths[used[:n_leaves]] += 1
        wanted = 2 * (wanted - n_leaves)
    return lengths


class Code:
    """The canonical code with the given lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        spans = 1 << (self.bits - lengths[symbols])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(spans) - spans) >> (self.bits - lengths[symbols])
        #: The symbol that any next ``bits`` bits begin with.
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[:spans.sum()] = np.repeat(symbols, spans)

    def pack(self, symbols: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Pack texts of symbols, of which text i begins at ``symbols[first[i]]``.

        ``first`` ends with the number of symbols.  Each text begins at a whole byte.
        Returns the bytes, where each text begins in them, with their end, and the bit
        at which each symbol begins, counted from the beginning of its text.
        """
        lengths = self.lengths[symbols]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        sizes = -(-np.diff(ends[first]) // 8)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        per_text = np.diff(first)
        bit = ends[:-1] - np.repeat(ends[first[:-1]], per_text)
        at = bit + np.repeat(begins[:-1] * 8, per_text)
        value = self.codes[symbols] << (64 - (at & 31) - lengths).astype(np.uint64)
        # Codes never share a bit, so sums put them together; they stay below 2**32.
        word, n_words = at >> 5, int(begins[-1]) // 4 + 2
        words = np.bincount(word, value >> np.uint64(32), n_words)
        words += np.bincount(word + 1, value & np.uint64(0xFFFFFFFF), n_words)
        return words.astype(">u4").tobytes()[:begins[-1]], begins, bit

    def unpack(self, data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The symbols of independent blocks: block i has ``counts[i]`` from bit ``at[i]`` on.

        All blocks advance together, one symbol at a time.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        at, out = at[order], np.empty(int(counts.sum()), np.uint32)
        to = (np.cumsum(counts) - counts)[order]
        open_blocks = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))))
        for step, n in enumerate(open_blocks):
            now = at[:n]
            bits = windows[now >> 3] << (now & 7).astype(np.uint32) >> np.uint32(32 - self.bits)
            found = self.table[bits]
            out[to[:n] + step] = found
            now += self.lengths[found]
        return out
