"""Length-limited canonical Huffman coding of id arrays with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ids per block; each block's first bit is noted, so blocks decode side by side.
BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol, ``limit`` at most, that make the shortest total for ``counts``.

    Package-merge: at every bit length the rarest symbols and pairs from the length
    below compete; how many symbols are taken at a length says which get one more bit.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    items, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        items = np.concatenate([leaves, pairs])
        by_weight = np.argsort(items, kind="stable")
        items = items[by_weight]
        is_leaf.append(by_weight < len(leaves))
    lengths, take = np.zeros(len(leaves), np.int64), 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        chosen = int(flags[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


@dataclass
class HuffmanCode:
    """Canonical codes: shorter first, equal lengths in symbol order."""

    symbols: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.symbols, self.lengths))
        self.symbols, self.lengths = self.symbols[order].astype(np.uint32), self.lengths[order].astype(np.uint8)
        self.bits = int(self.lengths[-1]) if len(self.lengths) else 1
        spread = np.left_shift(1, self.bits - self.lengths.astype(np.int64))
        first = np.cumsum(spread) - spread
        size = int(self.symbols.max()) + 1 if len(self.symbols) else 0
        self.code_of, self.length_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.symbols] = first >> (self.bits - self.lengths.astype(np.int64))
        self.length_of[self.symbols] = self.lengths
        self.table = np.zeros(1 << self.bits, np.int64)  # symbol and length for each next ``bits`` bits
        self.table[: spread.sum()] = np.repeat((self.symbols.astype(np.int64) << 8) | self.lengths, spread)

    @classmethod
    def from_counts(cls, symbols: np.ndarray, counts: np.ndarray, limit: int = 17) -> HuffmanCode:
        limit = max(limit, int(np.ceil(np.log2(max(2, len(symbols))))) + 1)
        return cls(np.asarray(symbols), code_lengths(np.asarray(counts), limit))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits, padded to whole 32-bit words, and the first bit of each block."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        begin = ends - lengths
        word = begin >> 5
        value = self.code_of[ids] << (64 - (begin & 31) - lengths).astype(np.uint64)
        change = np.r_[0, np.flatnonzero(np.diff(word)) + 1]
        total, at = np.add.reduceat(value, change), word[change]
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[at] += total >> np.uint64(32)
        out[at + 1] += total & np.uint64(0xFFFFFFFF)
        return out[: (int(ends[-1]) + 31) >> 5].astype(">u4").tobytes(), begin[::BLOCK_IDS].astype(np.uint32)

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of blocks that begin at bits ``starts`` and hold ``counts`` ids, in order.

        All blocks advance together, one id a step.
        """
        words = np.r_[np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(2, np.uint64)]
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        out = np.zeros((int(counts.max(initial=0)), len(counts)), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, active = starts[order].astype(np.int64), np.searchsorted(-counts[order], -np.arange(len(out)), "left")
        shift = np.uint64(64 - self.bits)
        for k in range(len(out)):
            here = at[: active[k]]
            found = self.table[(pairs[here >> 5] << (here & 31).astype(np.uint64)) >> shift]
            out[k, : active[k]] = found >> 8
            here += found & 0xFF
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return out.T[back][np.arange(len(out)) < counts[:, None]]
