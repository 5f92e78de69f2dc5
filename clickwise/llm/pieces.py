"""Encode whole texts with a tokenizer, each distinct piece of text once.

Texts are cut where the tokenizer always starts anew: before white space after a
visible ASCII character, and between ASCII letters and punctuation. A piece then has the
same ids wherever it stands, so a task encodes its distinct pieces and looks the rest up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickwise.llm.words import FOLD_ASCII, TextSlice, text_slices

SLICE_BYTES = 2 << 20
#: Distinct pieces an encoder remembers unless told otherwise; the memory is emptied when full.
CACHED_PIECES = 500_000

_LETTER, _PUNCT, _SPACE = (np.zeros(256, bool) for _ in range(3))
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_PUNCT[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_SPACE[[0x20, 0x09, 0x0A, 0x0D]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
#: First bytes of two- and three-byte characters that may be white space of their own.
_ODD_SPACE_2, _ODD_SPACE_3 = 0xC2, (0xE1, 0xE2, 0xE3)


def piece_starts(part: TextSlice, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Byte offsets at which pieces begin; texts holding one of ``whole`` are cut at white space only."""
    data = part.data
    if not len(data):
        return np.zeros(0, np.int64)
    cut = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    solid = _VISIBLE[before] | (before >= 0x80)
    solid[1:] &= ~((data[:-2] == _ODD_SPACE_2) & (before[1:] >= 0x80))
    solid[2:] &= ~(np.isin(data[:-3], _ODD_SPACE_3) & (before[2:] >= 0x80))
    cut[1:] = _SPACE[here] & solid
    raw = data.tobytes() if whole else b""
    if not any(w in raw for w in whole):
        cut[1:] |= (_LETTER[before] & _PUNCT[here]) | (_PUNCT[before] & (before != ord("'")) & _LETTER[here])
    starts = part.bounds[:-1]
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Turns slices of texts into indices of distinct pieces, whose ids it keeps.

    ``encode`` maps a list of new piece texts to lists of ids. ``ids_of`` returns the ids
    of a run of pieces. ``loose`` is for tokenizers that drop white space and ignore case:
    pieces that differ in these alone are then one. ``learned`` is told of new pieces.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[list[str]], list[list[int]]], learned=None, loose: bool = False, cached: int = CACHED_PIECES):
        added = tokenizer.get_added_tokens_decoder().values()
        self.whole = tuple(t.content.encode() for t in added)
        self.encode, self.learned, self.loose, self.cached = encode, learned, loose, cached
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.counts, self.flat, self.used = np.zeros(0, np.int64), np.zeros(1 << 16, np.uint32), 0
        self.starts = np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        found = self.encode(new)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((x for row in found for x in row), np.uint32, counts.sum())
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(counts) - counts])
        self.counts, self.used = np.concatenate([self.counts, counts]), self.used + len(ids)
        if self.learned:
            self.learned(new, found, not self.index)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))

    def _compared(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes by which pieces are told apart, and where each piece begins in them."""
        offsets = np.r_[starts, len(data)].astype(np.int64)
        folded = FOLD_ASCII[data] if self.loose else data
        if not self.loose or any(w in folded.tobytes() for w in self.whole):
            return data, offsets
        spaces = starts[_SPACE[data[starts]]]
        keep = np.ones(len(data), bool)
        keep[spaces] = False
        return folded[keep], offsets - np.searchsorted(spaces, offsets)

    def slices(self, column: pa.Array) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
        """For each slice of texts: its pieces' indices, and each text's first piece."""
        for part in text_slices(column, SLICE_BYTES):
            starts = piece_starts(part, self.whole)
            data, offsets = self._compared(part.data, starts)
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
            texts = pieces.dictionary.to_pylist()
            if len(self.index) + len(texts) > self.cached:
                self._clear()
            new = [t for t in texts if t not in self.index]
            if new:
                self._learn(new)
            spots = np.fromiter(map(self.index.__getitem__, texts), np.int64, len(texts))
            yield part, spots[pieces.indices.to_numpy()], np.searchsorted(starts, part.bounds)

    def ids_of(self, pieces: np.ndarray) -> np.ndarray:
        counts = self.counts[pieces]
        begin = np.cumsum(counts) - counts
        return self.flat[np.repeat(self.starts[pieces] - begin, counts) + np.arange(counts.sum())]
