"""Terms of whole Arrow text columns as Arrow strings, compared exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickwise.llm.words import FOLD_ASCII, TextSlice

#: Bytes of non-ASCII characters belong to terms in both classes.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def slice_terms(part: TextSlice, members: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every maximal run of ``members`` bytes, A-Z in lower case, and the row of the slice it is in."""
    owner = np.repeat(np.arange(1, len(part.bounds), dtype=np.int32), np.diff(part.bounds))
    inside = members[part.data]
    owner[~inside] = 0
    changes = np.flatnonzero(np.diff(owner, prepend=np.int32(0), append=np.int32(0)))
    starts = changes[:-1][owner[changes[:-1]] > 0] if len(changes) else changes
    ends = changes[1:][owner[changes[1:] - 1] > 0] if len(changes) else changes
    offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(ends - starts, dtype=np.int32)])
    kept = FOLD_ASCII[part.data[inside]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept)), owner[starts] - 1
