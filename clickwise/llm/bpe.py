"""Byte-level BPE encoding and decoding of whole texts.

Long texts are encoded as a tree: halved until the parts are short, wherever the middle
falls, even within a word. The parts are encoded side by side, each distinct piece of them
once, then neighbours are joined. At each join a window around the seam is encoded anew. It
grows until it begins and ends at white space and with ids that the sides have there too.

A long stretch without white space, such as thousands of letters in a row, makes such a
window long. It is a tree of its own, whose joins compare single ids: as BPE ids
are right exactly when every two neighbours are, the joined ids are those of the stretch.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwise.llm.pieces import SLICE_BYTES, PieceEncoder, piece_starts
from clickwise.llm.tables import read_text_table, text_or_empty
from clickwise.llm.words import TextSlice, text_slices

#: How a byte-level tokenizer splits text before merging bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts of more bytes are halved until no part has more; so are stretches of more characters.
PART_SIZE = 2048


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding; once per process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters are themselves, the other bytes follow from code point 256 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TreeEncoder:
    """Encodes long stretches that the splitting rule leaves whole, part by part."""

    def __init__(self, tokenizer: Tokenizer, part_chars: int = PART_SIZE):
        self.tokenizer, self.part_chars = tokenizer, part_chars
        self.values = byte_values()

    def _bytes(self, i: int) -> bytes:
        return bytes(self.values[c] for c in self.tokenizer.id_to_token(i))

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            seam = b"".join(map(self._bytes, left[len(left) - a :] + right[:b]))
            after = self._bytes(right[b])[0] if b < len(right) else 0
            if seam[0] & 0xC0 != 0x80 and after & 0xC0 != 0x80:  # whole characters
                middle = self._plain([seam.decode()])[0]
                if (a == len(left) or middle[0] == left[-a]) and (b == len(right) or middle[-1] == right[b - 1]):
                    return left[: len(left) - a] + middle + right[b:]
            width += width // 2 + 1

    def encode_stretch(self, text: str) -> list[int]:
        """Ids of one unsplit stretch."""
        parts = self._plain([text[k : k + self.part_chars] for k in range(0, len(text), self.part_chars)])
        while len(parts) > 1:
            parts = [self._join(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; only long texts are looked at for long stretches."""
        out = self._plain([t if len(t) <= self.part_chars else "" for t in texts])
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        for k, text in enumerate(texts):
            if len(text) > self.part_chars:
                if any(s in text for s in special):
                    out[k] = self._plain([text])[0]
                    continue
                short: list[str] = []
                for found in [*SPLIT.findall(text), None]:
                    if found is not None and len(found) <= self.part_chars:
                        short.append(found)
                        continue
                    for ids in self._plain(short):
                        out[k] += ids
                    short = []
                    out[k] += self.encode_stretch(found) if found is not None else []
        return out


def seams(part: TextSlice, part_size: int) -> np.ndarray:
    """Byte offsets at which texts are halved, and halved again, until no part exceeds ``part_size``."""
    sizes = np.diff(part.bounds)
    found = [np.zeros(0, np.int64)]
    for text in np.flatnonzero(sizes > part_size):
        parts = 1 << int(np.ceil(np.log2(sizes[text] / part_size)))
        found.append(part.bounds[text] + np.arange(1, parts) * sizes[text] // parts)
    at = np.concatenate(found)
    for _ in range(3):  # on to the first byte of a character
        at = at + (part.data[np.minimum(at, len(part.data) - 1)] & 0xC0 == 0x80)
    return np.setdiff1d(at, part.bounds)


class HalvesEncoder(PieceEncoder):
    """Encodes the pieces of texts, long texts as a tree of halves.

    A join puts one new piece, the window's text, in the place of the pieces around the seam.
    """

    def __init__(self, tokenizer: Tokenizer, learned=None, part_size: int = PART_SIZE):
        self.texts: list[str] = []
        self.part_size, self.told = part_size, learned
        super().__init__(tokenizer, TreeEncoder(tokenizer, part_size).encode, self._remember)

    def _remember(self, new: list[str], ids: list[list[int]], anew: bool) -> None:
        if anew:
            self.texts.clear()
        self.texts += new
        if self.told:
            self.told(new, ids, anew)

    def _look_up(self, texts: list[str]) -> list[int]:
        new = [t for t in texts if t not in self.index]
        if new:
            self._learn(list(dict.fromkeys(new)))
        return [self.index[t] for t in texts]

    def _ids(self, piece: int) -> np.ndarray:
        return self.flat[self.starts[piece] : self.starts[piece] + self.counts[piece]]

    def _agree(self, window: int, left: int | None, right: int | None) -> bool:
        """Whether the window's ids begin with those of ``left`` and end with those of ``right``."""
        ids = self._ids(window)
        begins = left is None or np.array_equal(ids[: self.counts[left]], self._ids(left))
        return begins and (right is None or np.array_equal(ids[len(ids) - self.counts[right] :], self._ids(right)))

    def _join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """Each pair of neighbouring parts as one; the windows of all pairs are encoded together."""
        joined: list[list[int]] = [[] for _ in pairs]
        spaced = lambda piece: self.texts[piece][0] in " \t\n\r"
        open_pairs, width = list(range(len(pairs))), 2
        while open_pairs:
            spans, windows = [], []
            for k in open_pairs:
                left, right = pairs[k]
                a, b = min(width, len(left)), min(width, len(right))
                while a < len(left) and not spaced(left[-a]):
                    a += 1
                while b < len(right) and not spaced(right[b]):
                    b += 1
                spans.append((k, a, b))
                windows.append("".join([self.texts[i] for i in left[len(left) - a :] + right[:b]]))
            open_pairs = []
            for (k, a, b), window in zip(spans, self._look_up(windows)):
                left, right = pairs[k]
                if self._agree(window, left[-a] if a < len(left) else None, right[b - 1] if b < len(right) else None):
                    joined[k] = [*left[: len(left) - a], window, *right[b:]]
                else:
                    open_pairs.append(k)
            width *= 2
        return joined

    def _join_all(self, trees: list[list[list[int]]]) -> list[list[int]]:
        """The pieces of each text from those of its parts, level by level."""
        while any(len(parts) > 1 for parts in trees):
            pairs = [(parts[k], parts[k + 1]) for parts in trees for k in range(0, len(parts) - 1, 2)]
            joined = iter(self._join(pairs))
            trees = [[next(joined) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)] for parts in trees]
        return [parts[0] for parts in trees]

    def encode_column(self, column: pa.Array) -> Iterator[list[int]]:
        """The pieces of each text of a column, good until the next text is asked for."""
        for part in text_slices(column, SLICE_BYTES):
            cuts = seams(part, self.part_size)
            starts = piece_starts(part, self.whole)
            before = np.searchsorted(starts, cuts)
            amid = np.r_[starts, -1][before] != cuts  # seams at which no piece begins anyway
            starts = np.insert(starts, before[amid], cuts[amid])
            offsets = np.r_[starts, len(part.data)].astype(np.int64)
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(part.data)).dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.index) + len(distinct) > self.cached:
                self._clear()
            spots = np.array(self._look_up(distinct), np.int64)[pieces.indices.to_numpy()].tolist()
            first, own = np.searchsorted(starts, part.bounds).tolist(), np.searchsorted(starts, cuts).tolist()
            texts = [spots[a:b] for a, b in zip(first, first[1:])]
            halved = np.unique(np.searchsorted(part.bounds, cuts, "right") - 1).tolist()
            trees = []
            for text in halved:
                a, b = first[text], first[text + 1]
                inner = own[bisect_right(own, a) : bisect_left(own, b)]
                trees.append([spots[i:j] for i, j in zip([a, *inner], [*inner, b])])
            for text, whole in zip(halved, self._join_all(trees)):
                texts[text] = whole
            yield from texts


def _round_trip(path: str, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        written: list[bytes] = []
        decoded: list[bytes] = []

        def learned(_, ids: list[list[int]], anew: bool) -> None:
            if anew:
                written.clear()
                decoded.clear()
            written.extend(",".join(map(str, x)).encode() for x in ids)
            decoded.extend(t.encode() for t in tokenizer.decode_batch(ids, skip_special_tokens=False))

        encoder = HalvesEncoder(tokenizer, learned)
        for batch in batches:
            counts, digests, texts, ids = [], [], [], []
            for pieces in encoder.encode_column(batch.column(1)):
                own = np.array(pieces, np.int64)
                counts.append(int(encoder.counts[own].sum()))
                digests.append(hashlib.sha256(b",".join([written[i] for i in pieces])).hexdigest())
                texts.append(hashlib.sha256(b"".join([decoded[i] for i in pieces])).hexdigest())
                if with_ids:
                    ids.append(encoder.ids_of(own))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def encode_texts(docs: DataFrame, tokenizer_path: str, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` and, if wanted, ``ids`` per row.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256`` the text
    decoded from them. Null and empty texts have no ids. Repeated rows each give
    a row, null ids are kept, and other columns are ignored. No row meets another, so
    nothing is shuffled. Every executor must have the tokenizer file at the given path.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return rows.mapInArrow(_round_trip(tokenizer_path, with_ids), schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents of a data folder."""
    return encode_texts(read_text_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"), with_ids=False)
