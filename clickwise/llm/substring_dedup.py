"""Exact removal of word sequences that already stand in an earlier document.

Repeated windows are found level by level. The first level looks at windows of about
half the wanted length, and only at one or two in eight: of the short windows inside
each wanted window, the one with the smallest hash stands for it, and equal windows
choose alike. Only where that short window repeats in another document is it extended
to twice its length, the wanted one, and compared again. Longer repeats need no level of
their own, as windows of the wanted length cover them.

Before each shuffle a task settles what its own batch shows: of equal windows in a batch
only the smallest document's has to meet the rest, so a passage shared by a third
of all documents sends one row per batch and not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm import words
from clickwise.llm.tables import read_text_table, text_or_empty

MIN_WORDS = 13


def _anchors(found: words.Words, short: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the short window from each word on; whether a window of ``size`` begins
    there; and the word at which that window's smallest short window begins."""
    hashes, _ = words.windows(found.hashes, found.first, short)
    n, span = len(hashes), size - short + 1
    last = np.repeat(found.first[1:], np.diff(found.first))
    begins = np.arange(n) + size <= last
    least, at = hashes.copy(), np.arange(n)
    for k in range(1, span):
        less = hashes[k:] < least[: n - k]
        least[: n - k][less] = hashes[k:][less]
        at[: n - k][less] = (np.arange(k, n))[less]
    return hashes, begins, at


def _first_in_batch(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its id is the smallest of its key, and whether its key has several ids."""
    order = np.lexsort((ids, keys))
    k, d = keys[order], ids[order]
    start = np.r_[True, k[1:] != k[:-1]]
    group = np.cumsum(start) - 1
    least = d[start][group]
    several = np.bincount(group, weights=d != least) > 0
    first, many = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[order], many[order] = d == least, several[group]
    return first, many


def _short_windows(short: int, size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = []
            for part in words.text_slices(batch.column(1)):
                found = words.split_words(part)
                hashes, begins, at = _anchors(found, short, size)
                chosen = np.zeros(len(hashes), bool)
                chosen[at[begins]] = True
                spots = np.flatnonzero(chosen)
                text = np.searchsorted(found.first, spots, "right") - 1
                rows.append((hashes[spots], ids[part.lo + text], spots - found.first[text]))
            if not rows:
                continue
            keys, own, at = (np.concatenate(x) for x in zip(*rows))
            first, many = _first_in_batch(keys, own)
            # Later copies within the batch are known to repeat; they need not meet others.
            keys = np.where(first, keys, words.mix(own.astype(np.uint64) + (at.astype(np.uint64) << np.uint64(40))))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own), pa.array(at * 2 + many)], ["key", "id", "place"])

    return find


def _wanted_windows(short: int, size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            spots, rows = batch.column(2), []
            for part in words.text_slices(batch.column(1)):
                found = words.split_words(part)
                _, begins, at = _anchors(found, short, size)
                repeated = np.zeros(len(at), bool)
                own = spots.slice(part.lo, part.hi - part.lo)
                counts = np.diff(own.offsets.to_numpy())
                spot = own.flatten().to_numpy() + np.repeat(found.first[:-1], counts)
                repeated[spot[spot < np.repeat(found.first[1:], counts)]] = True  # another text of the same id may be longer
                hashes, _ = words.windows(found.hashes, found.first, size)
                chosen = np.flatnonzero(begins & repeated[at])
                text = np.searchsorted(found.first, chosen, "right") - 1
                rows.append((hashes[chosen], ids[part.lo + text], chosen - found.first[text]))
            if not rows:
                continue
            keys, own, at = (np.concatenate(x) for x in zip(*rows))
            first, _ = _first_in_batch(keys, own)
            # Windows that an earlier document of the batch has are settled, and go as runs.
            known_ids, known_at = own[~first], at[~first]
            cut = np.flatnonzero(np.r_[True, (np.diff(known_at) != 1) | (np.diff(known_ids) != 0)]) if len(known_at) else np.zeros(0, int)
            stop = np.r_[cut[1:], len(known_at)].astype(int)[: len(cut)] - 1
            run_ids, begin, end = known_ids[cut], known_at[cut], known_at[stop] + size
            salt = words.mix(run_ids.astype(np.uint64) + (begin.astype(np.uint64) << np.uint64(40)))
            place = np.concatenate([(at[first] << 32) + (at[first] + size) * 2, (begin << 32) + end * 2 + 1])
            columns = [np.concatenate([keys[first], salt]).view(np.int64), np.concatenate([own[first], run_ids]), place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "place"])

    return find


def _removed_words(found: words.Words, begin: np.ndarray, end: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which words lie in any of the ranges, given text by text."""
    depth, base = np.zeros(len(found.starts) + 1, np.int64), np.repeat(found.first[:-1], counts)
    np.add.at(depth, begin + base, 1)
    np.add.at(depth, end + base, -1)
    return np.cumsum(depth)[:-1] > 0


def _kept_text(part: words.TextSlice, found: words.Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, each followed by one space, and where each text's begin."""
    keep = np.zeros(len(part.data) + 1, np.int8)
    keep[found.starts[~removed]] += 1
    keep[found.ends[~removed]] -= 1
    mask = np.cumsum(keep, dtype=np.int8).astype(bool)
    spaced = np.r_[part.data, np.uint8(0x20)]
    after = found.ends[~removed]
    inner = after[~np.isin(after, part.bounds)]
    mask[inner], spaced[inner] = True, 0x20
    return spaced[mask], np.r_[0, np.cumsum(mask)][part.bounds]


def _rewrite(with_text: bool):
    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in words.text_slices(batch.column(1)):
                found = words.split_words(part)
                own = [batch.column(c).slice(part.lo, part.hi - part.lo) for c in (2, 3)]
                counts = np.diff(own[0].offsets.to_numpy())
                removed = _removed_words(found, own[0].flatten().to_numpy(), own[1].flatten().to_numpy(), counts)
                data, bounds = _kept_text(part, found, removed)
                total = np.r_[0, np.cumsum(removed)][found.first]
                for i in range(part.hi - part.lo):
                    kept = data[bounds[i] : bounds[i + 1]].tobytes().removesuffix(b" ")
                    n, gone = int(found.first[i + 1] - found.first[i]), int(total[i + 1] - total[i])
                    rows.append((n, gone, kept.decode() if with_text else hashlib.sha256(kept).hexdigest()))
            n, gone, out = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(out, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return rewrite


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept`` for every document.

    A word goes when a window of ``min_words`` words around it also begins in a document
    with a smaller id; windows are judged on the texts as given. ``kept`` is the words
    left, joined by one space, or with ``digest`` their SHA-256. Null, empty and blank
    texts have no words and keep an empty text. An id given several times counts
    once, with its smallest text; rows without an id are left out. Other columns
    are ignored.
    """
    short = (min_words + 1) // 2 - 1 if min_words > 4 else 1
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    texts = rows.groupBy("id").agg(F.min("text").alias("text"))
    same = Window.partitionBy("key")
    # Rows are many and short: where a window stands and whether it is known to repeat share one number.
    found = rows.mapInArrow(_short_windows(short, min_words), "key long, id long, place long")
    found = found.withColumn("other", F.min("id").over(same) != F.max("id").over(same)).filter("other or place % 2 = 1")
    spots = found.groupBy("id").agg(F.collect_list(F.expr("int(place div 2)")).alias("spots"))
    found = texts.join(spots, "id").select("id", "text", "spots")
    found = found.mapInArrow(_wanted_windows(short, min_words), "key long, id long, place long")
    found = found.withColumn("least", F.min("id").over(same)).filter("id > least or place % 2 = 1")
    spans = found.groupBy("id").agg(*[F.collect_list(F.expr(e)).alias(n) for n, e in (("begin", "int(place >> 32)"), ("end", "int((place & 4294967295L) >> 1)"))])
    none = F.array().cast("array<int>")
    marked = texts.join(spans, "id", "left").select("id", "text", F.coalesce("begin", none).alias("begin"), F.coalesce("end", none).alias("end"))
    out = marked.mapInArrow(_rewrite(not digest), "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, and a digest of the rest."""
    out = remove_repeats(read_text_table(spark, data_dir, "documents"), digest=True)
    return out.withColumnRenamed("kept", "kept_sha256")
