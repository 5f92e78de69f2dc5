"""Toxicity of whole texts, from a small recurrent network over overlapping word windows.

A word enters as a vector for the word plus vectors for its five-byte pieces, so unseen
forms of a known insult are still recognised. The network is fitted in numpy on a bounded
sample of labelled documents; every document is then scored window by window, and its worst
window counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import words
from clickwise.llm.recurrent import Params, backward, forward, new_params
from clickwise.llm.tables import read_text_table, size_in_bytes, text_or_empty


TEXTS_AT_ONCE = 200  # whose words are counted together, to bound memory
#: ASCII characters other than letters and digits end a word.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityParams:
    """The fit takes at most ``sample_docs`` documents of each label, none over ``sample_bytes``."""

    sample_docs: int = 2000
    sample_bytes: int = 50_000
    window: int = 16
    stride: int = 8
    inputs: int = 12
    hidden: int = 8
    buckets: int = 1 << 17
    piece_bytes: int = 5
    least_docs: int = 4  # rarer words and pieces would only name single documents
    epochs: int = 6
    batch: int = 256
    rate: float = 0.02


@dataclass
class WordWindows:
    """Windows of a slice as numbers of its distinct words, and the features of those words."""

    windows: np.ndarray
    text: np.ndarray
    features: np.ndarray
    first: np.ndarray


def word_windows(part: words.TextSlice, params: ToxicityParams) -> WordWindows:
    found = words.split_words(part, _SEPARATORS, words.FOLD_ASCII)
    hashes, example, number = np.unique(found.hashes, return_index=True, return_inverse=True)
    features, first = _features(part.data, found.starts[example], found.ends[example], hashes, params)
    n = np.diff(found.first)
    per_text = np.where(n > 0, -(-np.maximum(n - params.window, 0) // params.stride) + 1, 0)
    text = np.repeat(np.arange(len(n)), per_text)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (found.first[text] + turn * params.stride)[:, None] + np.arange(params.window)
    inside = at < found.first[text + 1][:, None]
    numbered = np.r_[number, len(hashes)].astype(np.int32)
    return WordWindows(numbered[np.where(inside, at, len(number))], text, features, first)


def _features(data, starts, ends, hashes, params) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its byte pieces, with a mark at either end of the word."""
    size, lengths = params.piece_bytes, ends - starts
    begin = np.cumsum(lengths + 2) - lengths - 1  # one zero before and after each word
    padded = np.zeros(int((lengths + 2).sum()) + size, np.uint8)
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    padded[np.repeat(begin, lengths) + step] = words.FOLD_ASCII[data[np.repeat(starts, lengths) + step]]
    pieces = np.maximum(lengths + 3 - size, 0)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at, rolled = np.repeat(begin - 1, pieces) + step, np.zeros(len(step), np.uint64)
    for k in range(size):
        rolled = (rolled << np.uint64(8)) | padded[at + k]
    first = np.r_[0, np.cumsum(pieces + 1)]
    out = np.empty(first[-1], np.int64)
    own = np.zeros(len(out), bool)
    own[first[:-1]] = True
    out[own] = words.mix(hashes) % np.uint64(params.buckets)
    out[~own] = words.mix(rolled + np.uint64(1)) % np.uint64(params.buckets)
    return out, first


def word_vectors(table: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    if not len(features):
        return np.zeros((0, table.shape[1]), np.float32)
    return np.add.reduceat(table[features], first[:-1], axis=0)


@dataclass
class ToxicityModel:
    """A fitted network; log-odds of ``centre`` give a score of one half."""

    params: ToxicityParams
    network: Params
    table: np.ndarray
    centre: float = 0.0

    def window_odds(self, found: WordWindows) -> np.ndarray:
        vectors = word_vectors(self.table, found.features, found.first)
        odds = [forward(self.network, vectors, found.windows[k : k + 4096]) for k in range(0, len(found.windows), 4096)]
        return np.concatenate(odds) if odds else np.zeros(0, np.float32)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The worst window of each text, from 0 to 1; texts without words score 0."""
        out = np.full(len(column), -np.inf)
        for part in words.text_slices(column):
            found = word_windows(part, self.params)
            np.maximum.at(out, part.lo + found.text, self.window_odds(found))
        return np.where(np.isneginf(out), 0, 1 / (1 + np.exp(np.clip(self.centre - out, -60, 60))))


def _best_per_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window with the largest value of each text that has one."""
    order = np.lexsort((-values, text))
    return order[np.r_[True, np.diff(text[order]) != 0]] if len(order) else order


def _association(found: WordWindows, toxic: np.ndarray, params: ToxicityParams) -> np.ndarray:
    """Per bucket, how much more often it occurs in toxic texts, in standard errors.

    Buckets of too few texts get 0: they would only name single documents.
    """
    buckets, n_words = params.buckets, len(found.first) - 1
    with_it = np.zeros((2, buckets))
    for lo in range(0, len(toxic), TEXTS_AT_ONCE):
        a, b = np.searchsorted(found.text, [lo, lo + TEXTS_AT_ONCE])
        pairs = np.unique((found.text[a:b, None] * (n_words + 1) + found.windows[a:b]).ravel())
        seen = np.stack(np.divmod(pairs, n_words + 1))
        seen = seen[:, seen[1] < n_words]
        counts = np.diff(found.first)[seen[1]]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        bucket = found.features[np.repeat(found.first[seen[1]], counts) + step]
        text, bucket = np.divmod(np.unique(np.repeat(seen[0], counts) * buckets + bucket), buckets)
        with_it += [np.bincount(bucket[toxic[text] == t], minlength=buckets) for t in (True, False)]
    n, either = (toxic.sum(), (~toxic).sum()), with_it[0] + with_it[1]
    spread = np.sqrt((either + 1) / len(toxic) * (1 / n[0] + 1 / n[1]))
    return np.where(either >= params.least_docs, (with_it[0] / n[0] - with_it[1] / n[1]) / spread, 0)


def fit(texts: pa.Array, toxic: np.ndarray, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit the network on labelled texts.

    Only documents have labels, so windows are chosen: of a toxic document the most telling
    one, of others the most suspect and some random ones. They are chosen first by how
    words are spread over the labels, which word vectors start from, then twice by the
    network itself.
    """
    draw = np.random.default_rng(11)
    [part] = words.text_slices(texts, slice_bytes=1 << 62) if len(texts) else [None]
    model = ToxicityModel(params, new_params(params.inputs, params.hidden), np.zeros((params.buckets, params.inputs), np.float32))
    if part is None or not toxic.any() or toxic.all():
        return ToxicityModel(params, model.network, model.table, centre=1e9)
    found = word_windows(part, params)
    squares = {k: np.full_like(v, 1e-6) for k, v in model.network.items()} | {"table": np.full(1, 1e-6, np.float32)}
    told = _association(found, toxic, params)
    common, model.table[:, 0] = told != 0, 2 * told / max(1e-6, told.max())
    value = np.r_[np.maximum.reduceat(told[found.features], found.first[:-1]), 0][found.windows].max(1)
    for _ in range(3):
        clean = ~toxic[np.unique(found.text)]
        random = [_best_per_text(draw.random(len(found.text)), found.text)[clean] for _ in range(3)]
        chosen = np.concatenate([_best_per_text(value, found.text), *random])
        label = toxic[found.text[chosen]]
        weight = np.where(label, 0.5 / max(1, label.sum()), 0.5 / max(1, (~label).sum())) * len(label)
        for _ in range(params.epochs):
            order = draw.permutation(len(chosen))
            for k in range(0, len(order), params.batch):
                _step(model, found, chosen[order[k : k + params.batch]], label[order[k : k + params.batch]], weight[order[k : k + params.batch]], squares, common)
        value = model.window_odds(found)
    worst = value[_best_per_text(value, found.text)]
    toxic = toxic[np.unique(found.text)]
    model.centre = _midpoint(worst[toxic], worst[~toxic])
    return model


def _midpoint(high: np.ndarray, low: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the gap it lies in."""
    values = np.sort(np.r_[high, low])
    cuts = (values[1:] + values[:-1]) / 2
    errors = np.searchsorted(np.sort(high), cuts) + len(low) - np.searchsorted(np.sort(low), cuts)
    best = np.flatnonzero(errors == errors.min()) if len(cuts) else np.zeros(0, int)
    return float(cuts[best[np.argmax(np.diff(values)[best])]]) if len(best) else 0.0


def _step(model: ToxicityModel, found: WordWindows, chosen, label, weight, squares, common) -> None:
    used, windows = np.unique(found.windows[chosen], return_inverse=True)
    windows = windows.reshape(len(chosen), -1)
    missing = used[-1] == len(found.first) - 1
    used = used[:-1] if missing else used
    counts = np.diff(found.first)[used]
    first = np.r_[0, np.cumsum(counts)]
    features = found.features[np.repeat(found.first[used] - first[:-1], counts) + np.arange(first[-1])]
    vectors, trace = word_vectors(model.table, features, first), {}
    odds = forward(model.network, vectors, windows, trace)
    d_out = ((1 / (1 + np.exp(-odds)) - label) * weight / len(label)).astype(np.float32)
    grads, d_vectors = backward(model.network, vectors, windows, trace, d_out)
    for name, grad in grads.items():
        squares[name] = 0.95 * squares[name] + 0.05 * grad**2
        model.network[name] -= model.params.rate * grad / np.sqrt(squares[name] + 1e-8)
    bucket, spot = np.unique(features, return_inverse=True)
    d_table = np.zeros((len(bucket), model.params.inputs), np.float32)
    np.add.at(d_table, spot, np.repeat(d_vectors, counts, 0))
    d_table[~common[bucket]] = 0
    # One step size for all buckets, so that what many windows share is learned first.
    squares["table"] = 0.95 * squares["table"] + 0.05 * (d_table**2).max()
    model.table[bucket] -= model.params.rate * d_table / np.sqrt(squares["table"])


def held_out(id_col: Column | str) -> Column:
    """One document in five, by its id, whose label is never learned from."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams(), id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents, drawn by a hash of their ids."""
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).filter(~held_out("id") & F.col("toxic").isin(0, 1))
    drawn = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(params.sample_docs) for t in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).filter(size_in_bytes("text") <= params.sample_bytes)
    sample = texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return fit(sample.column("text").combine_chunks() if len(sample) else pa.array([], pa.string()), sample.column("toxic").to_numpy() == 1, params)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` columns ``id_col`` and ``text_col`` with ``score``, from 0 to 1.

    Whole texts are scored; null, empty and blank ones get 0. Repeated rows score alike and
    each stay. No row meets another, so nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])

    kind = dict(docs.dtypes)[id_col]
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under one half, all columns as they were."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(batch.schema.get_field_index(text_col))) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of a data folder with a model fitted on its labels."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_text_table(spark, data_dir, "labels"))
    scored = toxicity_scores(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
