"""Near-duplicate documents: MinHash bands, odd-sketch estimates, exact set comparison.

1. Every text becomes its set of five-word shingles, one MinHash sample per hash
   function, band keys over the samples, and an odd sketch: a bitmap in which each
   sample flips one bit. Texts with equal sets go on as one class.
2. Classes that share a band key are candidates. The population count of two XORed
   odd sketches estimates how many samples differ, which is precise for very similar
   texts; candidates it rules out are not compared further.
3. What is left falls into clusters. Within a cluster, full shingle sets decide.
   Clusters too large for one task are cut into blocks. Documents not yet in the
   cluster's largest component visit each other block that may hold a text like
   theirs: linked texts share one of their rarest shingles. So no link is lost, texts
   that only share a common passage do not meet, and pairs within the largest
   component, which change nothing, are not compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import words
from clickwise.llm.graph import components
from clickwise.llm.runs import key_runs, run_bounds
from clickwise.llm.tables import read_text_table
from clickwise.session import materialize

RARITY_BITS = 18  # shingles are counted by so many bits of their hash
SIGNATURE = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


@dataclass(frozen=True)
class NearDedupParams:
    """``bands * rows`` MinHash samples; links need ``similarity`` percent of the union."""

    shingle_words: int = 5
    similarity: int = 75
    bands: int = 32
    rows: int = 4
    sketch_bits: int = 1024
    slack: float = 4.5  # standard errors by which an estimate may fall short
    bucket_rows: int = 2000  # larger band buckets become clusters without an estimate
    block_shingles: int = 2_000_000  # shingles of a cluster that one task compares

    @property
    def least_estimate(self) -> float:
        p = self.similarity / 100
        return p - self.slack * (p * (1 - p) / (self.bands * self.rows)) ** 0.5


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts count as one shingle."""
    for part in words.text_slices(column):
        found = words.split_words(part, fold=words.FOLD_ASCII)
        hashes, whole = words.windows(found.hashes, found.first, size)
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield np.unique(hashes[a:b][whole[a:b]]) if b - a >= size else words.sequence_hash(found.hashes[a:b])


def odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """One bitmap per row: the parity of how many samples fall on each bit."""
    n, k = samples.shape
    spot = words.mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    flat = spot.astype(np.int64) + np.arange(n)[:, None] * bits
    return np.packbits((np.bincount(flat.ravel(), minlength=n * bits) & 1).astype(bool).reshape(n, bits), axis=1)


def estimated_similarity(differing_bits: np.ndarray, bits: int, samples: int) -> np.ndarray:
    """Share of equal samples, from the population count of two XORed odd sketches."""
    spread = np.maximum(1 - 2 * differing_bits / bits, 1e-9)
    return 1 + bits * np.log(spread) / (4 * samples)


def signatures(docs: DataFrame, params: NearDedupParams, id_col: str, text_col: str) -> DataFrame:
    """Set size, set hash, band keys and odd sketch of every document."""
    k = params.bands * params.rows
    seeds = words.mix(np.arange(1, 2 * k + 1, dtype=np.uint64))
    factors, shifts = (seeds[:k] | np.uint64(1)).astype(np.uint32), seeds[k:].astype(np.uint32)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, keys = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            samples = np.zeros((n, k), np.uint32)
            for i, found in enumerate(shingle_sets(batch.column(1), params.shingle_words)):
                sizes[i] = len(found)
                if len(found):
                    keys[0, i], keys[1, i] = found.sum(), words.mix(found).sum()
                    low, least = found.astype(np.uint32), samples[i]
                    least[:] = 0xFFFFFFFF
                    for at in range(0, len(low), 4096):
                        np.minimum(least, (low[at : at + 4096, None] * factors + shifts).min(0), out=least)
            rolled = np.zeros((n, params.bands), np.uint64)
            for r in range(params.rows):
                rolled = words.mix(rolled + samples[:, r :: params.rows]) + np.arange(params.bands, dtype=np.uint64)
            sketch = odd_sketches(samples, params.sketch_bits)
            bands = pa.ListArray.from_arrays(np.arange(0, n * params.bands + 1, params.bands, dtype=np.int32), rolled.view(np.int64).ravel())
            bitmaps = pa.FixedSizeBinaryArray.from_buffers(pa.binary(sketch.shape[1]), n, [None, pa.py_buffer(sketch.tobytes())]).cast(pa.binary())
            columns = [batch.column(0), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in keys), bands, bitmaps]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(sign, SIGNATURE)


def _spanning(n: int, linked_to, join) -> None:
    """Call ``linked_to(i)`` for as few members as settle the components of ``n``.

    Members of the largest component need no turn of their own: links within it
    change nothing, and links out of it are found from the other side.
    """
    label, turn = np.arange(n), np.ones(n, bool)
    while True:
        counts = np.bincount(label, minlength=n)
        waiting = np.flatnonzero(turn & ((label != counts.argmax()) | (counts.max() == 1)))
        if not len(waiting):
            return
        i = waiting[0]
        turn[i] = False
        hits = linked_to(i)
        for other in np.unique(label[hits]):
            if other != label[i]:
                join(i, hits[label[hits] == other][0])
                label[label == other] = label[i]


def _similar_in_buckets(params: NearDedupParams):
    bits, k, least = params.sketch_bits, params.bands * params.rows, params.least_estimate

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "bucket"):
            ids = table.column("id").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            bounds = run_bounds(table.column("bucket").to_numpy())
            close = lambda a, b: estimated_similarity(np.bitwise_count(a ^ b).sum(-1, dtype=np.int64), bits, k) >= least
            pairs = bounds[:-1][np.diff(bounds) == 2]
            pairs = pairs[close(sketch[pairs], sketch[pairs + 1])]
            links = [(ids[pairs], ids[pairs + 1])]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 2:
                    own, found = sketch[a:b], []
                    _spanning(b - a, lambda i: np.flatnonzero(close(own, own[i])), lambda i, j: found.append((a + i, a + j)))
                    if found:
                        links.append(tuple(ids[np.array(found).T]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])

    return link


def _candidates(spark: SparkSession, classes: DataFrame, params: NearDedupParams) -> DataFrame:
    """Links that leave every pair of likely duplicates connected, far fewer than all pairs."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least")).filter("n > 1")
    members = materialize(spark, members.join(shared, "bucket"), "near-dedup-buckets")
    hot = members.filter(F.col("n") > params.bucket_rows).select(F.col("id").alias("a"), F.col("least").alias("b"))
    sketched = members.filter(F.col("n") <= params.bucket_rows).select("id", "bucket").join(classes.select("id", "sketch"), "id")
    near = sketched.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_similar_in_buckets(params), "a long, b long")
    return near.union(hot)


def _spare(size: int, params: NearDedupParams) -> int:
    """How many of its shingles a text may have alone and still be linked.

    In any common order of shingles, linked texts thus share one of their first ``_spare + 1``.
    """
    return size * (100 - params.similarity) // 100


def _links_in_blocks(params: NearDedupParams):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "block"):
            bounds = run_bounds(table.column("block").to_numpy())
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = table.slice(a, b - a)
                ids, found = part.column("id").to_numpy(), []
                sets = list(shingle_sets(part.column("text").combine_chunks(), params.shingle_words))
                sizes = np.array([len(s) for s in sets])
                _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                rarest = np.argsort(held, kind="stable")
                code, held = np.argsort(rarest)[code], held[rarest]
                holders = np.repeat(np.arange(b - a), sizes)[np.argsort(code, kind="stable")]
                ends, at = np.cumsum(held), np.r_[0, np.cumsum(sizes)]

                def linked_to(i):
                    own = np.sort(code[at[i] : at[i + 1]])
                    if held[own[_spare(len(own), params)]] == 1:
                        return np.array([i])
                    begin = np.where(own > 0, ends[own - 1], 0)
                    both = np.bincount(np.concatenate([holders[x:y] for x, y in zip(begin, ends[own])]), minlength=b - a)
                    return np.flatnonzero(100 * both >= params.similarity * (sizes + sizes[i] - both))

                _spanning(b - a, linked_to, lambda i, j: found.append((ids[i], ids[j])))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return link


def _compare(rows: DataFrame, params: NearDedupParams) -> DataFrame:
    """Exact links within each ``block`` of ``rows(id, text, block)``."""
    return rows.select("id", "text", "block").repartition("block").sortWithinPartitions("block").mapInArrow(_links_in_blocks(params), "a long, b long")


def _rarity(texts: DataFrame, params: NearDedupParams) -> np.ndarray:
    """About how many texts hold a shingle, by the last bits of its hash."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch.column(0), params.shingle_words):
                np.add.at(total, found & np.uint64(len(total) - 1), 1)
        spots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(spots), pa.array(total[spots])], ["spot", "n"])

    counted = texts.select("text").mapInArrow(count, "spot long, n long").groupBy("spot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(1 << RARITY_BITS, np.int64)
    rarity[counted.column("spot").to_numpy()] = counted.column("n").to_numpy()
    return rarity


def _rare_shingles(large: DataFrame, params: NearDedupParams) -> DataFrame:
    """``mark, id, block, place, size``: the first shingles of each text, rarest first.

    ``place`` counts the text's shingles before this one, ``size`` all of them.
    """
    rarity = _rarity(large, params)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, sizes = [np.zeros(0, np.uint64)], []
            clusters = batch.column(3).to_numpy().view(np.uint64)
            for cluster, found in zip(clusters, shingle_sets(batch.column(1), params.shingle_words)):
                order = np.argsort(rarity[found & np.uint64(len(rarity) - 1)], kind="stable")
                marks.append(words.mix(found[order[: _spare(len(found), params) + 1]] + cluster))
                sizes.append(len(found))
            kept = np.array([len(m) for m in marks[1:]], np.int64)
            row = np.repeat(np.arange(len(kept)), kept)
            place = np.arange(len(row)) - np.repeat(np.cumsum(kept) - kept, kept)
            columns = [np.concatenate(marks).view(np.int64), batch.column(0).to_numpy()[row], batch.column(2).to_numpy()[row], place, np.array(sizes, np.int64)[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["mark", "id", "block", "place", "size"])

    return large.select("id", "text", "block", "cluster").mapInArrow(pick, "mark long, id long, block long, place long, size long")


def _visits(marks: DataFrame, waiting: DataFrame, params: NearDedupParams) -> DataFrame:
    """``id, size, block``: the other blocks in which a waiting document may have a link.

    At the first shingle that two texts share, all before it are theirs alone, which
    bounds how alike they can be.
    """
    hosts = marks.groupBy("mark", F.col("block").alias("visited")).agg(F.min("place").alias("least"))
    met = marks.join(waiting, "id").join(hosts, "mark").filter("visited <> block")
    met = met.filter(100 * (F.col("size") - F.col("place")) >= params.similarity * (F.col("size") + F.col("least")))
    return met.select("id", "size", F.col("visited").alias("block")).distinct()


def _compare_visits(large: DataFrame, visits: DataFrame, params: NearDedupParams) -> DataFrame:
    """Exact links between visitors and blocks; a block with many visitors meets them in parts."""
    parts = visits.groupBy("block").agg(F.ceil(F.sum("size") / params.block_shingles).alias("parts"))
    hosts = large.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    guests = large.select("id", "text").join(visits, "id").join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id", "block"), "parts"))
    rows = hosts.select("id", "text", "block", "part").union(guests.select("id", "text", "block", "part"))
    return _compare(rows.withColumn("block", F.xxhash64("block", "part")), params)


def _exact_components(spark: SparkSession, texts: DataFrame, clusters: DataFrame, sizes: DataFrame, params: NearDedupParams) -> DataFrame:
    """``id, root`` by full sets, for all documents of candidate ``clusters(id, root)``."""
    clusters = clusters.withColumnRenamed("root", "cluster").join(sizes, "id")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / params.block_shingles).alias("blocks"))
    placed = clusters.join(blocks, "cluster").join(texts, "id").select("id", "text", "cluster", "blocks")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    rows = materialize(spark, placed.withColumn("block", F.xxhash64("cluster", "own")), "near-dedup-clusters")
    found = materialize(spark, _compare(rows, params), "near-dedup-links")
    large = rows.filter("blocks > 1")
    tested = marks = None
    while not large.isEmpty():
        labels = large.select("id", "cluster").join(components(spark, found), "id", "left").withColumn("root", F.coalesce("root", "id"))
        largest = labels.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
        waiting = labels.join(largest, "cluster").filter("root <> largest").select("id")
        waiting = materialize(spark, waiting if tested is None else waiting.join(tested, "id", "left_anti"), "near-dedup-visitors")
        if waiting.isEmpty():
            break
        if marks is None:
            marks = materialize(spark, _rare_shingles(large, params), "near-dedup-marks")
        visits = materialize(spark, _visits(marks, waiting, params), "near-dedup-visits")
        found = materialize(spark, found.union(_compare_visits(large, visits, params)), "near-dedup-links")
        tested = waiting if tested is None else tested.union(waiting)
    return components(spark, found)


def near_duplicates(
    spark: SparkSession, docs: DataFrame, params: NearDedupParams = NearDedupParams(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets overlap by ``params.similarity``
    percent of their union. ``component_id`` is the smallest id reachable over links,
    ``kept`` marks the document that bears it. Null, empty and blank texts have no
    shingles and stay alone. Repeated rows of one id and text give one row; ids must
    not be null (such rows are left out). Other columns are ignored.
    """
    docs = docs.filter(F.col(id_col).isNotNull()).select(id_col, text_col)
    signed = materialize(spark, signatures(docs, params, id_col, text_col), "near-dedup-signatures")
    key = ["set_a", "set_b", "n_shingles"]
    filled = signed.filter("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min(F.struct("id", "bands", "sketch")).alias("one")).select(*key, "one.*")
    classes = materialize(spark, classes, "near-dedup-classes")
    clusters = components(spark, _candidates(spark, classes, params))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    roots = _exact_components(spark, texts, clusters, classes.select("id", "n_shingles"), params)
    labelled = classes.select(*key, "id").join(roots, "id", "left").select(*key, F.coalesce("root", "id").alias("root"))
    out = signed.select("id", *key).distinct().join(labelled, key, "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents of a data folder."""
    return near_duplicates(spark, read_text_table(spark, data_dir, "documents"))
