"""Nearest neighbours by cosine among stored vectors, with an adaptive scan of dimensions.

1. Vectors are dealt to lists around centres that a bounded sample gives. Large lists are
   cut into blocks, so that no task holds a crowded one.
2. Each query probes the lists nearest to it. How many is also read off the sample: as many
   as hold the wanted share of its own nearest neighbours.
3. Within a block, unit vectors are rotated at random and compared one column block after
   another. After a rotation any few columns estimate the whole distance, so a test drops
   candidates that are very likely too far. Those left are compared in full, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import read_text_table
from clickwise.session import materialize

PAIRS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SearchParams:
    """A list holds ``list_rows`` vectors on average, as long as ``most_lists`` suffice."""

    top: int = 5
    list_rows: int = 1000
    most_lists: int = 4096
    sample_rows: int = 50_000  # most vectors that centres and probes are fitted on
    wanted: float = 0.97  # share of the sample's nearest neighbours in the probed lists
    columns: int = 16  # dimensions compared between two tests
    doubt: float = 2.1  # by how many standard errors an estimate must exceed the bound
    block_rows: int = 4096  # vectors, and queries, that one task compares


@dataclass(frozen=True)
class Centres:
    """Centres of the lists, and how many lists a query probes."""

    vectors: np.ndarray
    probes: int


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1))[:, None]


def _nearest_centres(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(units @ centres.T, axis=1)


def fit_centres(sample: np.ndarray, lists: int, params: SearchParams = SearchParams(), rounds: int = 8) -> Centres:
    """Spherical k-means on the sample, then the fewest probes that find the wanted share of neighbours."""
    if lists < 2 or len(sample) < lists:
        return Centres(np.zeros((1, sample.shape[1] if len(sample) else 1)), 1)
    draw, units = np.random.default_rng(3), _unit(sample)
    centres = units[draw.choice(len(units), lists, replace=False)]
    slices = [slice(k, k + 4096) for k in range(0, len(units), 4096)]
    for _ in range(rounds):
        own = np.concatenate([_nearest_centres(units[s], centres) for s in slices])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        size = np.sqrt((sums**2).sum(1))
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
    own = np.concatenate([_nearest_centres(units[s], centres) for s in slices])
    place = []  # of the list with a near neighbour, among the lists in order of nearness
    for query in draw.choice(len(units), min(500, len(units)), replace=False):
        near = units @ units[query]
        near[query] = -np.inf
        near = np.argpartition(-near, min(params.top, len(near) - 1))[: params.top]
        order = np.argsort(np.argsort(-centres @ units[query]))
        place.extend(order[own[near]])
    return Centres(centres, int(np.quantile(place, params.wanted, method="higher")) + 1)


def scan_block(candidates: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, params: SearchParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its nearest candidates other than itself: places of queries, of candidates, and cosines."""
    size = candidates.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]
    near, wanted = (_unit(v) @ rotation for v in (candidates, queries))
    found, step = [], max(1, PAIRS_AT_ONCE // len(ids))
    for lo in range(0, len(queries), step):
        q, head = wanted[lo : lo + step], slice(0, params.columns)
        part = (q[:, head] ** 2).sum(1)[:, None] + (near[:, head] ** 2).sum(1) - 2 * q[:, head] @ near[:, head].T
        part[query_ids[lo : lo + step][:, None] == ids] = np.inf
        # The whole distance of the few nearest so far bounds that of the nearest.
        few = min(params.top, len(ids)) - 1
        first = np.argpartition(part, few, axis=1)[:, : few + 1]
        whole = ((near[first] - q[:, None]) ** 2).sum(2)
        whole[np.isinf(np.take_along_axis(part, first, 1))] = np.inf
        bound = whole.max(1) * (1 + 1e-9) if few + 1 == params.top else np.full(len(q), np.inf)
        row, col = np.nonzero(np.isfinite(part))
        part = part[row, col]
        for seen in range(params.columns, size + params.columns, params.columns):
            slack = (1 + params.doubt / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1
            left = part <= bound[row] * slack
            row, col, part = row[left], col[left], part[left]
            if seen < size:
                columns = slice(seen, seen + params.columns)
                part = part + ((near[col, columns] - q[row, columns]) ** 2).sum(1)
        found.append((row + lo, col))
    row, col = (np.concatenate(x) for x in zip(*found))
    cosine = np.empty(len(row))
    for k in range(0, len(row), PAIRS_AT_ONCE):
        a, b = queries[row[k : k + PAIRS_AT_ONCE]], candidates[col[k : k + PAIRS_AT_ONCE]]
        cosine[k : k + PAIRS_AT_ONCE] = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
    order = np.lexsort((ids[col], -cosine, row))
    row, col, cosine = row[order], col[order], cosine[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < params.top
    return row[best], col[best], cosine[best]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, params: SearchParams = SearchParams(), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: for each row with ``is_query``, the nearest other rows by cosine.

    The search is approximate: every row is indexed, but a query meets only the lists it
    probes. Scores are exact. Equal scores rank by smaller id; if there are fewer than ``top``
    other vectors, all are listed.

    Vectors that are null or zero or hold a null or non-finite component take no part, nor do
    rows without an id and vectors of another length than most. Of repeated ids the smallest
    vector counts. ``is_query`` may use the id column only; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (usual.n if usual else 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    lists = min(params.most_lists, (usual["count"] if usual else 0) // params.list_rows)
    sample = rows.orderBy(F.xxhash64("id")).limit(params.sample_rows).toArrow() if lists > 1 else None
    centres = fit_centres(_matrix(sample.column("vector")) if sample else np.zeros((0, 1)), lists, params)

    kind = dict(rows.dtypes)["vector"]
    indexed = materialize(spark, rows.mapInArrow(_dealt(centres.vectors), f"id long, vector {kind}, list int"), "vector-lists")
    sizes = {r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}  # at most ``most_lists``
    held = np.array([sizes.get(k, 0) for k in range(len(centres.vectors))])
    queries = indexed.withColumnRenamed("id", id_col).filter(is_query).withColumnRenamed(id_col, "id")
    probes = materialize(spark, queries.select("id", "vector").mapInArrow(_probed(centres, held, params.top + 1), f"id long, vector {kind}, list int"), "vector-probes")

    # A list is compared in cells of one block of its vectors and one block of its queries.
    cut = lambda table, name: table.groupBy("list").agg(F.ceil(F.count("*") / params.block_rows).alias(name))
    cuts = cut(indexed, "blocks").join(cut(probes, "query_blocks"), "list")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = indexed.join(cuts, "list").select("list", "id", "vector", block("blocks").alias("block"), every("query_blocks").alias("query_block"))
    right = probes.join(cuts, "list").select("list", "id", "vector", every("blocks").alias("block"), block("query_blocks").alias("query_block"))
    cell = ["list", "block", "query_block"]

    def compare(near: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, query_ids = near.column("id").to_numpy(), wanted.column("id").to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], ["query_id", "id", "score"])
        row, col, cosine = scan_block(_matrix(near.column("vector")), ids, _matrix(wanted.column("vector")), query_ids, params)
        return pa.table([query_ids[row], ids[col], cosine], ["query_id", "id", "score"])

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= params.top).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _dealt(centres: np.ndarray):
    """Each vector with the list of its nearest centre."""

    def run(batches):
        for batch in batches:
            own = _nearest_centres(_unit(_matrix(batch.column(1))), centres) if len(centres) > 1 and len(batch) else np.zeros(len(batch), int)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own.astype(np.int32))], ["id", "vector", "list"])

    return run


def _probed(centres: Centres, held: np.ndarray, least: int):
    """Each query once for every list it probes: the nearest ones, and more until they hold ``least`` vectors."""

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            near = _unit(_matrix(batch.column(1))) @ centres.vectors.T if len(held) > 1 else np.zeros((len(batch), 1))
            order = np.argsort(-near, axis=1)
            before = np.cumsum(held[order], axis=1) - held[order]
            row, place = np.nonzero((np.arange(len(held)) < centres.probes) | (before < least))
            columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(order[row, place].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "list"])

    return run


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of a data folder."""
    return nearest_vectors(spark, read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
