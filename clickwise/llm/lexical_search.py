"""Ranked search of all documents for each of a set of items, by shared terms.

Only terms that occur in an item can score. So each document is cut down to its bag: how
often it holds each item term, with a factor for its length. Documents with equal bags
and factors score alike for every item: they form one class, found by a hash and
confirmed by the bags themselves, and a class is scored once. Its documents are then
listed by ascending id.

Items are taken in blocks of bounded size, each of which meets all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import read_text_table, size_in_bytes
from clickwise.llm.terms import LETTERS_AND_DIGITS, slice_terms
from clickwise.llm.words import text_slices
from clickwise.session import materialize

BLOCK_BYTES = 4 << 20
SCORES_AT_ONCE = 1 << 21


@dataclass
class ItemBlock:
    """Items by number, their distinct terms, and for each term the items with it.

    Items ``item[first[t]:first[t + 1]]`` hold term t, ``times`` often.
    """

    ids: pa.Array
    terms: pa.Array
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    weights: np.ndarray | None = None


def item_block(ids: pa.Array, texts: pa.Array) -> ItemBlock:
    found = [(terms, part.lo + row) for part in text_slices(texts) for terms, row in [slice_terms(part, LETTERS_AND_DIGITS)]]
    terms = pa.concat_arrays([t for t, _ in found] or [pa.array([], pa.string())]).dictionary_encode()
    items = np.concatenate([r for _, r in found] or [np.zeros(0, int)])
    pairs, times = np.unique(terms.indices.to_numpy() * np.int64(max(1, len(ids))) + items, return_counts=True)
    term, item = np.divmod(pairs, max(1, len(ids)))
    return ItemBlock(ids, terms.dictionary, np.searchsorted(term, np.arange(len(terms.dictionary) + 1)), item, times)


def document_bags(docs: DataFrame, vocabulary: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """``id, n_terms, bag`` per document: all its terms counted, and term numbers with their counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                terms, row = slice_terms(part, LETTERS_AND_DIGITS)
                number = pc.index_in(terms, value_set=vocabulary)
                known = number.is_valid().to_numpy(zero_copy_only=False)
                number = number.fill_null(0).to_numpy()[known].astype(np.int64)
                pairs, times = np.unique(row[known] * np.int64(len(vocabulary) + 1) + number, return_counts=True)
                owner, number = np.divmod(pairs, len(vocabulary) + 1)
                first = np.searchsorted(owner, np.arange(part.hi - part.lo + 1)).astype(np.int32) * 8
                bags = np.stack([number, times], 1).astype("<i4")
                columns = [
                    batch.column(0).slice(part.lo, part.hi - part.lo),
                    pa.array(np.bincount(row, minlength=part.hi - part.lo)),
                    pa.BinaryArray.from_buffers(pa.binary(), part.hi - part.lo, [None, pa.py_buffer(first), pa.py_buffer(bags)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "bag"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, n_terms long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, term numbers and counts of a column of bags."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    flat = np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), flat[:, 0], flat[:, 1]


def _documents_with_term(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, docs = np.unique(_unpacked(batch.column(0))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(docs)], ["term", "docs"])


def class_scores(block: ItemBlock, factor: np.ndarray, bags: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Integer scores of classes (rows) for all items (columns), some rows at a time."""
    row, term, times = _unpacked(bags)
    gain = block.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * factor[row]))
    step = max(1, SCORES_AT_ONCE // max(1, len(block.ids)))
    for lo in range(0, len(bags), step):
        scores = np.zeros((min(step, len(bags) - lo), len(block.ids)), np.int64)
        a, b = np.searchsorted(row, [lo, lo + step])
        n = np.diff(block.first)[term[a:b]]
        at = np.repeat(block.first[term[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        spot = np.repeat(row[a:b] - lo, n) * len(block.ids) + block.item[at]
        np.add.at(scores.reshape(-1), spot, np.repeat(gain[a:b], n) * block.times[at])
        yield lo, scores


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each item: highest score, then smallest id."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("first", "ascending")]))
    item = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _best_classes(classes: DataFrame, block: ItemBlock, top: int, item_type: str) -> DataFrame:
    """Each task's ``top`` classes for every item; no other class can hold one of the item's best documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            factor, bags, ids = (batch.column(c) for c in ("factor", "bag", "ids"))
            first = pc.list_element(ids, 0)
            for lo, scores in class_scores(block, factor.to_numpy(), bags):
                least = np.partition(scores, -top, axis=0)[-top] if len(scores) > top else 0
                row, item = np.nonzero((scores > 0) & (scores >= least))
                at = pa.array(lo + row)
                new = pa.table([pa.array(item), pa.array(scores[row, item]), first.take(at), ids.take(at)], ["item", "score", "first", "ids"])
                best = _best(new if best is None else pa.concat_tables([best, new]), top)
        if best is not None:
            named = block.ids.take(best.column("item").combine_chunks())
            yield from pa.table([named, best.column("score"), best.column("ids")], ["item_id", "score", "ids"]).to_batches()

    kind = dict(classes.dtypes)["ids"]
    return classes.select("factor", "bag", "ids").mapInArrow(run, f"item_id {item_type}, score long, ids {kind}")


def _search_block(spark: SparkSession, docs: DataFrame, block: ItemBlock, top: int, id_col: str, text_col: str, item_type: str) -> DataFrame:
    bags = materialize(spark, document_bags(docs, block.terms, id_col, text_col), "bags")
    total = bags.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holders = bags.select("bag").mapInArrow(_documents_with_term, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    block.weights = np.zeros(len(block.terms), np.int64)
    for r in holders.collect():  # one row per term of the block
        block.weights[r.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * r.docs + 1)))

    factor = F.expr(f"100 - 75 + (75 * n_terms * {total.docs}L) div {max(1, total.terms)}L")
    scored = bags.filter("id IS NOT NULL AND length(bag) > 0").withColumn("factor", factor)
    same = ["hash", "factor", "bag"]
    scored = scored.withColumn("hash", F.xxhash64("factor", "bag"))
    # All of a class score alike, so only its smallest ids can be among the best documents.
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    members = scored.select(*same, "id", place.alias("place")).filter(F.col("place") <= top)
    classes = members.groupBy(*same).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    best = _best_classes(classes, block, top, item_type)
    expanded = best.select("item_id", "score", F.explode("ids").alias(id_col))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), id_col))
    return expanded.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", id_col, "score")


def ranked_search(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, id_col, score``: the ``top`` documents for each item.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A term
    in ``df`` of ``N`` documents with terms weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``;
    ``tf`` uses add ``weight * (10^9 tf div (1000 tf + 8 m))`` for each use in the item, where m
    grows from 25 with the document's length and is 100 at mean length. Equal scores rank by id.

    Documents that share no term with an item are not listed for it, so items without terms have no
    rows. Null texts have no terms. Every row is a document, repeated rows too; rows without an id
    count in the statistics but are not listed. An item id given more than once counts once, with
    its smallest text. Other columns are ignored.
    """
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    item_type = dict(items.dtypes)["item_id"]
    blocks = (items.agg(F.sum(size_in_bytes("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays(rows.column(c).chunks or [pa.array([], rows.schema.field(c).type)]) for c in ("item_id", "text"))
        found.append(_search_block(spark, docs, item_block(ids, texts), top, id_col, text_col, item_type))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of a data folder that lie nearest to each benchmark item."""
    return ranked_search(spark, read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))


RANKED_SEARCH_SQL = r"""
WITH fold AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
items AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT item_id, min(text) AS text FROM benchmark GROUP BY ALL)),
total AS (SELECT count(*) FILTER (WHERE len(terms) > 0) AS docs, sum(len(terms))::BIGINT AS terms FROM fold),
used AS (SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM fold) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM used, total GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total.terms))))::BIGINT AS score
  FROM items JOIN used USING (term) JOIN weights USING (term), total GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score FROM scores WHERE score > 0 QUALIFY rank <= 10"""
