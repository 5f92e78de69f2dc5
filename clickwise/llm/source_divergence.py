"""How far the vocabularies of a language's sources lie apart, and which terms tell.

1. Tasks count terms of whole texts; Spark adds up one count per source and term.
2. Terms are dealt into tiles of a language's source-by-term matrix, most of whose
   cells are zero. Each tile becomes a quadtree of its nonzero cells.
3. The trees of two sets of sources are walked together, for all pairs at once. Where
   both hold an empty quadrant, every term in it adds the same amount to a pair, so it
   is counted and priced in one go; only strips with a nonzero cell are read.
All arithmetic is in integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import read_text_table, text_or_empty
from clickwise.llm.terms import LETTERS, slice_terms
from clickwise.llm.words import text_slices
from clickwise.session import materialize

SLICE_BYTES = 4 << 20
TILE_TERMS = 2048
TILE_SOURCES = 32
COUNTS = "lang string, source string, term string, uses long, docs long"
PAIRS = "lang string, source string, other string, value long"


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, per language and source of a slice."""
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        n_sources = len(source.dictionary)
        group = lang.indices.to_numpy() * np.int64(n_sources) + source.indices.to_numpy()
        for part in text_slices(batch.column(2), SLICE_BYTES):
            terms, doc = slice_terms(part, LETTERS)
            terms = terms.dictionary_encode()
            n_terms = max(1, len(terms.dictionary))
            in_doc, uses = np.unique(doc * np.int64(n_terms) + terms.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(in_doc, n_terms)
            key, spot = np.unique(group[part.lo + doc] * n_terms + term, return_inverse=True)
            of_group, term = np.divmod(key, n_terms)
            columns = [
                lang.dictionary.take(pa.array(of_group // n_sources)),
                source.dictionary.take(pa.array(of_group % n_sources)),
                terms.dictionary.take(pa.array(term)),
                pa.array(np.bincount(spot, uses, len(key)).astype(np.int64)),
                pa.array(np.bincount(spot, minlength=len(key))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "docs"])


def _quadrants(cells: np.ndarray) -> list[np.ndarray]:
    """From the root to the strips: which quadrants hold a nonzero cell."""
    levels = [cells]
    while len(levels[0]) > 1:
        half = len(levels[0]) // 2
        levels.insert(0, levels[0].reshape(half, 2, half, 2).any((1, 3)))
    return levels


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def joint_distances(a: np.ndarray, b: np.ndarray, a_zero: np.ndarray, b_zero: np.ndarray, same: bool = False) -> np.ndarray:
    """Sum over all columns of the distance between each row of ``a`` and each row of ``b``.

    Rows are sources, columns terms, cells shares; ``a_zero`` and ``b_zero`` hold the
    share that a source gives every term it never uses. If ``a`` and ``b`` are the
    ``same``, only what stands above the diagonal is filled.
    """
    n_terms = a.shape[1]
    side = 1 << (max(len(a), len(b), 1) - 1).bit_length()
    width = -(-n_terms // side)  # terms in a strip, the smallest quadrant: one source wide

    def planted(rows, zero):
        full = np.ones((side, side * width), np.int64)  # padding is alike everywhere and adds nothing
        full[: len(rows), :n_terms] = rows
        used = np.zeros(full.shape, bool)
        used[: len(rows), :n_terms] = rows != zero[:, None]
        return full.reshape(side, side, width), _quadrants(used.reshape(side, side, width).any(2))

    a_full, a_tree = planted(a, a_zero)
    b_full, b_tree = (a_full, a_tree) if same else planted(b, b_zero)
    terms = np.clip(n_terms - np.arange(side) * width, 0, width)
    i = j = k = np.zeros(1, np.int64)  # quadrant rows of either tree, and their common columns
    unused = np.zeros((1, 1), np.int64)
    for level, (of_a, of_b) in enumerate(zip(a_tree, b_tree)):
        if level:
            i, j, k = ((2 * x[:, None] + step).ravel() for x, step in zip((i, j, k), np.indices((2, 2, 2)).reshape(3, 8)))
            unused = unused.repeat(2, 0).repeat(2, 1)
        wanted = (i <= j) | (not same)
        i, j, k = i[wanted], j[wanted], k[wanted]
        empty = ~of_a[i, k] & ~of_b[j, k]
        np.add.at(unused, (i[empty], j[empty]), terms.reshape(len(of_a), -1).sum(1)[k[empty]])
        i, j, k = i[~empty], j[~empty], k[~empty]
    total = unused[: len(a), : len(b)] * _distance(a_zero[:, None], b_zero)
    real = (i < len(a)) & (j < len(b))
    i, j, k = i[real], j[real], k[real]
    for at in range(0, len(i), 1 << 14):
        s = slice(at, at + (1 << 14))
        np.add.at(total, (i[s], j[s]), _distance(a_full[i[s], k[s]], b_full[j[s], k[s]]).sum(1))
    return total


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Partial distances of all source pairs of one tile; rows without a term give a source's zero share."""
    side, share = tile.column("side").to_numpy(), tile.column("share").to_numpy()
    sources, terms = (tile.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
    source, names = sources.indices.to_numpy(), sources.dictionary
    stated = tile.column("term").is_null().to_numpy()
    term = terms.indices.fill_null(0).to_numpy()

    def block(which):
        head, cell = stated & (side == which), ~stated & (side == which)
        own, first = np.unique(source[head], return_index=True)
        zero = share[head][first]
        rows = np.repeat(zero[:, None], len(terms.dictionary), 1)
        rows[np.searchsorted(own, source[cell]), term[cell]] = share[cell]
        return own, rows, zero

    same = tile.column("low")[0] == tile.column("high")[0]
    a, a_rows, a_zero = block(0)
    b, b_rows, b_zero = block(0 if same else 1)
    # Terms that the same sources use stand together, which widens empty quadrants.
    order = np.lexsort(np.concatenate([a_rows != a_zero[:, None], b_rows != b_zero[:, None]]))
    total = joint_distances(a_rows[:, order], b_rows[:, order], a_zero, b_zero, same)
    i, j = np.nonzero(np.less.outer(np.arange(len(a)), np.arange(len(b))) if same else np.ones(total.shape, bool))
    one, other, value = names.take(pa.array(a[i])), names.take(pa.array(b[j])), pa.array(total[i, j])
    lang = pa.repeat(tile.column("lang")[0], 2 * len(i))
    return pa.table([lang, pa.concat_arrays([one, other]), pa.concat_arrays([other, one]), pa.concat_arrays([value, value])], ["lang", "source", "other", "value"])


def _share(uses: str, total: str, terms: str) -> Column:
    """Smoothed parts per billion of a term; decimals hold any count."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10, 0)) * CAST({uses} + 2 AS DECIMAL(20, 0))) div CAST({total} + 2 * {terms} AS DECIMAL(20, 0))")


def source_divergence(
    spark: SparkSession, docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs within its language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps
    those found in ``least_docs`` of its documents. A source gives a term the share
    ``1 + 10^9 (uses + 2) div (total + 2 terms)``, also if it never uses it, and two shares p
    and q lie ``(p - q)^2 div (p + q)`` apart. Part ``pair`` ranks all other sources by
    their distance summed over the kept terms, farthest first. Part ``term`` ranks the
    ``top_terms`` terms that the source uses more than its language does.

    Equal values rank by item. Null texts, languages and sources count as empty ones, and every
    row is a document, repeated rows too. A source without terms is compared like others; a
    language without kept terms has distances of 0. An empty table gives an empty result.
    Other columns are ignored.
    """
    labels = [text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source")]
    counts = docs.select(*labels, F.col(text_col).alias("text")).mapInArrow(_count_terms, COUNTS)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    counts = materialize(spark, counts, "source-terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    cells = materialize(spark, counts.drop("docs").join(kept, ["lang", "term"]), "source-terms")

    sources = docs.select(*labels).distinct()
    totals = cells.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    terms = cells.groupBy("lang", "term").agg(F.first("lang_uses").alias("uses")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(terms, "lang", "left")
    sources = sources.join(totals, ["lang", "source"], "left").join(sizes, "lang").fillna(0, ["total", "terms", "lang_total"])
    blocks = F.ceil(F.col("sources") / TILE_SOURCES)
    sources = materialize(spark, sources.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("source"), blocks)}), "sources")
    cells = cells.join(sources, ["lang", "source"]).withColumn("share", _share("uses", "total", "terms"))

    tiles = F.greatest(F.ceil(F.col("terms") / TILE_TERMS), F.lit(1))
    used = cells.select("lang", "source", "term", "share", "block", "blocks", F.pmod(F.xxhash64("term"), tiles).alias("tile"))
    unused = sources.withColumn("tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
    zero = F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1)
    unused = unused.select("lang", "source", F.lit(None).cast("string").alias("term"), zero.alias("share"), "block", "blocks", "tile")
    # A block of sources meets each block of its language once; the lower number is side 0.
    met = used.union(unused).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("lang", "source", "term", "share", "tile", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), (F.col("block") > F.col("met")).cast("int").alias("side"))
    partial = met.groupBy("lang", "tile", "low", "high").applyInArrow(_tile_distances, PAIRS)
    pairs = partial.groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))

    usual = cells.withColumn("usual", _share("lang_uses", "lang_total", "terms")).filter("share > usual")
    gap = F.expr("(share - usual) * (share - usual) div (share + usual)")
    telling = usual.select("lang", "source", F.col("term").alias("item"), gap.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    telling = telling.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(*columns("pair")).union(telling.select(*columns("term")))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources of the documents of a data folder, compared within their language."""
    return source_divergence(spark, read_text_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS id FROM documents),
t AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS uses FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(uses)::HUGEINT AS n FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
used AS (SELECT lang, source, term, count(*)::HUGEINT AS uses FROM t SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, coalesce(sum(uses), 0)::HUGEINT AS n FROM groups LEFT JOIN used USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(u.uses, 0) AS uses, 1 + (1000000000 * (coalesce(u.uses, 0) + 2)) // (g.n + 2 * l.v) AS p, 1 + (1000000000 * (k.uses + 2)) // (l.n + 2 * l.v) AS q
  FROM sizes g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
terms AS (SELECT lang, source, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM shares WHERE uses > 0 AND p > q),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM ranked
QUALIFY part = 'pair' OR rank <= 10"""
