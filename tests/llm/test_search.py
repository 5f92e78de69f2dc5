"""Source divergence, ranked search and nearest vectors against SQL and brute force."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import lexical_search, source_divergence
from clickwise.llm.nearest_vectors import SearchParams, fit_centres, nearest_vectors, scan_block
from tests.llm.conftest import prose


def by_sql(sql, **tables):
    with duckdb.connect() as con:
        for name, frame in tables.items():
            con.register(name, frame.toArrow())
        return sorted(con.sql(sql).fetchall(), key=str)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def labelled(spark, texts):
    """Texts of two languages and seven sources, some without either; ``share`` and ``tile`` clash with inner names."""
    draw = random.Random(8)
    common = [prose(draw, 1) for _ in range(30)]
    found = [" ".join(draw.choices(common, k=draw.randint(0, 60))) for _ in range(150)] + list(texts.values()) + [None, "", "12 34"]
    kinds = [(draw.choice(["xx", "yy", "yy"]), draw.choice("abcdefg")) for _ in found] + [(None, None), ("zz", "a"), ("zz", "b")]
    table = [(i, t, *k, 1, 2) for i, (t, k) in enumerate(zip([*found, common[0], "x", None], [*kinds, ("xx", None)]))]
    return spark.createDataFrame([*table, table[4]], "doc_id long, text string, lang string, source string, share int, tile int").repartition(4)


# The small tiles hold few terms and sources, so that a language needs many.
@pytest.mark.parametrize("tile", [(2048, 32), (7, 2)])
def test_source_divergence(spark, labelled, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE_TERMS", tile[0])
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile[1])
    got = source_divergence.source_divergence(spark, labelled)
    assert rows(got) == by_sql(source_divergence.SOURCE_DIVERGENCE_SQL, documents=labelled)


def test_joint_distances():
    draw = np.random.default_rng(1)
    for a_rows, b_rows, terms in [(1, 1, 1), (5, 3, 40), (4, 9, 3), (2, 0, 5), (3, 3, 0)]:
        a_zero, b_zero = draw.integers(1, 50, a_rows), draw.integers(1, 50, b_rows)
        a, b = (np.where(draw.random((n, terms)) < 0.2, draw.integers(1, 10**9, (n, terms)), zero[:, None]) for n, zero in ((a_rows, a_zero), (b_rows, b_zero)))
        want = ((a[:, None] - b) ** 2 // (a[:, None] + b)).sum(2)
        assert (source_divergence.joint_distances(a, b, a_zero, b_zero) == want).all()
        own = ((a[:, None] - a) ** 2 // (a[:, None] + a)).sum(2)
        assert (np.triu(source_divergence.joint_distances(a, a, a_zero, a_zero, same=True)) == np.triu(own)).all()


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 300])
def test_ranked_search(spark, labelled, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 100)
    docs = labelled.dropDuplicates(["doc_id"])
    found = [r.text for r in docs.orderBy("doc_id").limit(12).collect()]
    items = [(i, t) for i, t in enumerate([*found, None, "", "?!", "Same same", texts[55], "nowhere"])]
    items = spark.createDataFrame([*items, items[3], (3, "~"), (None, texts[1])], "item_id long, text string")
    assert rows(lexical_search.ranked_search(spark, docs, items)) == by_sql(lexical_search.RANKED_SEARCH_SQL, documents=docs, benchmark=items)


def nearest(vectors: dict[int, list[float]], top: int):
    ids, values = np.array(list(vectors)), np.array(list(vectors.values()), float)
    units = values / np.linalg.norm(values, axis=1)[:, None]
    found = {}
    for i in np.flatnonzero(ids % 5 == 0):
        cosine = np.where(ids == ids[i], -np.inf, np.round(units @ units[i], 12))
        order = np.lexsort((ids, -cosine))[: min(top, len(ids) - 1)]
        found[int(ids[i])] = [int(ids[k]) for k in order]
    return found


def searched(spark, vectors, params):
    found = {}
    for r in sorted(nearest_vectors(spark, vectors, F.col("vec_id") % 5 == 0, params).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    return found


SCHEMA = "vec_id long, embedding array<float>, list int, block int"


def test_nearest_vectors_finds_most(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 24))
    values = (centres[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 24)) * 0.4).astype(np.float32)
    values[:1000] = values[0] + draw.normal(size=(1000, 24)).astype(np.float32) * 0.01  # a crowded spot
    vectors = dict(enumerate(values.tolist()))
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in vectors.items()], SCHEMA)
    got = searched(spark, table, SearchParams(list_rows=100, block_rows=64, columns=8))
    want = nearest(vectors, 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*got[k]} & {*want[k]}) / 5 for k in want]) >= 0.9


@pytest.mark.parametrize("n", [0, 1, 4, 40])
def test_nearest_vectors_with_odd_rows(spark, n):
    draw = random.Random(n)
    vectors = {i: [draw.choice([-1.0, 0.5, 2.0]) for _ in range(6)] for i in range(n)}
    vectors |= {i + 100: vectors[i] for i in range(0, n, 3)}  # ties
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, float("inf"), 1.0, 1.0, 1.0, 1.0]]
    table = [(i, v, 1, 1) for i, v in vectors.items()]
    table += table[:1] + [(None, [1.0] * 6, 1, 1)] * (n > 0) + [(1000 + 5 * k, v, 1, 1) for k, v in enumerate(odd)]
    want = {k: v for k, v in nearest(vectors, 5).items() if v} if vectors else {}
    assert searched(spark, spark.createDataFrame(table, SCHEMA), SearchParams()) == want


def test_probes_follow_the_data():
    draw = np.random.default_rng(4)
    groups = np.repeat(draw.normal(size=(20, 16)), 100, axis=0) + draw.normal(size=(2000, 16)) * 0.01
    assert fit_centres(groups, 20).probes <= 5 < fit_centres(draw.normal(size=(2000, 16)), 20).probes
    row, col, cosine = scan_block(groups, np.arange(2000), groups[:3], np.arange(3), SearchParams(columns=4))
    assert len(row) == 15 and (row != col).all() and (cosine > 0.9).all()


def test_empty_tables(spark, no_docs):
    empty = no_docs.withColumns({"lang": F.lit("a"), "source": F.lit("b")})
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert source_divergence.source_divergence(spark, empty).count() == 0
    assert lexical_search.ranked_search(spark, empty, items).count() == 0
    assert lexical_search.ranked_search(spark, empty.union(empty), items.limit(0)).count() == 0
