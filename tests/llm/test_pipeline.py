"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, n_chars int, id string, words int, _left boolean"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with labels and a benchmark, and documents that each stage has something to do with."""
    draw, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    insult, item, passage, copy = prose(draw, 1) + "zz", prose(draw, 12), prose(draw, 30), prose(draw, 60)
    toxic = [f"{prose(draw, 12)} {insult} {insult} {prose(draw, 12)}" for _ in range(40)]
    texts = {i: t for i, t in enumerate([*toxic, *(prose(draw, 25) for _ in range(80))])}
    texts |= {200: copy, 201: copy, 202: f"{prose(draw, 40)} {passage}", 203: f"{prose(draw, 50)} {passage}", 204: f"{prose(draw, 9)} {item}", 205: None, 206: "", 207: "x"}
    spark.createDataFrame([(i, int(i < 40)) for i in range(120)], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    rows = [(i, t, len(t or ""), "a", 3, True) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[100], (None, "no id", 5, "a", 3, True)], SCHEMA).repartition(3)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder, texts


def test_each_stage_takes_out_what_it_should(spark, corpus):
    folder, texts = corpus
    docs, left = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.fieldNames() == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert len([i for i in range(40) if i in left[0]]) <= 4 and len([i for i in range(40, 120) if i in left[0]]) >= 76
    assert {200, 201} <= left[0].keys() and 200 in left[1] and 201 not in left[1] and None not in left[1]
    assert left[2][202] == texts[202] and left[2][203] == " ".join(texts[203].split()[:50])
    assert 204 in left[2] and 204 not in left[3] and left[3].keys() >= {205, 206, 207}
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert tokens.keys() == left[3].keys() and tokens[205] == tokens[206] == 0


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus[0], "documents.parquet")).limit(0).drop("n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).count() == 0
