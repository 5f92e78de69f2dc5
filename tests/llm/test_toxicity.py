"""The recurrent network's gradients, and its accuracy on held-out documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clickwise.llm import toxicity
from clickwise.llm.recurrent import backward, forward, new_params
from clickwise.llm.tables import read_text_table


def test_gradients():
    draw = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in new_params(3, 2).items()}
    vectors, windows = draw.normal(size=(5, 3)), draw.integers(0, 6, (4, 7))
    weights, trace = draw.normal(size=4), {}
    forward(p, vectors, windows, trace)
    grads, d_vectors = backward(p, vectors, windows, trace, weights)
    for value, grad in [(vectors, d_vectors), *((p[k], g) for k, g in grads.items())]:
        for spot in np.ndindex(value.shape):
            ends = []
            for step in (1e-3, -2e-3):
                value[spot] += step
                ends.append(forward(p, vectors, windows) @ weights)
            value[spot] += 1e-3
            assert abs((ends[0] - ends[1]) / 2e-3 - grad[spot]) < 2e-3


def test_held_out_accuracy(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = read_text_table(spark, folder, "documents").join(read_text_table(spark, folder, "labels"), "doc_id")
    model = toxicity.fit_on_labels(known, read_text_table(spark, folder, "labels"), toxicity.ToxicityParams(sample_docs=400))
    scored = toxicity.toxicity_scores(known.filter(toxicity.held_out("doc_id")), model).join(known.select("doc_id", "toxic"), "doc_id")
    share = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert share[1] > 0.7 and share[0] < 0.05
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[91] == scores[92] == scores[93] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_without_labels_nothing_is_toxic(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, none)
    assert model.scores(pa.array(["a b", None])).max() < 0.5
