"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from clickwise.llm import near_dedup
from clickwise.llm.graph import components
from clickwise.llm.near_dedup import NearDedupParams, near_duplicates
from clickwise.llm.substring_dedup import remove_repeats

from tests.llm.conftest import edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


# The second setting sends groups through the paths for buckets and clusters too large for one task.
@pytest.mark.parametrize("params", [NearDedupParams(), NearDedupParams(bucket_rows=4, block_shingles=700)])
def test_near_duplicates(spark, docs, texts, params):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs, params).collect()}
    assert got == smallest_reachable(texts)


@pytest.mark.parametrize("common", [60, 95])
def test_no_task_holds_a_large_cluster_of_unlinked_texts(spark, monkeypatch, common):
    """Made-up texts that share a passage; only some have a near copy."""
    draw, held = random.Random(common), []
    passage = prose(draw, common)
    texts = {i: f"{passage} {prose(draw, 120 - common)}" for i in range(90)}
    texts |= {100 + i: edited(draw, texts[i], 1) for i in range(0, 90, 9)}
    compare = near_dedup._compare

    def watched(rows, params):
        held.extend(r["count"] for r in rows.groupBy("block").count().collect())
        return compare(rows, params)

    monkeypatch.setattr(near_dedup, "_compare", watched)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    params = NearDedupParams(bands=64, rows=1, bucket_rows=4, block_shingles=1200)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs, params).collect()}
    assert got == smallest_reachable(texts)
    assert max(held) < len(texts) / 2


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.Random(2).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (101, 101), (100, 101)], "a long, b long")
    assert {r.id: r.root for r in components(spark, links).collect()} == {i: 0 for i in ids} | {100: 100, 101: 100}


@pytest.mark.parametrize("size", [13, 3])
def test_remove_repeats(docs, texts, size):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for k in range(len(own) - size + 1):
            first.setdefault(tuple(own[k : k + size]), i)
    want = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, size).collect()} == want
    digests = {r.doc_id: r.kept for r in remove_repeats(docs, size, digest=True).collect()}
    assert digests == {i: hashlib.sha256(kept.encode()).hexdigest() for i, (_, _, kept) in want.items()}


def test_empty_tables(spark, no_docs):
    assert near_duplicates(spark, no_docs).count() == 0
    assert remove_repeats(no_docs).count() == 0


def test_remove_repeats_keeps_the_smallest_text_of_an_id(spark):
    draw = random.Random(9)
    long, short = prose(draw, 80), "A " + prose(draw, 20)
    rows = [(1, long), (2, long), (2, short), (3, long)]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (80, 0), 2: (21, 0), 3: (80, 80)}
