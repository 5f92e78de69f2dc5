"""Shards, fingerprints and benchmark passages against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from clickwise.llm import fingerprints as fp
from clickwise.llm.decontamination import contamination, without_contaminated
from clickwise.llm.sharding import byte_balanced_shards
from tests.llm.conftest import prose


def test_shards(spark, docs, texts, no_docs):
    rows = byte_balanced_shards(spark, docs, 4).orderBy("doc_id", "shard", "slot").collect()
    assert [r.doc_id for r in rows] == sorted([*texts, 3])
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    largest, target = max(r.size for r in rows), sum(r.size for r in rows) / 4
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - target) <= largest
    assert byte_balanced_shards(spark, no_docs, 4).count() == 0


def test_fingerprints(spark, docs, texts, no_docs):
    rows = {r.doc_id: r for r in fp.fingerprint_edits(spark, docs).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (edited != text or r.near_edited == 1)
    assert rows[0].fingerprint == rows[86].fingerprint != rows[1].fingerprint
    assert rows[99].near_edited > 0.4 > rows[99].near_next
    assert fp.fingerprint_edits(spark, no_docs).count() == 0


def test_threshold_decides_for_ordinary_texts(spark):
    draw = random.Random(3)
    rows = spark.createDataFrame([(prose(draw, 240),) for _ in range(30)], "text string")
    sizes = [r[0] for r in fp.with_fingerprint(rows, "text", "mark").select(F.size("mark")).collect()]
    assert min(sizes) > fp.LEAST_HASHES


def test_fingerprints_can_be_stored_as_text(spark, docs):
    marks = fp.with_fingerprint(docs, "text", "mark").select("mark", fp.as_text(F.col("mark")).alias("stored"))
    rows = marks.select("mark", "stored", fp.from_text(F.col("stored")).alias("read")).collect()
    assert [r.read for r in rows] == [r.mark for r in rows]
    assert all(len(r.stored) <= 7 * len(r.mark) + 3 for r in rows)


def test_merged_fingerprints_and_containment(spark, texts):
    parts = spark.createDataFrame([(texts[99], " ".join(texts[99].split(" ")[:1500]))], "a string, b string").withColumn("both", F.concat_ws(" ", "a", "b"))
    for name in ("a", "b", "both"):
        parts = fp.with_fingerprint(parts, name, f"{name}_mark")
    a, b, both = (F.col(f"{n}_mark") for n in ("a", "b", "both"))
    got = parts.select(fp.containment(b, a), fp.containment(a, b), fp.likeness(fp.merged(a, b), both)).first()
    assert got[0] > 0.95 and 0.05 < got[1] < 0.3 and got[2] > 0.95


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages(spark, docs, texts, no_docs):
    long = texts[99].split(" ")
    items = [(1, texts[97]), (2, " ".join(long[50:59]).upper().replace("É", "é").replace("Ñ", "ñ")), (10, ", ".join(long[200:240])), (4, None), (5, "!?"), (6, "Two, words"), (10, ", ".join(long[200:240]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in contamination(spark, docs, benchmark).collect():
        own, hit, found = fold(texts[r.doc_id]), set(), set()
        for item, text in items:
            words = fold(text)
            size = min(10, len(words))
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(found), digest, bool(hit)), r.doc_id
    assert 99 not in [r.doc_id for r in without_contaminated(spark, docs, benchmark).collect()]
    assert contamination(spark, docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert contamination(spark, no_docs, benchmark).count() == 0
