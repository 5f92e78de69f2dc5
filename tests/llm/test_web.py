"""Web archives read back from their bytes, and URLs judged by dated lists."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa

from clickwise.llm.url_filters import filter_captures, url_host
from clickwise.llm.web_archives import base32_sha1, read_archives, read_directory, write_archives


def test_archives(spark):
    # Made-up pages: copies, an empty and a missing one, and a missing URL.
    pages = {1: "<p>ä</p>", 2: "<p>b</p>", 3: "<p>ä</p>", 4: "", 5: None, 6: "x" * 300_000, 9: "<p>ä</p>"}
    rows = [(i, None if i == 2 else f"http://h{i}.example/\r\n", h, "k") for i, h in pages.items()]
    frame = spark.createDataFrame([*rows, rows[1]], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in read_archives(write_archives(spark, frame)).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        data = (html or "").encode()
        holder = max(k for k, h in pages.items() if (h or "") == (html or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base32_sha1(data))
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if holder == i else ("revisit", holder, None))
    assert read_archives(write_archives(spark, frame.limit(0))).count() == 0


def test_any_url_is_read_back(spark):
    # Made-up URLs, most of them broken.
    urls = [None, "", " ", "urn:no-url", "http://a.example/ü?q=%20%0A", "http://b.example/x {\"a\": 1}", "a\r\nWARC-Type: revisit\r\n\r\n", "\tb\x00\x85\u2028 ", "c:" * 5000]
    frame = spark.createDataFrame([(i, url, "same") for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.url for r in read_archives(write_archives(spark, frame)).collect()}
    assert got == dict(enumerate(urls))


def test_directory_with_large_sizes_and_comment():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("b/ü", b"second")
        package.comment = b"a comment"
    members = read_directory(pa.BufferReader(out.getvalue()))
    assert {k: out.getvalue()[m.start : m.start + m.size] for k, m in members.items()} == {"a": b"first", "b/ü": b"second"}


def test_url_lists(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    # Made-up list entries: two of one day, a repeated state, a removal and a return.
    entries = [("spam", "bad.example", day(2), True), ("spam", "bad.example", day(3), True), ("spam", "Bad.example", day(5), False), ("spam", "bad.example", day(8), True), ("adult", "example", day(9), True), ("adult", "example", day(9), False), (None, "org", day(1), True), ("spam", None, day(1), True), ("spam", "x.org", None, True)]
    captures = [(n, f"https://u:p@www.BAD.example:81/{n}", day(n)) for n in range(1, 11)]
    captures += [(20, "http://notbad.example", day(4)), (21, None, day(4)), (22, "mailto:a", day(4)), (23, "http://a.org", None), (24, "http://a.org.?q", day(1)), (24, "http://a.org.?q", day(1))]
    lists = spark.createDataFrame(entries, "list_name string, domain string, dated timestamp_ntz, listed boolean")
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz")
    got = filter_captures(frame, lists).collect()
    assert len(got) == len(captures)
    want = {2: ["spam"], 3: ["spam"], 4: ["spam"], 8: ["spam"], 9: ["adult", "spam"], 10: ["adult", "spam"], 24: [""]}
    for r in got:
        assert (r.lists, r.blocked) == (want.get(r.page_id, []), r.page_id in want), r
    assert not filter_captures(frame, lists.limit(0)).filter("blocked").count()
    assert frame.limit(1).select(url_host("url")).first()[0] == "www.bad.example"
