"""Web archives: an exact round trip, and frames that standard tools can read."""

from __future__ import annotations

import hashlib
import os

import zstandard

from matchmart.llm.archive import read_records, read_seek_table, write_bundles

PAGES = [
    (1, "http://a.example/x y\r\n", "<p>é</p>" * 40),
    (2, None, "<p>é</p>" * 40),
    (3, "http://a.example/", None),
    (4, "http://a.example/", ""),
    (5, "http://a.example/", "short"),
    (6, "http://a.example/", "short"),
    (7, "http://a.example/", "WARC/1.1\r\n\r\n" * 5000),
    (7, "http://a.example/", "WARC/1.1\r\n\r\n" * 5000),
    (0, "http://a.example/", "WARC/1.1\r\n\r\n" * 5000),
    (None, "http://a.example/", "no id"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    index = write_bundles(spark, pages, scratch, "2024-01-01T00:00:00Z", frame_bytes=3000, bundle_bytes=2000)
    found = read_records(index, scratch).collect()
    assert len(found) == len(PAGES)
    for row in found:
        html = next(h for i, _, h in PAGES if i == row["page_id"]) or ""
        first = {7: 0, 2: 1}.get(row["page_id"])
        assert (row["record_type"], row["refers_to"]) == ("response" if first is None else "revisit", first)
        assert row["payload_bytes"] == len(html.encode())
        assert row["payload_digest"] == hashlib.sha256(html.encode()).hexdigest()
        assert row["payload"] == (html.encode() if first is None else None)
    one = read_records(index.where("page_id = 5"), scratch).collect()
    assert [bytes(r["payload"]) for r in one] == [b"short"]


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    write_bundles(spark, pages, scratch, "2024-01-01T00:00:00Z", frame_bytes=1000)
    (name,) = os.listdir(scratch)
    with open(os.path.join(scratch, name), "rb") as file:
        data = file.read()
    frames = read_seek_table(data)
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    parts = [zstandard.ZstdDecompressor().decompress(data[a : a + n]) for a, n in frames]
    assert len(frames) > 1 and b"".join(parts) == whole and all(p.startswith(b"WARC/1.1\r\n") for p in parts)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_bundles(spark, pages, scratch, "2024-01-01T00:00:00Z"), scratch).count() == 0
