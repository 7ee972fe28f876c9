"""Archives give back every payload, and repeated payloads are stored once."""

from __future__ import annotations

import base64
import hashlib

from bloomcast.llm.web_archive import archive_pages, cut_payload, payload_chunks, write_archives

PAGES = "page_id bigint, url string, html string, digest string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark):
    # Made-up pages; some hold the text that starts a record, to try the archive's splitting.
    texts = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.1\r\nWARC/1.1\r\n", "é語" * 900, "é語" * 900,
             "end\r\n", "\r\n\r\n", "y" * 5000 + "\nWARC/1.1\r\n" * 3, "<p>a</p>"]
    pages = [(i, None if i == 3 else f"http://a/{i}\nb c", text, "own column") for i, text in enumerate(texts)]
    result = archive_pages(spark.createDataFrame(pages, PAGES), chunk_bytes=1000).collect()
    assert len(result) == len(pages)
    for row in result:
        text = texts[row["page_id"]] or ""
        response = max(i for i, other in enumerate(texts) if (other or "") == text)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(text.encode()), digest(text)), row
        assert (row["record_type"], row["refers_to"]) == (("response", None) if response == row["page_id"] else ("revisit", response))


def test_small_payloads_can_stay_whole(spark):
    pages = spark.createDataFrame([(1, "u", "ab", None), (2, "u", "ab", None), (3, "u", "abc", None), (4, "u", "abc", None)], PAGES)
    assert {r["page_id"]: r["record_type"] for r in archive_pages(pages, min_bytes=3).collect()} == {
        1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert archive_pages(pages.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    pages = spark.createDataFrame([(1, "u", "z" * 2500, None), (1, "u", "z" * 2500, None), (None, "u", "q", None)], PAGES)
    rows = archive_pages(pages, chunk_bytes=1000).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"]) for r in rows) == [(0, 1, "response"), (1, 2500, "response"), (1, 2500, "response")]


def test_chunks_carry_the_digest_so_far(spark):
    rows = payload_chunks(spark.createDataFrame([(1, "u", "z" * 2500, None)], PAGES), chunk_bytes=1000).orderBy("chunk").collect()
    assert [r["running_digest"] for r in rows] == [digest("z" * n) for n in (1000, 2000, 2500)]
    assert b"".join(cut_payload(b"ab\nWARC/1.1\r\ncd", 4)) == b"ab\nWARC/1.1\r\ncd"


def test_archive_is_plain_warc(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archives(payload_chunks(spark.createDataFrame([(1, "http://a/", "hi", None)], PAGES)), path)
    content = spark.read.text(path, wholetext=True).first()[0]
    head, http, body, end = content.split("\r\n\r\n", 3)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and http.startswith("HTTP/1.1 200 OK") and (body, end) == ("hi", "")
    assert f"Content-Length: {len(http) + 4 + 2}" in head
