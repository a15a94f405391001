"""Archived pages come back byte for byte."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from triagekit.llm.warc_archive import describe_records, read_archive, record_bytes, write_archive

# Pages made up for the test.
PAGES = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/2", "<p>é</p>"), (2, None, None), (5, "http://a/\r\nX: 1", ""),
         (7, "http://b/", "WARC-Type: revisit\r\n"), (8, "http://b/", "long " * 50_000), (9, "http://c/", "long " * 50_000)]


def archive(spark, scratch, pages, **options):
    path = os.path.join(scratch, "archive")
    write_archive(spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, digest string, n string"),
                  path, **options)
    return read_archive(spark, path)


@pytest.mark.parametrize("smallest", [0, 100])
def test_round_trip(spark, scratch, smallest):
    records = archive(spark, scratch, PAGES, smallest_revisit=smallest)
    got = {r.page_id: tuple(r)[1:] for r in describe_records(records).collect()}
    data = {i: (html or "").encode() for i, _, html in PAGES}
    for i, payload in data.items():
        first = min(j for j in data if data[j] == payload)
        revisit = first != i and len(payload) >= smallest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got.pop(i) == (len(payload), digest, "revisit" if revisit else "response", first if revisit else None)
    assert not got


def test_record_lengths(spark, scratch):
    for r in record_bytes(archive(spark, scratch, PAGES)).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(rest) == int(fields["Content-Length"]) + 4
        assert fields["WARC-Target-URI"] in ("http://a/1", "http://a/2", "", "http://a/X: 1", "http://b/", "http://c/")


def test_pages_without_an_id_are_responses(spark, scratch):
    pages = [(None, "http://d/", "same"), (4, "http://e/", "same"), (6, None, "same"), (None, None, None)]
    got = describe_records(archive(spark, scratch, pages)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (0, 0, "response", None), (0, 4, "response", None), (4, 4, "response", None), (6, 4, "revisit", 4)]


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert describe_records(read_archive(spark, path)).count() == 0
