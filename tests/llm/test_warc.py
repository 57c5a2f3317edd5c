from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tripflow.llm.warc import RECORD, derive, derive_records, warc_bytes

# A made-up response with a folded header field and a character set other than UTF-8.
BODY = '<html><head><title>T</title></head><body><p>Caf\xe9 &amp; bar</p><a href="/next page">on</a></body></html>'.encode("latin-1")
BLOCK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;\r\n charset=ISO-8859-1\r\nX-Note: a: b\r\n\r\n" + BODY
SOURCE = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://example.org/",
          "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:GIVEN"}


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_response_gives_linked_records(spark):
    got = derive_records(spark.createDataFrame([(SOURCE, BLOCK, 1)], RECORD + ", extra int"))
    assert got.columns == ["headers", "block"]
    records = {r.headers["WARC-Type"]: r for r in got.collect()}
    assert set(records) == {"metadata", "conversion"}
    for r in records.values():
        assert r.headers["WARC-Refers-To"] == "<urn:uuid:1>"
        assert [r.headers[k] for k in ("WARC-Target-URI", "WARC-Date")] == ["http://example.org/", "2026-01-01T00:00:00Z"]
        assert r.headers["WARC-Block-Digest"] == sha1(bytes(r.block))
        assert int(r.headers["Content-Length"]) == len(r.block)
    assert bytes(records["conversion"].block).decode() == "Café & bar\non"
    assert bytes(records["metadata"].block).decode().splitlines() == [
        "http-status-line: HTTP/1.1 200 OK", "http-header-content-type: text/html; charset=ISO-8859-1", "http-header-x-note: a: b",
        "charset: iso-8859-1", f"source-block-digest: {sha1(BLOCK)}", "source-payload-digest: sha1:GIVEN", "outlink: /next page"]
    again = derive_records(spark.createDataFrame([(SOURCE, BLOCK)], RECORD)).collect()
    assert {r.headers["WARC-Record-ID"] for r in again} == {r.headers["WARC-Record-ID"] for r in records.values()}


def test_record_bytes_follow_the_format(spark):
    headers = F.create_map(*map(F.lit, ("WARC-Type", "conversion", "Content-Length", "2")))
    row = spark.range(1).select(headers.alias("headers"), F.lit(b"hi").alias("block")).select(warc_bytes()).first()
    assert bytes(row[0]) == b"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def test_odd_records(spark):
    rows = [(SOURCE, None), ({"WARC-Type": "request"}, b"GET /"), (None, b"x"), ({"WARC-Type": "response"}, b"no http head"),
            (SOURCE, b"HTTP/1.1 204 No Content\r\n\r\n"), (SOURCE, b"HTTP/1.1 200 OK\n\n" + b"<p>word " * 50_000)]
    records = derive_records(spark.createDataFrame(rows, RECORD)).collect()
    texts = sorted(len(r.block) for r in records if r.headers["WARC-Type"] == "conversion")
    assert texts == [0, 0, len("no http head"), 50_000 * len("word ") - 1]
    assert derive_records(spark.createDataFrame([], RECORD)).count() == 0


CHUNKED = b"10\r\n" + BODY[:16] + b"\r\n%x;note=1\r\n" % len(BODY[16:]) + BODY[16:] + b"\r\n0\r\n\r\n"


@pytest.mark.parametrize("header, body", [
    (b"Content-Encoding: gzip", gzip.compress(BODY)), (b"Content-Encoding: deflate", zlib.compress(BODY)),
    (b"Content-Encoding: deflate", zlib.compress(BODY, wbits=-15)), (b"Transfer-Encoding: chunked", CHUNKED),
    (b"Transfer-Encoding: gzip, chunked", b"%x\r\n" % len(gzip.compress(BODY)) + gzip.compress(BODY) + b"\r\n0\r\n\r\n"),
    (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", BODY),
])
def test_compressed_and_chunked_bodies_are_read(header, body):
    block = BLOCK[: -len(BODY) - 2] + header + b"\r\n\r\n" + body
    assert derive(SOURCE, block)[1]["block"] == derive(SOURCE, BLOCK)[1]["block"]


def test_only_texts_are_converted_and_links_are_read_from_the_page():
    head = lambda kind: b"HTTP/1.1 200 OK\r\nContent-Type: " + kind + b"\r\n\r\n"
    assert [r["headers"][0][1] for r in derive(SOURCE, head(b"image/png") + b"\x89PNG\r\n\x1a\n\0<a href=x>")] == ["metadata"]
    assert derive(SOURCE, head(b"text/plain") + b"if a <b and c> d:\n  <p>")[1]["block"] == b"if a <b and c> d:\n  <p>"
    page = b"""<!-- <a href="/old"> --><script>"<a href='/made'>"</script><a class=x href="/a?b=1&amp;c=2&copy=3">x</a><a name=y data-href=z>"""
    facts = derive(SOURCE, head(b"text/html") + page)[0]["block"].decode().splitlines()
    assert [f for f in facts if f.startswith("outlink")] == ["outlink: /a?b=1&c=2&copy=3"]
