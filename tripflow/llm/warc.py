"""Derive metadata and plain-text conversion records from archived web responses.

A record is a row: its WARC ``headers`` as a map and its ``block`` as bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches
from tripflow.llm.html_tree import page_links, read_page

RECORD = "headers map<string,string>, block binary"
#: Headers of a response that its derived records repeat unchanged.
_KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Identified-Payload-Type")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_TEXT_TYPE = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:json|xml|javascript|ecmascript)$")


def block_digest(block: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _codings(fields: list[tuple[str, str]], header: str) -> list[str]:
    """The codings that a header names, the one applied last first."""
    return [c.strip().lower() for name, value in fields if name.lower() == header for c in value.split(",")][::-1]


def _join_chunks(body: bytes) -> bytes:
    """The data of a chunked body.  Archives often keep the header of a body that they have joined; that stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if body.startswith(b"\r\n", at) else 1 if body.startswith(b"\n", at) else 0
    return b"".join(parts) if parts and at >= len(body) else body


def _decompress(body: bytes, coding: str) -> bytes:
    """A gzip or deflate body decompressed, as far as it goes if cut off; any other body as it is."""
    if coding not in ("gzip", "x-gzip", "deflate"):
        return body
    for window in (47, -15) if coding == "deflate" else (47,):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and body of an HTTP response, its chunks joined; a block without headers is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.replace(b"\r\n\r\n", b"\n\n", 1).partition(b"\n\n")
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("latin-1")).splitlines()
    fields = [line.split(":", 1) for line in lines[1:] if ":" in line]
    fields = [(name.strip(), value.strip()) for name, value in fields]
    for coding in _codings(fields, "transfer-encoding"):
        body = _join_chunks(body) if coding == "chunked" else _decompress(body, coding)
    return lines[0], fields, body


def decode_body(body: bytes, content_type: str) -> tuple[str, str]:
    """The body as text and the character set used: the declared one if it is known, else UTF-8."""
    declared = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(declared[1], "replace"), declared[1].lower()
    except (LookupError, TypeError):
        return body.decode("utf-8", "replace"), "utf-8"


def body_kind(body: bytes, content_type: str) -> str:
    """``html``, ``text`` or, for images and the like, nothing; a body without a type is judged by its bytes."""
    declared = content_type.partition(";")[0].strip().lower()
    if declared:
        return "html" if declared in _HTML_TYPES else "text" if _TEXT_TYPE.match(declared) else ""
    return "" if b"\0" in body else "html" if b"<" in body else "text"


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict:
    """A record linked to its source.  Its id follows from the source's, so a repeated task gives the same record."""
    source_id = source.get("WARC-Record-ID", "")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>",
        "WARC-Refers-To": source_id,
        **{name: source[name] for name in _KEPT if source.get(name)},
        "WARC-Block-Digest": block_digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return {"headers": list(headers.items()), "block": block}


def derive(source: dict[str, str], block: bytes) -> list[dict]:
    """The metadata record of one response and, if its body is text, the conversion record."""
    status, fields, body = split_response(block)
    content_type = next((value for name, value in fields if name.lower() == "content-type"), source.get("WARC-Identified-Payload-Type") or "")
    plain = body
    for coding in _codings(fields, "content-encoding"):
        plain = _decompress(plain, coding)
    kind = body_kind(plain, content_type)
    page, charset = decode_body(plain, content_type) if kind else ("", "")
    facts = [("http-status-line", status)] if status else []
    facts += [(f"http-header-{name.lower()}", value) for name, value in fields]
    facts += [("charset", charset)] if charset else []
    facts += [("source-block-digest", source.get("WARC-Block-Digest") or block_digest(block)),
              ("source-payload-digest", source.get("WARC-Payload-Digest") or block_digest(body))]
    facts += [("outlink", link) for link in page_links(page)] if kind == "html" else []
    lines = "".join(f"{name}: {value}\r\n" for name, value in facts)
    made = [_record("metadata", source, "application/warc-fields", lines.encode())]
    if kind:
        text = "\n".join(line for _, line in read_page(page)[1]) if kind == "html" else page
        made.append(_record("conversion", source, "text/plain; charset=utf-8", text.encode()))
    return made


def derive_records(records: DataFrame) -> DataFrame:
    """A metadata record for every response record and a conversion record for those with text, in the same two columns.

    Both refer to the response by its record id and repeat its target, date and
    address.  The metadata record holds the HTTP status and header fields, the
    digests of the source and the page's links; the conversion record holds the
    visible text of a page, or a plain text as it is.  Images and other bodies
    that are not text have only a metadata record.  Source digests are kept as
    given and computed only if absent.

    Records of other types, and rows without headers, give nothing.  A null block
    counts as empty.  Repeated responses give repeated records with equal ids.
    Other columns are not returned.
    """
    responses = records.select(F.col("headers"), F.col("block")).filter("headers['WARC-Type'] = 'response'")

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        made = [new for headers, block in zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist())
                for new in derive(dict(headers), block or b"")]
        return {"headers": [m["headers"] for m in made], "block": [m["block"] for m in made]}

    return map_batches(responses, step, RECORD)


def warc_bytes(headers: str = "headers", block: str = "block") -> Column:
    """A record as it stands in an uncompressed WARC file."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.0\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(head.cast("binary"), F.col(block), F.lit("\r\n\r\n").cast("binary"))
