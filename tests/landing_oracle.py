"""Brute-force landing-file ingest in plain Python, used only to check the Spark plans.

It applies the ingest rules file by file with the standard ``json`` and
``csv`` modules, so it shares no code with the library.
"""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import datetime, timezone

COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
    "note",
)


def fmt_of(path: str) -> str | None:
    name = path.rsplit("/", 1)[-1]
    if "." not in name:
        return None
    suffix = "." + name.rsplit(".", 1)[1].lower()
    return {".json": "json", ".csv": "csv"}.get(suffix)


def parse_json(body: str):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
        return None
    return value


def parse_csv(body: str):
    """(header, rows) or None when a row is longer than the header."""
    if body.startswith("﻿"):
        body = body[1:]
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
    if not rows:
        return [], []
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return None
    out = []
    for r in data:
        d = {}
        for i, h in enumerate(header):
            d[h] = r[i] if i < len(r) else None
        out.append(d)
    return header, out


def verdict(path: str, body: str):
    """(fmt, reason, records) for one file."""
    fmt = fmt_of(path)
    if fmt is None:
        return None, "unsupported_suffix", None
    if fmt == "json":
        recs = parse_json(body)
    else:
        parsed = parse_csv(body)
        recs = None if parsed is None else parsed[1]
    if recs is None:
        return fmt, "malformed", None
    return fmt, None, recs


_DEC = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def _ts(v):
    if not isinstance(v, str):
        return None
    for pat, layout in (
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
    ):
        if re.fullmatch(pat, v):
            try:
                return datetime.strptime(v, layout).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    return None


def _num(v, dollar=False):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        if dollar and v.startswith("$"):
            v = v[1:]
        if _DEC.fullmatch(v):
            return float(v)
    return None


def _zip(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"\d+", v):
        n = int(v)
        return n if n < 2**31 else None
    return None


def typed_rows(path: str, body: str):
    fmt, reason, recs = verdict(path, body)
    if reason is not None:
        return []
    out = []
    for r in recs:
        tid = r.get("trip_id") if fmt == "json" else None
        if isinstance(tid, bool) or not isinstance(tid, int) or not (-(2**63) <= tid < 2**63):
            tid = None
        note = r.get("note")
        if note is not None and not isinstance(note, str):
            note = json.dumps(note, separators=(",", ":"))
        out.append(
            (
                path,
                tid,
                _ts(r.get("tpep_pickup_datetime")),
                _ts(r.get("tpep_dropoff_datetime")),
                _num(r.get("trip_distance")),
                _num(r.get("fare_amount"), dollar=True),
                _zip(r.get("pickup_zip")),
                _zip(r.get("dropoff_zip")),
                note,
            )
        )
    return out
