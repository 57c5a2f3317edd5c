"""Reading JSON and CSV files from disk by suffix."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripflow.sources.files import read_file, read_json


def _write(name: str, text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tripflow-files-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_json_array(spark):
    df = read_file(spark, _write("x.JSON", '[{"z":1,"b":1.5,"m":true,"s":"2024-01-01"},{"z":3}]'))
    assert dict(df.dtypes) == {"b": "double", "m": "boolean", "s": "string", "z": "bigint"}
    assert sorted(r.z for r in df.collect()) == [1, 3]


def test_csv_keeps_text(spark):
    # Made-up export rows: leading zeros, quoted commas, doubled quotes, a blank line and a line break.
    text = 'pickup_zip,fare_amount,note\n01001,10.50,"a, b"\n10002,,"say ""hi"""\n\n10003,4.25,"two\nlines"\n'
    df = read_file(spark, _write("x.Csv", text))
    assert df.columns == ["fare_amount", "note", "pickup_zip"]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("", 'say "hi"', "10002"),
        ("10.50", "a, b", "01001"),
        ("4.25", "two\nlines", "10003"),
    ]


@pytest.mark.parametrize("name", ["x.parquet", "x.jsonl", "x.csv.gz", "x"])
def test_other_suffixes_refused_before_reading(spark, name):
    with pytest.raises(ValueError):
        read_file(spark, os.path.join(tempfile.gettempdir(), "does-not-exist", name))


def test_json_lines_are_refused_rather_than_cut(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"a": 1}\n{"a": 2}\n{"a": 3}\n')
    with pytest.raises(ValueError, match="a.json"):
        read_json(spark, str(tmp_path / "a.json"))
    assert read_json(spark, str(tmp_path / "a.json"), multi_line=False).count() == 3


def test_of_a_repeated_key_the_last_value_is_read(spark):
    records = '{"a":1,"a":2.5,"b":{"x":1,"x":3},"n":null}', '{"a":4,"s":"text"}'
    for text, multi_line in ((f"[{','.join(records)}]", True), ("\n".join(records), False)):
        df = read_json(spark, _write("x.json", text), multi_line)
        assert dict(df.dtypes) == {"a": "double", "b": "struct<x:bigint>", "n": "string", "s": "string"}
        assert sorted((r.a, r.b and r.b.x, r.s) for r in df.collect()) == [(2.5, 3, None), (4.0, None, "text")]
