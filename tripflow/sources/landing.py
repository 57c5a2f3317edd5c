"""Landing-folder exports: one row per file, ``(path, body, landed_at)``.

Exports arrive as whole files whose suffix names their format.  Each file is
one row, and every step here is an expression over that row (``from_json``,
regular expressions and array functions), so parsing runs in the JVM, in
parallel over files, with no shuffle.  A large file costs one task its own
size and nothing more.

Rules
-----
* Format comes from the last suffix of the file name alone, in any letter
  case: ``.json`` or ``.csv``.  Any other suffix is refused before its body is
  looked at.
* A JSON body must be one top-level array of objects; an empty array gives no
  rows.  JSON Lines, truncated text and a bare object are malformed.  Of a key
  that a record repeats, the last value counts.
* A CSV body has a header row; fields may be double-quoted and then hold
  commas, line breaks and doubled quotes.  LF and CRLF end lines, blank
  lines are skipped and a leading byte-order mark is dropped.  Fields are kept
  as written; an empty field is '' and a field missing from a short row is
  null.  When the header repeats a name the last such field wins.  A file with
  a row longer than its header is malformed; an empty file has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.convert import amount, utc_timestamp, zip_code
from tripflow.sources.tables import spread

# Columns of a trip export, in the order the ingest returns them.
EXPORT_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
    "note",
)

# The schema of typed trip rows produced from landing files.
TRIP_ROW_SCHEMA = (
    "source_path STRING, trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, "
    "tpep_dropoff_datetime TIMESTAMP, trip_distance DOUBLE, fare_amount DOUBLE, "
    "pickup_zip INT, dropoff_zip INT, note STRING"
)

UNSUPPORTED = "unsupported_suffix"
MALFORMED = "malformed"

# One CSV field.  A quote opens a quoted part, which may span lines, only at the
# field's start.  Possessive quantifiers keep the regex engine from backtracking
# or recursing per character on long records.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# One record: fields up to a line end, LF or CRLF.
_CSV_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|$)"
# One field after its separator.  Records get a leading comma so that no match is
# ever empty (the regex engine steps over a character after an empty match).
_CSV_FIELD = f",({_FIELD})"
# The quoted part of a field, and what follows it.
_CSV_QUOTED = r'^"((?:[^"]++|"")*+)"?+([\s\S]*)$'


# Typed view of a JSON export object: fields Spark fills only from JSON numbers.
_JSON_NUMBERS = "trip_id BIGINT, trip_distance DOUBLE, fare_amount DOUBLE, pickup_zip BIGINT, dropoff_zip BIGINT"
# Text view: strings unquoted, any other value as its JSON text, absent or null as null.
_JSON_TEXT = ", ".join(f"{c} STRING" for c in EXPORT_COLUMNS)


# Reference SQL over ``landing_files`` for the suffix decision, used to test it.
FILE_FORMAT_SQL = r"""
SELECT path, fmt, fmt IS NOT NULL AS supported FROM (
  SELECT path,
         CASE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
           WHEN '.json' THEN 'json' WHEN '.csv' THEN 'csv' END AS fmt
  FROM landing_files)
"""


def file_format(path: Column) -> Column:
    """'json' or 'csv' from the last suffix of the file name in any case, else null."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    suffix = F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))
    return F.when(suffix == ".json", F.lit("json")).when(suffix == ".csv", F.lit("csv"))


def classify(files: DataFrame) -> DataFrame:
    """``(path, fmt, supported)`` per file, from the suffix alone."""
    return files.select("path", file_format(F.col("path")).alias("fmt")).select(
        "path", "fmt", F.col("fmt").isNotNull().alias("supported")
    )


# ---------------------------------------------------------------- JSON bodies


def _json_array(body: Column) -> Column:
    """``struct<objects, texts>`` of a body wrapped in an array of its own.

    The wrapped body parses to exactly two arrays, the second one empty, if it is
    one array and nothing else.  ``objects`` is null if an element is no object;
    ``texts`` has the elements as they were written.
    """
    wrapped, strict = F.concat(F.lit("["), body, F.lit(",[]]")), {"allowSingleQuotes": "false"}
    return F.struct(F.from_json(wrapped, "array<array<struct<>>>", strict).alias("objects"),
                    F.from_json(wrapped, "array<array<string>>", strict).alias("texts"))


def _json_objects(parsed: Column) -> Column:
    """The objects of a body parsed by ``_json_array`` as JSON texts, null unless it is one array of objects."""
    objects = parsed["objects"]
    alone = (F.size(objects) == 2) & (F.size(F.get(objects, F.lit(1))) == 0)
    return F.when(alone & F.forall(F.get(objects, F.lit(0)), F.isnotnull), F.get(parsed["texts"], F.lit(0)))


def json_elements(body: Column) -> Column:
    """The objects of a top-level JSON array as JSON texts; null when the body is not one."""
    return _json_objects(_json_array(body))


def json_records(files: DataFrame) -> DataFrame:
    """One row per object of each well-formed JSON export: ``source_path, record``."""
    return spread(files).select(
        F.col("path").alias("source_path"), F.explode(json_elements(F.col("body"))).alias("record")
    )


def json_key_counts(files: DataFrame) -> DataFrame:
    """Per top-level key over all accepted JSON records: ``n_records`` and ``n_non_null``.

    Keys are exploded per record and counted with a partial aggregate, so the
    shuffle carries one row per key per task.
    """
    accepted = files.where(file_format(F.col("path")) == "json")
    cells = json_records(accepted).select(F.from_json("record", "map<string,string>").alias("cells"))
    keys = F.map_keys("cells")
    last = F.filter(F.map_entries("cells"), lambda e, i: F.array_position(F.reverse(keys), e["key"]) + i == F.size(keys))
    pairs = cells.select(F.inline(last).alias("json_key", "value"))
    return pairs.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("value").alias("n_non_null")
    )


def _typed(parsed: DataFrame) -> DataFrame:
    """Typed trip columns from ``n`` (JSON numbers, null for CSV) and ``t`` (texts)."""
    return parsed.select(
        "source_path",
        F.col("n.trip_id").alias("trip_id"),
        utc_timestamp(F.col("t.tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
        utc_timestamp(F.col("t.tpep_dropoff_datetime")).alias("tpep_dropoff_datetime"),
        amount(F.col("t.trip_distance"), F.col("n.trip_distance")).alias("trip_distance"),
        amount(F.col("t.fare_amount"), F.col("n.fare_amount"), currency=True).alias("fare_amount"),
        zip_code(F.col("t.pickup_zip"), F.col("n.pickup_zip")).alias("pickup_zip"),
        zip_code(F.col("t.dropoff_zip"), F.col("n.dropoff_zip")).alias("dropoff_zip"),
        F.col("t.note").alias("note"),
    )


# ----------------------------------------------------------------- CSV bodies


def _unquote(field: Column) -> Column:
    quoted = F.replace(F.regexp_extract(field, _CSV_QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(quoted, F.regexp_extract(field, _CSV_QUOTED, 2))).otherwise(field)


def _fields(record: Column) -> Column:
    separated = F.concat(F.lit(","), record)
    return F.transform(F.regexp_extract_all(separated, F.lit(_CSV_FIELD), F.lit(1)), _unquote)


def _csv_records(body: Column) -> Column:
    """The non-blank records of a CSV body as texts, header first."""
    text = F.regexp_replace(body, r"^\x{FEFF}", "")
    return F.filter(F.regexp_extract_all(text, F.lit(_CSV_RECORD), F.lit(1)), lambda r: r != "")


def _csv_split(records: Column) -> Column:
    """``struct<header, rows>`` from the records of one body."""
    rows = F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))
    return F.struct(
        _fields(F.get(records, 0)).alias("header"),
        F.transform(rows, _fields).alias("rows"),
    )


def csv_table(body: Column) -> Column:
    """A CSV body as ``struct<header: array<string>, rows: array<array<string>>>``."""
    return _csv_split(_csv_records(body))


def _csv_well_formed(table: Column) -> Column:
    width = F.size(table["header"])
    return table["rows"].isNotNull() & ~F.exists(table["rows"], lambda r: F.size(r) > width)


def _field(header: Column, row: Column, name: str) -> Column:
    """The field under ``name``, the last one when the header repeats it; null if absent."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    index = F.size(header) - from_end + F.lit(1)
    return F.when(from_end > 0, F.try_element_at(row, index.cast("int")))


def csv_rows(files: DataFrame) -> DataFrame:
    """One row per data record of each well-formed CSV export, fields as text."""
    tables = spread(files).select(F.col("path").alias("source_path"), csv_table(F.col("body")).alias("t"))
    return _cells(tables.select(
        "source_path",
        F.col("t.header").alias("header"),
        F.explode(F.when(_csv_well_formed(F.col("t")), F.col("t.rows"))).alias("row"),
    ))


def _cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_path", *[_field(F.col("header"), F.col("row"), c).alias(c) for c in EXPORT_COLUMNS]
    )


def read_csv_exports(files: DataFrame) -> DataFrame:
    """Rows of every '.csv' export as text: ``source_path`` and the export columns."""
    return csv_rows(files.where(file_format(F.col("path")) == "csv"))


def _column_type(variant_type: str) -> str:
    """Spark type for a top-level key from its merged variant type.

    Keys whose values disagree (``VARIANT``) or are always null (``VOID``) are
    read as text, like Spark's JSON reader does; nested objects become structs.
    """
    if variant_type in ("VARIANT", "VOID"):
        return "string"
    return variant_type.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")


def as_variants(texts: DataFrame, column: str) -> DataFrame:
    """``texts`` with the JSON of ``column`` as the VARIANT ``v``, in which the last value of a repeated key counts."""
    conf, allowed = texts.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(allowed)
    # Spark reads this setting when it analyses the expression, so it need not outlast this call.
    conf.set(allowed, "true")
    try:
        return texts.withColumn("v", F.parse_json(column))
    finally:
        conf.set(allowed, before)


def read_json_exports(files: DataFrame) -> DataFrame:
    """Rows of every accepted '.json' export with types inferred from the values.

    Each record is parsed as a VARIANT and the type of every top-level key is
    merged across all records with ``schema_of_variant_agg``, a distributed
    aggregate whose result is one short type per key.  Keys a record lacks
    are null.  Columns follow ``source_path`` in key order.
    """
    records = as_variants(json_records(files.where(file_format(F.col("path")) == "json")), "record")
    cells = records.select("source_path", F.col("v").cast("map<string,variant>").alias("cells"))
    types = cells.select(F.explode("cells").alias("key", "value")).groupBy("key").agg(
        F.expr("schema_of_variant_agg(value)").alias("t")).orderBy("key").collect()
    names = {"source_path"}
    columns = []
    for row in types:
        # Column names ignore letter case, so a key that differs from an earlier one only in case gets a number.
        name, number = row.key, 2
        while name.lower() in names:
            name, number = f"{row.key}_{number}", number + 1
        names.add(name.lower())
        columns.append(F.try_variant_get(F.col("cells")[row.key], "$", _column_type(row.t)).alias(name))
    return cells.select("source_path", *columns)


def parse_files(files: DataFrame, left_out: DataFrame | None = None) -> DataFrame:
    """Every landing file with its verdict and parsed content, one row per file, without those whose ``path`` is in ``left_out``.

    Columns: ``path``, ``fmt``, ``reason`` (null when accepted), ``n_rows``
    (records it yields when accepted), ``json`` (its object texts) and ``csv``
    (its header and rows).
    """
    # Each body is scanned once: the first projection runs the JSON parse or
    # the CSV record split, the second reads only their results.  The optimizer
    # keeps the two apart because the first one's results are used many times.
    fmt = file_format(F.col("path"))
    files = spread(files)
    if left_out is not None:
        # Not before they are spread: Spark would run this join once more, only to tell the number of partitions.
        files = files.join(left_out, "path", "left_anti")
    scanned = files.select(
        "path",
        fmt.alias("fmt"),
        F.when(fmt == "json", _json_array(F.col("body"))).alias("elements"),
        F.when(fmt == "csv", _csv_records(F.col("body"))).alias("records"),
    )
    staged = scanned.select(
        "path",
        "fmt",
        _json_objects(F.col("elements")).alias("json"),
        F.when(F.col("records").isNotNull(), _csv_split(F.col("records"))).alias("csv"),
    )
    ok = F.when(F.col("fmt") == "json", F.col("json").isNotNull()).when(
        F.col("fmt") == "csv", _csv_well_formed(F.col("csv"))
    )
    reason = F.when(F.col("fmt").isNull(), F.lit(UNSUPPORTED)).when(~ok, F.lit(MALFORMED))
    n_rows = F.when(F.col("fmt") == "json", F.size("json")).otherwise(F.size("csv.rows"))
    return staged.select("path", "fmt", reason.alias("reason"), F.when(ok, n_rows).cast("bigint").alias("n_rows"), "json", "csv")


# The selections below use explode(when(...)) instead of a filter: a filter on
# the verdict would be pushed below the spread-out repartition together with
# the whole parse, which would then run twice and in the scan's few tasks.


def rejected_files(files: DataFrame) -> DataFrame:
    """``(path, reason)`` for every file the ingest refuses."""
    return rejects_from_parsed(parse_files(files))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """``(path, reason)`` of the refused files in the output of ``parse_files``."""
    return parsed.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(F.struct("path", "reason")))))


def file_counts(files: DataFrame) -> DataFrame:
    """``(path, fmt, n_rows, passed)`` for every accepted file; passed when it yields a row."""
    counted = F.struct("path", "fmt", "n_rows", (F.col("n_rows") >= 1).alias("passed"))
    return parse_files(files).select(F.inline(F.when(F.col("reason").isNull(), F.array(counted))))


def rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Typed trip rows from the output of ``parse_files`` (accepted files only).

    JSON objects and CSV rows are exploded together from one array per file,
    so the landing table is scanned once whatever the mix of formats.  Each
    element holds either a JSON object text or a CSV row; the numbers and
    texts of both then go through the same conversions.
    """
    csv_ok = (F.col("fmt") == "csv") & _csv_well_formed(F.col("csv"))
    elements = F.when(
        F.col("fmt") == "json",
        F.transform("json", lambda r: F.struct(r.alias("record"), F.lit(None).cast("array<string>").alias("row"))),
    ).when(
        csv_ok,
        F.transform("csv.rows", lambda r: F.struct(F.lit(None).cast("string").alias("record"), r.alias("row"))),
    )
    exploded = parsed.select(
        F.col("path").alias("source_path"),
        F.col("csv.header").alias("header"),
        F.inline(elements),
    )
    cells = F.struct(*[_field(F.col("header"), F.col("row"), c).alias(c) for c in EXPORT_COLUMNS])
    return _typed(exploded.select(
        "source_path",
        F.from_json("record", _JSON_NUMBERS).alias("n"),
        F.when(F.col("record").isNotNull(), F.from_json("record", _JSON_TEXT)).otherwise(cells).alias("t"),
    ))


def trip_rows(files: DataFrame) -> DataFrame:
    """Typed trip rows from every accepted landing file, in the source trips' types."""
    return rows_from_parsed(parse_files(files))
