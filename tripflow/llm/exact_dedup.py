"""Exact deduplication: one row of each set of equal texts stays.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import text_or_empty
from tripflow.sources.tables import read_data_table

#: White-space runs other than a single space, the only ones that one space has to replace.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: The result of exact_duplicates, for tables with doc_id, text and unique ids.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM normal
"""


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """For every row of ``docs``: which row of its set of equal texts stays.

    Returns the id, ``keep_id`` (the smallest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``, and no other column of
    ``docs``.

    Rows are grouped by the 128-bit ``content_hash`` together with the text
    itself, so the grouping compares bytes and two texts that share a hash stay
    apart.  Copies collapse within each task before the shuffle: a text that
    fills a third of the table arrives as one row per task.  The second join
    moves only ids and digests.

    Null and empty texts are equal to each other.  Rows repeated under one id
    all carry the same verdict.  A null id is kept only if all ids of its set
    are null.  An empty table gives an empty result.
    """
    body = F.regexp_replace(text_or_empty(text_col), _UNEVEN_SPACE, " ")
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body")).select(
        "id", "body", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("sha"))
    texts = rows.groupBy("hash", "sha", "body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.drop("body").join(texts.drop("body"), ["hash", "sha"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the whole documents table, one row per document."""
    return exact_duplicates(read_data_table(spark, data_dir, "documents"))
