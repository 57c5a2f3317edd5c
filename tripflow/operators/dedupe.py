"""Re-sent landing files: the same body delivered again under another path.

Bodies are compared through their SHA-256 digest and byte length, so the
shuffle carries a few dozen bytes per file instead of whole bodies.  The first
file of each group (earliest ``landed_at``, then smallest path) comes from a
grouped ``min`` with a partial aggregate, which stays cheap when one body is
re-sent very many times; the files are then matched to their group's first
file with an equi-join on the digest, which adaptive execution splits if one
group is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import ensure_checkpoint_dir


# Reference SQL over ``landing_files``, used to test the plan.
RESENT_FILES_SQL = """
SELECT path, first_path FROM (
  SELECT path, FIRST_VALUE(path) OVER (PARTITION BY body ORDER BY landed_at, path) AS first_path
  FROM landing_files)
WHERE path <> first_path
"""


def body_digest(files: DataFrame, kind: Column | None = None) -> DataFrame:
    """``(path, landed_at, digest)`` where equal digests mean byte-identical bodies, of files of one ``kind`` if given."""
    digest = F.concat_ws(":", F.sha2(F.col("body"), 256), F.octet_length("body").cast("string"), *([] if kind is None else [kind]))
    return files.select("path", "landed_at", digest.alias("digest"))


def resent_files(files: DataFrame, kind: Column | None = None) -> DataFrame:
    """``(path, first_path)`` for every file that repeats the body of an earlier file.

    With ``kind``, a text that is never null, only files of the same kind are compared.
    """
    # Hash every body once: the digests (a few dozen bytes per file) are
    # checkpointed to the shared checkpoint folder and both sides of the join
    # read them, instead of scanning and hashing the bodies twice.
    ensure_checkpoint_dir(files.sparkSession)
    keyed = body_digest(files, kind).checkpoint(eager=True)
    first = keyed.groupBy("digest").agg(
        F.min(F.struct("landed_at", "path")).getField("path").alias("first_path"),
        F.count(F.lit(1)).alias("n_files"),
    ).where(F.col("n_files") > 1)
    return keyed.join(first, "digest").where(F.col("path") != F.col("first_path")).select("path", "first_path")
