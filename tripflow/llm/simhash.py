"""Near-duplicate detection with SimHash fingerprints and covering bit masks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches
from tripflow.llm.components import connected_components
from tripflow.session import ensure_checkpoint_dir
from tripflow.sources.tables import read_data_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints that share a bucket are compared in pairs up to this many; larger buckets take halfway points.
PAIRED_BUCKET = 200

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTE_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text: a bit is set if over half of the shingle hashes set it.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle is one shingle; a text without words has
    fingerprint zero.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    # Each shift leaves one bit in each of the eight bytes, which then count up to 255 hashes without carry.
    rows = np.concatenate([hashes, np.zeros(-len(hashes) % 255, dtype="<u8")]).reshape(-1, 255)
    counts = np.stack([((rows >> np.uint64(k)) & _BYTE_LANES).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
                       for k in range(8)], axis=1)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and the fingerprint ``print`` (as a signed long) of every row."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        return {"id": batch.column("id"), "print": prints.view(np.int64)}

    return map_batches(docs, step, f"id {docs.schema['id'].dataType.simpleString()}, print long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` or fewer bits are all left out by at least one mask.

    Every bit position gets a non-zero code of ``radius + 1`` bits, and there is
    one mask for each non-zero vector of that length; the mask holds the
    positions whose code is not orthogonal to the vector.  ``radius`` codes never
    span the whole space, so some vector is orthogonal to all of them
    (Pagh, "CoveringLSH", 2016).  Two fingerprints within the radius therefore
    agree on all bits of some mask.
    """
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & vector).bit_count() % 2)
            for vector in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _halfway_flips(masks: list[int], radius: int) -> list[tuple[int, int]]:
    """(table, flip) for every set of at most half the radius of the bits outside the table's mask."""
    flips = []
    for table, mask in enumerate(masks):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        reached = {0}
        for _ in range(radius // 2):
            reached |= {known ^ bit for known in reached for bit in free}
        flips += [(table, _signed(flip)) for flip in sorted(reached)]
    return flips


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints of column ``print`` within ``radius`` bits.

    Each fingerprint goes to one bucket per mask.  Buckets of up to
    ``paired_bucket`` fingerprints are compared in pairs.  A larger bucket would
    give too many pairs, so there every fingerprint names all points up to half
    the radius away, and those that share a point are linked to the smallest of
    them: two fingerprints are within the radius, which must be even, exactly if
    such a point exists.

    Buckets and points grow with the table, so their joins are sort-merge joins
    whatever size Spark expects: a broadcast would pass through the driver.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    spark = prints.sparkSession
    masks = covering_masks(radius)
    keys = F.array(*(F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks))
    buckets = prints.select("print", F.posexplode(keys).alias("table", "key"))
    shared = buckets.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = buckets.join(shared.hint("merge"), ["table", "key"]).checkpoint()

    small = crowded.filter(F.col("size") <= paired_bucket)
    other = small.select("table", "key", F.col("print").alias("other"))
    pairs = small.join(other.hint("merge"), ["table", "key"]).filter(
        (F.col("print") > F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= radius))

    # Spark reads an Arrow table without Python workers, which would stay in memory beside the heap.
    tables, flips = zip(*_halfway_flips(masks, radius))
    flips = spark.createDataFrame(pa.table({"table": pa.array(tables, pa.int32()), "flip": pa.array(flips, pa.int64())}))
    points = crowded.filter(F.col("size") > paired_bucket).join(F.broadcast(flips), "table").select(
        "table", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("point"))
    least = points.groupBy("table", "point").agg(F.min("print").alias("other"))
    met = points.join(least.hint("merge"), ["table", "point"]).filter("print != other")
    return pairs.select(F.col("print").alias("a"), F.col("other").alias("b")).unionByName(
        met.select(F.col("print").alias("a"), F.col("other").alias("b"))).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
    paired_bucket: int = PAIRED_BUCKET,
) -> DataFrame:
    """Group near-duplicate texts: id, ``fingerprint`` as 16 hex digits, ``component_id``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits,
    and ``component_id`` is the smallest id that a chain of links reaches.  Equal
    fingerprints are handled as one, so a text that fills a third of the table
    costs one row in the search.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows repeated under one id each get a row.  A null id is a component's id only
    if all its ids are null.  Other columns are not returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    linked = connected_components(near_links(prints.select("print"), radius, paired_bucket)).withColumnRenamed("node", "print")
    # As in near_links, no side of these joins stays small enough to broadcast.
    groups = prints.join(linked.hint("merge"), "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    named = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(named.hint("merge"), "root").select("print", "component_id").hint("merge"), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, one row per document."""
    return near_duplicates(read_data_table(spark, data_dir, "documents"))
