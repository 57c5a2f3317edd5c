"""Prepare the documents table as training data: five stages, each stored before the next reads it.

Rows are judged by their own texts, also where they share an id or have none;
repeated rows count as exact duplicates.  Null and empty texts have no language
and go in the first stage, as do all texts if no labelled document shows what a
language looks like.  An empty table stays empty, and further columns are kept
up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontaminate, exact_dedup, language, simhash
from tripflow.llm.batches import only_ids
from tripflow.session import ensure_checkpoint_dir, run_id, work_root
from tripflow.sources.tables import read_data_table


_ROW = "_row"


def _with_keys(docs: DataFrame) -> DataFrame:
    """Give rows a key of id and text, in order of ids with null last."""
    return docs.withColumn(_ROW, F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.md5("text").alias("digest")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled documents show."""
    languages, docs = language.learn_languages(docs.filter(~language.held_out())), _with_keys(docs)
    found = language.identify_languages(docs, languages, id_col=_ROW)
    return only_ids(docs, found.filter(found.lang_pred != language.UNKNOWN), _ROW).drop(_ROW)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each set of equal texts."""
    docs = _with_keys(docs)
    return only_ids(docs, exact_dedup.exact_duplicates(docs, id_col=_ROW).filter("kept"), _ROW).dropDuplicates([_ROW]).drop(_ROW)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows that share an id stay or go together."""
    return only_ids(docs, simhash.near_duplicates(docs).filter("doc_id <=> component_id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    docs = _with_keys(docs)
    found = decontaminate.find_items(docs, read_data_table(spark, sf_dir, "benchmark"), id_col=_ROW)
    return only_ids(docs, found.filter("size(hits) = 0"), _ROW).drop(_ROW)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ensure_checkpoint_dir(spark)
    # In one task, both steps would run a Python worker each, and both workers would stay in memory.
    return bpe.decode_ids(bpe.encode_texts(docs, vocabulary).checkpoint(), vocabulary)


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_duplicates),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{work_root(spark)}/corpus-{run_id()}"
    docs = read_data_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
