"""Prepare a corpus for training: five stages, each a table of documents.

Each stage takes ``(spark, docs, tables)`` and decides on everything that the
stages before it kept.  ``tables`` is the folder that holds ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, languages, mixing, near_duplicates, resharding
from strata.llm.store import keep
from strata.session import read_table, run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``; usually a small part of them is."""
    return docs.join(keep(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters."""
    found = languages.label_languages(docs, languages.train(docs))
    return _without(docs, found.where(F.col("lang_pred") == languages.UNKNOWN))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose texts share 80 % or more of their shingles."""
    return _without(docs, near_duplicates.near_duplicates(docs, percent=80).where("NOT kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return _without(docs, decontamination.contamination(docs, read_table(spark, tables, "benchmark")).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mix sources to their target weights; a document taken twice is in the result twice."""
    copies = keep(mixing.mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")), "copies").hint("shuffle_hash")
    taken = docs.join(copies.toDF("taken_id", "copies"), F.col("doc_id") == F.col("taken_id"))
    return taken.withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("copies")))).select([docs[c] for c in docs.columns])


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents to shards of equal size; the stored rows, with their shard and slot."""
    return resharding.write_shards(resharding.reshard(docs, whole_rows=True), run_dir(spark, "corpus-shards"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written before the next one starts."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables), f"corpus-{name}")
    # The last stage has written its result itself.
    return STAGES[-1][1](spark, docs, tables)
