"""Incremental CSV ingestion with a stored, evolving schema.

New files under the landing folder are read once each (the stream's
checkpoint remembers them).  Each micro-batch looks at the header names of
its files, adds names not seen before to the stored schema (small versioned JSON
lists kept beside the checkpoint), and writes its rows with every stored column to
``batch_id=N`` under the target folder; a retried batch rewrites its own
folder.  Readers merge the Parquet schemas, so rows written before a column
existed read NULL in it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import csv
from strata.sources.files import list_files, read_text, write_text
from strata.sources.landing import landing_line_stream, numbered

DERIVED = ["age_plus_id", "source_file", "processed_at"]


def schema_dir(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/_stored_schema"


def _versions(spark: SparkSession, checkpoint: str) -> list[str]:
    return [f for f in list_files(spark, schema_dir(checkpoint)) if f.startswith("v") and f.endswith(".json")]


def stored_columns(spark: SparkSession, checkpoint: str) -> list[str]:
    """The newest stored schema (each change is written as a new version)."""
    versions = _versions(spark, checkpoint)
    if not versions:
        return []
    return json.loads(read_text(spark, f"{schema_dir(checkpoint)}/{versions[-1]}"))


def store_columns(spark: SparkSession, checkpoint: str, columns: list[str]) -> None:
    n = len(_versions(spark, checkpoint)) + 1
    write_text(spark, f"{schema_dir(checkpoint)}/v{n:06d}.json", json.dumps(columns))


def ingest_batch(target: str, checkpoint: str, clock: Column | None = None):
    """``foreachBatch`` function: evolve the stored schema, append the rows."""

    def run(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = numbered(lines).cache()
        seen = [r[0] for r in lines.where(F.col("line_no") == 1)
                .select(F.explode(csv.header_names(F.col("header")))).distinct().collect()]
        known = stored_columns(spark, checkpoint)
        added = sorted(n for n in seen if n and n not in known)
        if added:
            known = known + added
            store_columns(spark, checkpoint, known)
        extra = [n for n in known if n not in csv.PEOPLE_COLUMNS]
        rows = csv.parse_people(lines, clock, extra=extra)
        typed = [n for n in csv.PEOPLE_COLUMNS if n in known]
        rows.select(*typed, *extra, *DERIVED).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        lines.unpersist()

    return run


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 clock: Column | None = None, max_files: int | None = None) -> StreamingQuery:
    """Ingest every file landed since the last run, then stop."""
    lines = landing_line_stream(spark, landing, max_files)
    return (
        lines.writeStream.foreachBatch(ingest_batch(target, checkpoint, clock))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The target table with its merged schema, projected to ``columns``
    (a column no file ever had reads NULL)."""
    df = spark.read.option("mergeSchema", "true").parquet(target)
    types = {"id": "bigint", "name": "string", "age": "int", "is_valid": "boolean", "note": "string",
             "age_plus_id": "bigint", "source_file": "string", "processed_at": "timestamp"}
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in columns
    ])
