"""Jobs that generate repeatable stand-in tables shaped like landed tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import run_dir, table_path
from strata.sources import synthetic
from strata.sources.tables import Lake
from strata.streaming.synthetic import synthetic_stream

SEED = 7


def stand_in_schema(spark: SparkSession, sf_dir: str, table: str, id_type: str = "int") -> T.StructType:
    """The column names and types of a landed table (read from its footer
    only), with ``id`` in the type the generator declares."""
    fields = spark.read.parquet(table_path(sf_dir, table)).schema.fields
    return T.StructType([
        T.StructField(f.name, T._parse_datatype_string(id_type) if f.name == "id" else f.dataType)
        for f in fields
    ])


def synthetic_batch_rows(spark: SparkSession, sf_dir: str, num_rows: int = 100, seed: int = SEED) -> DataFrame:
    """``num_rows`` stand-in rows with the columns of fake_rows."""
    return synthetic.synthetic_rows(spark, stand_in_schema(spark, sf_dir, "fake_rows"), num_rows, seed)


def run_stream_to_sink(stream: DataFrame, sink: str, checkpoint: str,
                       stop_after_batches: int | None = None, wait_s: float = 300.0):
    """Append a stream to Parquet files; stop after ``stop_after_batches``
    non-empty micro-batches (a deliberate interruption), else drain
    everything available."""
    q = (stream.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append").start())
    try:
        if stop_after_batches is None:
            q.processAllAvailable()
        else:
            deadline = time.monotonic() + wait_s
            while q.isActive and time.monotonic() < deadline and sum(
                    1 for p in q.recentProgress if p["numInputRows"] > 0) < stop_after_batches:
                time.sleep(0.05)
        if q.exception() is not None:
            raise q.exception()
    finally:
        q.stop()


def synthetic_stream_rows(spark: SparkSession, sf_dir: str, num_rows: int = 10, max_rows: int = 1000,
                          seed: int = SEED) -> DataFrame:
    """Stream stand-in rows for fake_rows into a sink, stopping midway and
    restarting from the checkpoint; all rows in the sink."""
    schema = stand_in_schema(spark, sf_dir, "fake_rows")
    root = run_dir(spark, "synthetic_stream")
    sink, ckpt = f"{root}/sink", f"{root}/checkpoint"
    run_stream_to_sink(synthetic_stream(spark, schema, num_rows, max_rows, seed), sink, ckpt,
                       stop_after_batches=max(1, max_rows // num_rows // 2))
    run_stream_to_sink(synthetic_stream(spark, schema, num_rows, max_rows, seed), sink, ckpt)
    return spark.read.schema(schema).parquet(sink)


def synthetic_people(spark: SparkSession, sf_dir: str, n: int = 10000, seed: int = SEED,
                     as_of: str = "2024-06-30") -> DataFrame:
    """A stand-in for pii_people with its twelve columns, written with overwrite."""
    people = synthetic.synthetic_people(spark, n, seed, as_of)
    wanted = stand_in_schema(spark, sf_dir, "pii_people", id_type="bigint")
    people = people.select(*[people[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])
    lake = Lake.for_job(spark, "synthetic_people")
    lake.overwrite(people, "pii_people")
    return lake.read("pii_people")
