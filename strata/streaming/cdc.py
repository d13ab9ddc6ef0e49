"""Incremental change application: a stream of change batches merged into a
versioned replica.

The replica is cut into buckets by a hash of the key.  A batch merges its changes
with the stored rows of the buckets it touches (see ``strata.operators.cdc``) and
writes those buckets to a new folder.  A bucket that would grow beyond its size is
split in two, or more, as it is written, so buckets stay small however large the
replica becomes, and a batch of few keys rewrites few rows.

A small version file lists the current buckets with their folders; writing it
publishes the batch.  Nothing is replaced in place: after a crash before that, the
last version still stands and the batch is merged again.  Merging a batch twice
changes nothing.  Older versions stay readable until their files expire in the storage.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import cdc
from strata.session import stored
from strata.sources.files import list_files, read_text, write_text

STATE_SCHEMA = "id bigint, name string, age int, operation string, operation_date timestamp"
#: About the most keys in a bucket; one task merges and writes a bucket.
BUCKET_KEYS = 1_000_000
#: All keys: no bit of the hash is looked at.
_WHOLE = "bits0_0"


def versions(spark: SparkSession, state_root: str) -> list[str]:
    """Names of the published versions, oldest first."""
    return [name for name in list_files(spark, f"{state_root}/versions") if name.endswith(".json")]


def current_version(spark: SparkSession, state_root: str) -> tuple[int, dict]:
    """Number and content of the newest version.

    ``buckets`` holds each bucket's folder (none while it is empty) and number of keys.
    """
    published = versions(spark, state_root)
    if not published:
        return -1, {"buckets": {_WHOLE: [None, 0]}}
    return int(published[-1].removesuffix(".json")), json.loads(read_text(spark, f"{state_root}/versions/{published[-1]}"))


def _bits(bucket: str) -> tuple[int, int]:
    """How many bits of the hash decide on a bucket, and their value."""
    bits, value = bucket.removeprefix("bits").split("_")
    return int(bits), int(value)


def _split(bucket: str, keys: int, most: int) -> list[str]:
    """The buckets that replace one with ``keys`` keys: itself, or parts with more bits."""
    bits, value = _bits(bucket)
    more = max(0, math.ceil(math.log2(max(1, keys) / most)))
    return [f"bits{bits + more}_{value + (part << bits)}" for part in range(1 << more)]


def _bucket(bits: int) -> Column:
    return F.concat(F.lit(f"bits{bits}_"), F.pmod(F.xxhash64("id"), F.lit(1 << bits)).cast("string"))


def in_buckets(rows: DataFrame, buckets: Iterable[str]) -> DataFrame:
    """Add the ``bucket`` of each row; rows that belong to none of ``buckets`` are left out."""
    names = sorted(buckets)
    # Buckets differ in their bits only where some were split and others not yet.
    candidates = F.array(*[_bucket(bits) for bits in sorted({_bits(name)[0] for name in names})])
    known = rows.sparkSession.createDataFrame([(name,) for name in names], "bucket string")
    return rows.withColumn("bucket", F.explode(candidates)).join(known, "bucket", "left_semi")


def read_buckets(spark: SparkSession, state_root: str, version: dict, buckets: Iterable[str]) -> DataFrame:
    """The stored changes, one for each key, of some buckets."""
    folders = {bucket: version["buckets"][bucket][0] for bucket in buckets}
    paths = [f"{state_root}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items() if folder]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def touched_buckets(changes: DataFrame, version: dict) -> dict[str, int]:
    """Buckets that valid changes belong to, with the number of keys that change."""
    keys = cdc.normalize(changes).select("id").distinct()
    return {r["bucket"]: r["count"] for r in in_buckets(keys, version["buckets"]).groupBy("bucket").count().collect()}


def publish(changes: DataFrame, state_root: str, number: int, version: dict, bucket_keys: int = BUCKET_KEYS) -> None:
    """Merge changes into the buckets they touch and write version ``number``."""
    spark = changes.sparkSession
    touched = touched_buckets(changes, version)
    if touched:
        buckets = version["buckets"]
        merged = cdc.merge_batch(read_buckets(spark, state_root, version, touched), changes)
        parts = [part for bucket, keys in touched.items() for part in _split(bucket, buckets[bucket][1] + keys, bucket_keys)]
        folder = uuid.uuid4().hex
        in_buckets(merged, parts).repartition("bucket").write.partitionBy("bucket").parquet(f"{state_root}/data/{folder}")
        written = {r["bucket"]: r["count"] for r in spark.read.parquet(f"{state_root}/data/{folder}").groupBy("bucket").count().collect()}
        kept = {bucket: where for bucket, where in buckets.items() if bucket not in touched}
        version = version | {"buckets": kept | {part: [folder if part in written else None, written.get(part, 0)] for part in parts}}
    write_text(spark, f"{state_root}/versions/{number:012d}.json", json.dumps(version))


def _merge(changes: DataFrame, state_root: str, bucket_keys: int) -> None:
    number, version = current_version(changes.sparkSession, state_root)
    if "copied_at" in version:
        changes = changes.where(F.col("operation_date") >= F.timestamp_micros(F.lit(version["copied_at"])))
    publish(changes, state_root, number + 1, version, bucket_keys)


def seed(table: DataFrame, state_root: str, bucket_keys: int = BUCKET_KEYS, copied_at: datetime | None = None) -> None:
    """Start a replica from a copied table ``(id, name, age, updated_at)``.

    Later changes apply on top; changes older than a row's ``updated_at`` do not.
    A source that does not know its rows' change times has no ``updated_at``: then
    ``copied_at`` says when the copy was taken, and changes from before that time
    are ignored, also those of rows deleted by then.  A replica that exists
    already is left as it is, so a restarted job may call this again.
    """
    number, version = current_version(table.sparkSession, state_root)
    if number >= 0:
        return
    if copied_at is not None:
        version["copied_at"] = int(copied_at.timestamp()) * 1_000_000 + copied_at.microsecond
    changed = F.col("updated_at") if "updated_at" in table.columns else F.lit(None).cast("timestamp")
    rows = table.select("id", "name", "age", F.lit("INSERT").alias("operation"), changed.alias("operation_date"))
    publish(stored(rows, "copied-table"), state_root, 0, version, bucket_keys)


def replica(spark: SparkSession, state_root: str) -> DataFrame:
    """The current rows of the replica's newest version."""
    version = current_version(spark, state_root)[1]
    return cdc.current_rows(read_buckets(spark, state_root, version, version["buckets"]))


def start_merge(changes: DataFrame, state_root: str, checkpoint: str,
                available_now: bool = True, bucket_keys: int = BUCKET_KEYS) -> StreamingQuery:
    """Start merging a streaming change log into the replica under ``state_root``.

    A version costs about as much for several small batches as for one: let the
    stream take many files at a time.
    """
    writer = changes.writeStream.foreachBatch(lambda batch, _: _merge(batch, state_root, bucket_keys)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
