"""Change files that land as CSV, applied to a replica, with a report on every file.

All files that are new since the last run are read together, whatever their number.
What each of them changed follows from one pass over the keys it names: the change
that counted before the file, and the one that counts after it.

The report and the rejected lines belong to the replica's version that holds the
changes, so a run that breaks off leaves no trace and the next one loads its files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import audit_columns
from strata.operators import cdc
from strata.session import stored
from strata.sources.csv_files import read_csv_files
from strata.sources.landing import file_name, qualified
from strata.streaming.cdc import BUCKET_KEYS, STATE_SCHEMA, current_version, publish, read_buckets, touched_buckets

REPORT_SCHEMA = (
    "file_name string, rows bigint, rejected bigint, added bigint, changed bigint, removed bigint, "
    "processed_at timestamp, processed_by string"
)
REJECTED_SCHEMA = f"{STATE_SCHEMA}, file_name string, record_no bigint"


def _parts(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    loads = current_version(spark, root)[1].get("loads", [])
    return spark.read.schema(schema).parquet(*[f"{root}/{kind}/{load}" for load in loads]) if loads else spark.createDataFrame([], schema)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row for each loaded file: its lines, those rejected, the keys it added, changed and removed, when and by whom."""
    return _parts(spark, root, "reports", REPORT_SCHEMA)


def rejected_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose operation is none, with their file and record number, for follow-up."""
    return _parts(spark, root, "rejected", REJECTED_SCHEMA)


def _valid() -> Column:
    return F.coalesce(cdc.normalized_operation().isin(cdc.OPERATIONS), F.lit(False))


def file_effects(changes: DataFrame, state: DataFrame) -> DataFrame:
    """``(file_name, added, changed, removed)``: keys that each file made appear, differ or vanish.

    Files apply in the order of their names, on top of ``state``.
    """
    own = cdc.normalize(changes).groupBy("id", "file_name").agg(F.max(cdc.sequence_key()).alias("change"))
    before = state.join(own.select("id").distinct(), "id", "left_semi").select("id", F.lit(None).cast("string").alias("file_name"), cdc.sequence_key().alias("change"))
    # The stored change has no file name and comes first.
    files = Window.partitionBy("id").orderBy("file_name")
    steps = own.unionByName(before).select(
        "file_name", F.max("change").over(files.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("change").over(files.rowsBetween(Window.unboundedPreceding, 0)).alias("new"),
    ).where("file_name IS NOT NULL")
    there = lambda change: F.coalesce(F.col(f"{change}.op_rank") < 2, F.lit(False))
    same = F.col("old.name").eqNullSafe(F.col("new.name")) & F.col("old.age").eqNullSafe(F.col("new.age"))
    return steps.groupBy("file_name").agg(
        F.count_if(~there("old") & there("new")).alias("added"), F.count_if(there("old") & there("new") & ~same).alias("changed"),
        F.count_if(there("old") & ~there("new")).alias("removed"),
    )


def load_change_files(spark: SparkSession, folder: str, root: str, bucket_keys: int = BUCKET_KEYS) -> int:
    """Apply every CSV file below ``folder`` that is not loaded yet to the replica under ``root``.

    Files have the columns of ``STATE_SCHEMA`` by header name and apply in the order
    of their names.  Returns the number of files loaded.
    """
    number, version = current_version(spark, root)
    there = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    there = there.select("path", file_name(qualified(spark, folder)).alias("file_name"))
    files = stored(there.join(load_report(spark, root), "file_name", "left_anti"), "new-files")
    # Spark's own reader needs the names of the files to read, too.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]) for r in files.select("path").collect()]
    if not paths:
        return 0
    rows = read_csv_files(spark, folder, STATE_SCHEMA, empty_is_null=False, files=paths)
    changes = stored(rows, "change-lines")
    load = uuid.uuid4().hex
    changes.where(~_valid()).select("id", "name", "age", "operation", "operation_date", "file_name", "record_no").write.parquet(f"{root}/rejected/{load}")

    state = read_buckets(spark, root, version, touched_buckets(changes, version))
    lines = changes.groupBy("file_name").agg(F.count("*").alias("rows"), F.count_if(~_valid()).alias("rejected"))
    report = files.select("file_name").join(lines, "file_name", "left").join(file_effects(changes, state), "file_name", "left").fillna(0)
    audit_columns(report).write.parquet(f"{root}/reports/{load}")
    publish(changes, root, number + 1, version | {"loads": [*version.get("loads", []), load]}, bucket_keys)
    return len(paths)
