"""Following a source that sends full exports of a table and no change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import stored
from strata.sources.csv_files import read_csv_files
from strata.sources.tables import Lake


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The greatest row of each key; exports should hold one, copies change nothing."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max(F.struct(*others)).alias("row"))


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """``(key, operation, changed_columns)`` for each key that differs between two states of a table.

    Values are compared exactly, and NULL equals NULL.  ``changed_columns`` is sorted;
    it is empty where a row was inserted or deleted.
    """
    both = one_per_key(old, key).withColumnRenamed("row", "old").join(one_per_key(new.select(old.columns), key).withColumnRenamed("row", "new"), key, "full")
    differs = lambda c: F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c))
    found = F.array_compact(F.array(*[differs(c) for c in sorted(old.columns) if c != key]))
    compared = both.select(key, F.col("old").isNull().alias("added"), F.col("new").isNull().alias("gone"), found.alias("found"))
    operation = F.when(F.col("added"), "INSERT").when(F.col("gone"), "DELETE").when(F.size("found") > 0, "UPDATE")
    changed = F.when(F.col("added") | F.col("gone"), F.array().cast("array<string>")).otherwise(F.col("found"))
    return compared.select(key, operation.alias("operation"), changed.alias("changed_columns")).where("operation IS NOT NULL")


def follow_export(spark: SparkSession, export: str, lake: Lake, table: str, schema: StructType, key: str = "id") -> DataFrame:
    """Bring ``table`` up to date with a full CSV export and return what changed.

    The export may be one file of any size, with its columns in any order.  The table
    is created by the first export.
    """
    new = stored(read_csv_files(spark, export, schema).select(schema.names), "export")
    old = lake.read(table) if lake.exists(table) else spark.createDataFrame([], schema)
    changes = stored(table_changes(old, new, key), "export-changes")
    if not lake.exists(table) or not changes.isEmpty():
        lake.overwrite(new, table)
    return changes
