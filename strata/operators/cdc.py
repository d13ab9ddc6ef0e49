"""Applying a change log (INSERT, UPDATE, DELETE) to keep a table current.

Every change of a key is ordered by (operation_date, operation rank, age,
name) with NULLs first, and the greatest one wins; INSERT and UPDATE both
upsert, DELETE removes.  Because "keep the greatest" is associative and
commutative, applying batches in any order, twice, or after a restart gives
the same state.  Incremental state keeps each key's winning change, deletes
included (tombstones), so a late, older change can never bring a deleted key
back.

The reduction is a ``max_by`` aggregate: Spark combines it map-side, so a key
with a huge change history is reduced per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
STATE_COLUMNS = ["id", "name", "age", "operation", "operation_date"]


def normalized_operation(c: Column | str = "operation") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def normalize(changes: DataFrame) -> DataFrame:
    """Valid changes only, with the operation trimmed and upper-cased."""
    return changes.withColumn("operation", normalized_operation()).where(
        F.col("operation").isin(OPERATIONS)
    )


def _rank(op: Column) -> Column:
    return F.when(op == "INSERT", 0).when(op == "UPDATE", 1).otherwise(2)


def sequence_key() -> Column:
    """Total order of a key's changes; struct comparison puts NULLs first."""
    return F.struct(
        F.col("operation_date"), _rank(F.col("operation")).alias("op_rank"), F.col("age"), F.col("name")
    )


def reduce_changes(changes: DataFrame) -> DataFrame:
    """One row per id: its winning change (tombstones kept)."""
    return (
        changes.select(*STATE_COLUMNS)
        .groupBy("id")
        .agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), sequence_key()).alias("w"))
        .select("id", "w.*")
    )


def current_rows(state: DataFrame) -> DataFrame:
    """The visible table: winning changes that are not deletes."""
    return state.where(F.col("operation") != "DELETE").select(
        "id", "name", "age", F.col("operation_date").alias("updated_at")
    )


def apply_snapshot(changes: DataFrame) -> DataFrame:
    """Current rows from a whole change log."""
    return current_rows(reduce_changes(normalize(changes)))


def history(changes: DataFrame) -> DataFrame:
    """Every version of every row with the period it was valid; ``valid_to`` is
    NULL for the current one.

    Of changes at one instant the greatest counts.  A delete ends a version and
    starts none.  The next change is looked up within a day first, and from the
    first change of each later day for a day's last one, so the whole history of
    a key that changes very often never meets in one task.
    """
    versions = normalize(changes).groupBy("id", "operation_date").agg(
        F.max_by(F.struct("name", "age", "operation"), sequence_key()).alias("w")
    ).withColumn("day", F.to_date("operation_date"))
    days = versions.groupBy("id", "day").agg(F.min("operation_date").alias("first_change"))
    following = days.withColumn("next_day_change", F.lead("first_change").over(Window.partitionBy("id").orderBy("day")))
    same_day = F.lead("operation_date").over(Window.partitionBy("id", "day").orderBy("operation_date"))
    return (
        versions.withColumn("same_day_change", same_day)
        .join(following.drop("first_change"), ["id", "day"])
        .where("w.operation != 'DELETE'")
        .select("id", "w.name", "w.age", F.col("operation_date").alias("valid_from"),
                F.coalesce("same_day_change", "next_day_change").alias("valid_to"))
    )


def merge_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New state after one batch of raw changes."""
    new = normalize(batch).select(*STATE_COLUMNS)
    return reduce_changes(new if state is None else state.select(*STATE_COLUMNS).unionByName(new))


def batch_audit(changes: DataFrame, day_one: str = "2024-01-01") -> DataFrame:
    """Per delivered batch: rows, exact repeats, operations, invalid
    operations, late rows and re-deliveries of earlier batches' rows.

    Rows are first collapsed to one row per distinct (change, batch) with its
    multiplicity; the earliest batch of each distinct change comes from a
    window over those few rows, never over the raw log.
    """
    change_cols = ["id", "name", "age", "operation", "operation_date"]
    per = changes.groupBy(*change_cols, "batch_id").agg(F.count(F.lit(1)).alias("c"))
    first_batch = F.min("batch_id").over(Window.partitionBy(*change_cols))
    per = per.withColumn("_first", first_batch)
    op = normalized_operation()
    day = F.datediff(F.to_date("operation_date"), F.to_date(F.lit(day_one))) + 1
    c = F.col("c")
    return per.groupBy("batch_id").agg(
        F.sum(c).alias("rows"),
        F.sum(c - 1).alias("repeated_rows"),
        F.sum(F.when(op == "INSERT", c).otherwise(0)).alias("inserts"),
        F.sum(F.when(op == "UPDATE", c).otherwise(0)).alias("updates"),
        F.sum(F.when(op == "DELETE", c).otherwise(0)).alias("deletes"),
        F.sum(F.when(~F.coalesce(op.isin(OPERATIONS), F.lit(False)), c).otherwise(0)).alias("invalid_ops"),
        F.sum(F.when(F.col("batch_id") > day, c).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("batch_id") > F.col("_first"), c).otherwise(0)).alias("redelivered_rows"),
    ).select(
        "batch_id", *[F.col(x).cast("bigint").alias(x) for x in
                      ["rows", "repeated_rows", "inserts", "updates", "deletes", "invalid_ops",
                       "late_rows", "redelivered_rows"]]
    )


def orphan_changes(changes: DataFrame) -> DataFrame:
    """UPDATE and DELETE changes with no INSERT of the same id at or before
    their time, with the number of batches that delivered each."""
    valid = normalize(changes)
    first_insert = valid.where(F.col("operation") == "INSERT").groupBy("id").agg(
        F.min("operation_date").alias("_first_insert")
    )
    later = valid.where(F.col("operation").isin("UPDATE", "DELETE"))
    return (
        later.join(first_insert, "id", "left")
        .where(F.col("_first_insert").isNull() | (F.col("_first_insert") > F.col("operation_date")))
        .groupBy("id", "operation", "operation_date")
        .agg(F.count_distinct("batch_id").alias("batches"))
    )
