"""Change-data jobs over the people change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cdc
from strata.session import read_table
from strata.plans.sql import typed


def cdc_apply_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current people table from the whole change log."""
    return cdc.apply_snapshot(read_table(spark, sf_dir, "person_changes"))


def cdc_batch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered batch: operations, repeats, invalid, late and re-delivered rows."""
    return cdc.batch_audit(read_table(spark, sf_dir, "person_changes"))


def cdc_orphan_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Updates and deletes of ids with no earlier insert."""
    return cdc.orphan_changes(read_table(spark, sf_dir, "person_changes"))


def person_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every person with its period, for lookups as of a past time."""
    return cdc.history(read_table(spark, sf_dir, "person_changes"))


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

VALID_SQL = """
SELECT id, name, age, upper(trim(operation)) AS op, operation_date, batch_id FROM person_changes
WHERE upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE')
"""

SNAPSHOT_SQL = f"""
WITH v AS ({VALID_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY operation_date DESC,
        CASE op WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END DESC,
        age DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM v)
SELECT id, name, age, operation_date FROM r WHERE rn = 1 AND op <> 'DELETE'
"""

AUDIT_SQL = """
WITH p AS (
  SELECT *, min(batch_id) OVER (PARTITION BY id, name, age, operation, operation_date) AS first_batch
  FROM person_changes),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM person_changes) GROUP BY 1)
SELECT p.batch_id, count(*), count(*) - any_value(d.distinct_rows),
  count(*) FILTER (WHERE upper(trim(operation)) = 'INSERT'),
  count(*) FILTER (WHERE upper(trim(operation)) = 'UPDATE'),
  count(*) FILTER (WHERE upper(trim(operation)) = 'DELETE'),
  count(*) FILTER (WHERE operation IS NULL OR upper(trim(operation)) NOT IN ('INSERT', 'UPDATE', 'DELETE')),
  count(*) FILTER (WHERE p.batch_id > date_diff('day', DATE '2024-01-01', CAST(operation_date AS DATE)) + 1),
  count(*) FILTER (WHERE p.batch_id > first_batch)
FROM p JOIN d ON p.batch_id = d.batch_id GROUP BY p.batch_id
"""

ORPHANS_SQL = f"""
WITH v AS ({VALID_SQL})
SELECT id, op, operation_date, count(DISTINCT batch_id) FROM v u
WHERE op IN ('UPDATE', 'DELETE')
  AND NOT EXISTS (SELECT 1 FROM v i WHERE i.id = u.id AND i.op = 'INSERT' AND i.operation_date <= u.operation_date)
GROUP BY id, op, operation_date
"""

HISTORY_SQL = f"""
WITH v AS ({VALID_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id, operation_date ORDER BY
        CASE op WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END DESC,
        age DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM v),
n AS (SELECT *, lead(operation_date) OVER (PARTITION BY id ORDER BY operation_date) AS valid_to FROM r WHERE rn = 1)
SELECT id, name, age, operation_date, valid_to FROM n WHERE op <> 'DELETE'
"""

# Each statement above named and typed as its job returns the rows.
SNAPSHOT_SQL = typed(
    SNAPSHOT_SQL,
    "id bigint, name string, age int, updated_at timestamp",
)
AUDIT_SQL = typed(
    AUDIT_SQL,
    "batch_id int, rows bigint, repeated_rows bigint, inserts bigint, updates bigint, deletes bigint, invalid_ops bigint, late_rows bigint, redelivered_rows bigint",
)
ORPHANS_SQL = typed(
    ORPHANS_SQL,
    "id bigint, operation string, operation_date timestamp, batches bigint",
)
HISTORY_SQL = typed(
    HISTORY_SQL,
    "id bigint, name string, age int, valid_from timestamp, valid_to timestamp",
)
