"""Checking people delivered as files against the change log of the same source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc, csv
from strata.plans import changes, ingest
from strata.plans.sql import typed
from strata.session import read_table
from strata.sources.landing import with_headers


def compare_with_history(people: DataFrame, history: DataFrame) -> DataFrame:
    """Each delivered row next to the version of its id that was valid when it arrived.

    ``log_state`` is 'present', 'deleted' where all versions had ended by then, or
    'unknown'.  At most one version is valid at a time, so rows never multiply.
    """
    versions = history.select("id", F.struct("name", "age").alias("log"), "valid_from", "valid_to")
    valid = (F.col("valid_from") <= F.col("arrived_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("arrived_at")))
    known = history.groupBy("id").agg(F.min("valid_from").alias("known_from"))
    rows = people.alias("p").join(versions.alias("v"), (F.col("p.id") == F.col("v.id")) & valid, "left").select("p.*", "log").join(known, "id", "left")
    there = F.col("log").isNotNull()
    same = lambda c: F.when(there, F.col(c).eqNullSafe(F.col(f"log.{c}")))
    state = F.when(there, "present").when(F.col("known_from") <= F.col("arrived_at"), "deleted").otherwise("unknown")
    return rows.select(
        "file_name", "line_no", "id", state.alias("log_state"), "name", "age", F.col("log.name").alias("log_name"), F.col("log.age").alias("log_age"),
        same("name").alias("same_name"), same("age").alias("same_age"),
    )


def people_feed_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every person in the CSV drops against the change log as it stood when the file arrived."""
    people = csv.parse_people(with_headers(read_table(spark, sf_dir, "drop_lines"))).where("id IS NOT NULL")
    people = people.select(F.col("source_file").alias("file_name"), "line_no", "arrived_at", "id", "name", "age")
    return compare_with_history(people, cdc.history(read_table(spark, sf_dir, "person_changes")))


# ---------------------------------------------------------------------------
# The same question in plain SQL (DuckDB dialect), used to check the job.

RECONCILED_SQL = typed(f"""
WITH p AS (SELECT * FROM ({ingest.PEOPLE_SQL}) WHERE id IS NOT NULL), h AS ({changes.HISTORY_SQL}),
k AS (SELECT id, min(valid_from) AS known_from FROM h GROUP BY id)
SELECT p.source_file, p.line_no, p.id,
  CASE WHEN h.id IS NOT NULL THEN 'present' WHEN known_from <= p.arrived_at THEN 'deleted' ELSE 'unknown' END,
  p.name, p.age, h.name, h.age,
  CASE WHEN h.id IS NOT NULL THEN p.name IS NOT DISTINCT FROM h.name END, CASE WHEN h.id IS NOT NULL THEN p.age IS NOT DISTINCT FROM h.age END
FROM p LEFT JOIN h ON h.id = p.id AND h.valid_from <= p.arrived_at AND (h.valid_to IS NULL OR h.valid_to > p.arrived_at)
LEFT JOIN k ON k.id = p.id
""", "file_name string, line_no int, id bigint, log_state string, name string, age int, log_name string, log_age int, same_name boolean, same_age boolean")
