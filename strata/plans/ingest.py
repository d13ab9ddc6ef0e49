"""CSV landing-folder jobs: batch load, quarantine, header history and the
latest row per person.

The batch load reads a folder of files; the other jobs work on a table of
landed lines ``(file_name, arrived_at, line_no, line)``, one row per physical
line, which is what a landing folder looks like once it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import csv
from strata.session import read_table
from strata.sources.landing import csv_scan, landing_lines, with_headers
from strata.sources.tables import Lake
from strata.plans.sql import typed

OUTPUT_COLUMNS = ["id", "name", "age", "is_valid", "note", "age_plus_id", "source_file", "processed_at"]


def load_folder(spark: SparkSession, folder: str, lake: Lake, table: str = "people",
                clock: Column | None = None) -> int:
    """Read every CSV file under ``folder`` with headers aligned by name,
    overwrite ``table`` and return the loaded row count (counted while
    writing, without a second scan)."""
    obs = Observation("loaded")
    rows = csv.parse_people(landing_lines(spark, folder), clock).select(*OUTPUT_COLUMNS)
    lake.overwrite(rows.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    return int(obs.get["rows"])


def first_load(spark: SparkSession, folder: str, lake: Lake, table: str, schema: str | StructType) -> int:
    """Load the CSV exports under ``folder``, which share one header, into a new
    table and return the loaded row count.  A table that exists is left as it is
    (0 rows loaded), and the folder is not read."""
    if lake.exists(table):
        return 0
    obs = Observation("loaded")
    rows = csv_scan(spark, folder, schema=schema, multi_line=True)
    lake.write_if_absent(rows.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    return int(obs.get["rows"])


def _lines(spark, sf_dir):
    return with_headers(read_table(spark, sf_dir, "drop_lines"))


def csv_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data lines that do not fit their file's header, written to a quarantine table."""
    lake = Lake.for_job(spark, "csv_quarantine")
    lake.overwrite(csv.rejected_lines(_lines(spark, sf_dir)), "rejected_lines")
    return lake.read("rejected_lines")


def csv_header_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct header layout with its files, data lines and arrival span."""
    return csv.header_history(read_table(spark, sf_dir, "drop_lines"))


def people_latest_from_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most recently arrived row of each person over all drops."""
    return csv.latest_per_id(csv.parse_people(_lines(spark, sf_dir)))


def csv_resent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing files that repeat an earlier file's whole content under a new name."""
    return csv.resent_files(read_table(spark, sf_dir, "drop_lines"))


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

def _split_sql(col: str) -> str:
    """Split on commas outside double quotes, then drop the quotes."""
    guarded = (f"array_to_string(list_transform(string_split({col}, '\"'), "
               f"lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '')")
    return f"list_transform(string_split({guarded}, ','), lambda x: replace(x, chr(1), ','))"


_FIELDS = _split_sql("l.line")
_NAMES = f"list_transform({_split_sql('h.line')}, lambda x: lower(trim(x)))"


def _field(name: str) -> str:
    return f"CASE WHEN list_position(names, '{name}') > 0 THEN fields[list_position(names, '{name}')] END"


def _whole(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


LINES_SQL = f"""
SELECT l.*, h.line AS header, {_FIELDS} AS fields, {_NAMES} AS names
FROM drop_lines l LEFT JOIN (SELECT file_name, line FROM drop_lines WHERE line_no = 1) h USING (file_name)
WHERE l.line_no > 1 AND trim(l.line) <> ''
"""

PEOPLE_SQL = f"""
SELECT {_whole(_field('id'))} AS id, {_field('name')} AS name, CAST({_whole(_field('age'))} AS INTEGER) AS age,
  CASE {_field('is_valid')} WHEN 'true' THEN true WHEN 'false' THEN false END AS is_valid,
  nullif({_field('note')}, '') AS note,
  {_whole(_field('age'))} + {_whole(_field('id'))} AS age_plus_id,
  file_name AS source_file, arrived_at, line_no
FROM ({LINES_SQL})
"""

BATCH_INGEST_SQL = f"""
SELECT id, name, age, is_valid, note, age_plus_id, source_file FROM ({PEOPLE_SQL})
"""

REJECTED_SQL = f"""
SELECT file_name, line_no, line, CASE
  WHEN len(fields) <> len(names) THEN 'field_count'
  WHEN {_whole(_field('id'))} IS NULL THEN 'bad_id'
  WHEN coalesce({_field('age')}, '') <> '' AND {_whole(_field('age'))} IS NULL THEN 'bad_age' END AS reason
FROM ({LINES_SQL}) WHERE reason IS NOT NULL
"""

HEADER_HISTORY_SQL = """
WITH f AS (SELECT file_name, max(line) FILTER (WHERE line_no = 1) AS header,
                  count(*) FILTER (WHERE line_no > 1 AND trim(line) <> '') AS data_lines,
                  min(arrived_at) AS arrived
           FROM drop_lines GROUP BY file_name HAVING min(line_no) = 1)
SELECT header, count(*), sum(data_lines), min(arrived), max(arrived) FROM f GROUP BY header
"""

LATEST_SQL = f"""
WITH p AS ({PEOPLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS rn
      FROM p WHERE id IS NOT NULL)
SELECT id, name, age, is_valid, source_file, arrived_at FROM r WHERE rn = 1
"""

RESENT_SQL = """
WITH f AS (SELECT file_name, min(arrived_at) AS arrived_at,
                  string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
           FROM drop_lines GROUP BY file_name),
o AS (SELECT content, arg_min(file_name, (arrived_at, file_name)) AS ofile,
             min(arrived_at) AS oarr, count(*) AS copies FROM f GROUP BY content)
SELECT f.file_name, f.arrived_at, o.ofile, o.oarr FROM f JOIN o USING (content)
WHERE o.copies > 1 AND f.file_name <> o.ofile
"""

# Each statement above named and typed as its job returns the rows.
REJECTED_SQL = typed(
    REJECTED_SQL,
    "file_name string, line_no int, line string, reason string",
)
HEADER_HISTORY_SQL = typed(
    HEADER_HISTORY_SQL,
    "header string, files bigint, data_lines bigint, first_arrived timestamp, last_arrived timestamp",
)
LATEST_SQL = typed(
    LATEST_SQL,
    "id bigint, name string, age int, is_valid boolean, source_file string, arrived_at timestamp",
)
RESENT_SQL = typed(
    RESENT_SQL,
    "file_name string, arrived_at timestamp, original_file string, original_arrived_at timestamp",
)
