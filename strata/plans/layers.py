"""Bronze, silver and gold tables of landed people rows.

* bronze: the landed rows as they are, rule ``valid_id`` counted;
* silver: dates parsed strictly as ``yyyy-MM-dd`` and full stops removed
  from names;
* gold: silver joined to the spend lookup on ``id`` with ``id_plus_one``,
  rules ``valid_positive_id`` and ``valid_date`` counted.

Rules never drop rows.  Each layer is a full refresh of a Parquet table; the
rule counts are taken while the table is written and kept in a ``quality``
table beside the layers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_date_strict, strip_dots
from strata.operators.joins import lookup_join
from strata.operators.profile import column_profile
from strata.operators.quality import (
    RuleObserver,
    counts_by_tag,
    failed_rules,
    rule_set_frame,
)
from strata.session import read_table
from strata.sources.tables import Lake
from strata.plans.sql import typed

BRONZE_RULES = [("valid_id", "id < 20")]
GOLD_RULES = [
    ("valid_positive_id", "id > 0"),
    ("valid_date", "date < DATE'2020-01-01'"),
]
# The rule set of the pipeline: (name, constraint, tag).
RULE_SET = [
    ("valid_positive_id", "id > 0", "validity"),
    ("valid_date", "date < DATE'2020-01-01'", "validity"),
    ("has_state", "state IS NOT NULL", "completeness"),
    ("has_name", "name IS NOT NULL", "completeness"),
    ("zip5", "zipcode RLIKE '^[0-9]{5}$'", "format"),
]
BRONZE_PROPERTIES = {"quality": "bronze", "layer": "landing"}


def silver_rows(bronze: DataFrame, clean_names: bool = True) -> DataFrame:
    """Parse ``date`` strictly; optionally strip full stops from ``name``."""
    name = strip_dots("name") if clean_names else F.col("name")
    return bronze.select(
        F.col("id").cast("bigint").alias("id"),
        name.alias("name"),
        parse_date_strict("date").alias("date"),
        "zipcode",
        "state",
    )


def gold_rows(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join with the spend lookup; one row per matching pair.  Ids
    repeated in a large share of the landed rows are salted across join
    partitions (see ``lookup_join``)."""
    spend = lookup.select(F.col("id").cast("bigint").alias("id"), F.col("value_spent").cast("bigint"))
    return lookup_join(silver, spend, "id", "inner").select(
        "id", "name", "date", "zipcode", "state", "value_spent",
        (F.col("id") + F.lit(1)).cast("bigint").alias("id_plus_one"),
    )


@dataclass
class LayerRun:
    lake: Lake
    quality: list[tuple[str, str, int, int]]


def refresh(spark: SparkSession, landed: DataFrame, lookup: DataFrame, lake: Lake) -> LayerRun:
    """Full refresh of bronze, silver and gold; returns the rule counts."""
    report: list[tuple[str, str, int, int]] = []

    bronze_obs = RuleObserver("bronze", BRONZE_RULES)
    lake.overwrite(bronze_obs.attach(landed), "bronze")
    lake.set_properties("bronze", BRONZE_PROPERTIES)
    report += [("bronze", *c) for c in bronze_obs.counts()]

    lake.overwrite(silver_rows(lake.read("bronze")), "silver")
    lake.set_properties("silver", {"quality": "silver"})

    gold_obs = RuleObserver("gold", GOLD_RULES)
    lake.overwrite(gold_obs.attach(gold_rows(lake.read("silver"), lookup)), "gold")
    lake.set_properties("gold", {"quality": "gold"})
    report += [("gold", *c) for c in gold_obs.counts()]

    quality = spark.createDataFrame(
        report, "layer string, rule string, passed bigint, failed bigint"
    )
    lake.overwrite(quality.coalesce(1), "quality")
    return LayerRun(lake, report)


def _run(spark: SparkSession, sf_dir: str) -> LayerRun:
    lake = Lake.for_job(spark, "layers")
    return refresh(spark, read_table(spark, sf_dir, "fake_rows"),
                   read_table(spark, sf_dir, "spend_lookup"), lake)


def layered_batch_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the three layers from ``fake_rows`` and ``spend_lookup``; the gold rows."""
    return _run(spark, sf_dir).lake.read("gold")


def layer_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passed and failed rows per (layer, rule) of one refresh."""
    return _run(spark, sf_dir).lake.read("quality")


def quality_rules_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every tag of the rule set with its rules evaluated over silver in one pass."""
    silver = silver_rows(read_table(spark, sf_dir, "fake_rows"))
    return counts_by_tag(silver, rule_set_frame(spark, RULE_SET))


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows failing a validity rule go to ``quarantine`` (with the rules
    they fail); the rest go to ``clean``.  Returns the quarantine table.

    One pass computes the failed-rule array; the two tables are written from a
    single checkpointed intermediate so silver is not recomputed per branch.
    """
    validity = [(n, c) for n, c, t in RULE_SET if t == "validity"]
    lake = Lake.for_job(spark, "quarantine")
    silver = silver_rows(read_table(spark, sf_dir, "fake_rows"))
    lake.overwrite(silver.withColumn("failed_rules", failed_rules(validity)), "checked")
    checked = lake.read("checked")
    lake.overwrite(checked.where(F.size("failed_rules") > 0), "quarantine")
    lake.overwrite(checked.where(F.size("failed_rules") == 0).drop("failed_rules"), "clean")
    return lake.read("quarantine")


def bronze_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, non-null and exact distinct count per bronze column, with row totals."""
    return column_profile(read_table(spark, sf_dir, "fake_rows"), distinct=True)


def gold_spend_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold rows per state: count, total and mean spend, date-rule failures."""
    silver = silver_rows(read_table(spark, sf_dir, "fake_rows"))
    gold = gold_rows(silver, read_table(spark, sf_dir, "spend_lookup"))
    date_rule = dict(GOLD_RULES)["valid_date"]
    return gold.groupBy("state").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.sum("value_spent").cast("bigint").alias("total_spent"),
        F.avg("value_spent").alias("avg_spent"),
        F.count_if(~F.coalesce(F.expr(date_rule), F.lit(False))).alias("date_failures"),
    )


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

SILVER_ROWS_SQL = """
SELECT id, replace(name, '.', '') AS name,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       zipcode, state
FROM fake_rows
"""

GOLD_ROWS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT s.id, s.name, s.date, s.zipcode, s.state, l.value_spent, s.id + 1 AS id_plus_one
FROM silver s JOIN spend_lookup l ON s.id = l.id
"""

LAYER_RULE_COUNTS_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL})
SELECT 'bronze' AS layer, 'valid_id' AS rule,
       count(*) FILTER (WHERE id < 20) AS passed,
       count(*) FILTER (WHERE NOT coalesce(id < 20, false)) AS failed
FROM fake_rows
UNION ALL
SELECT 'gold', 'valid_positive_id', count(*) FILTER (WHERE id > 0),
       count(*) FILTER (WHERE NOT coalesce(id > 0, false)) FROM gold
UNION ALL
SELECT 'gold', 'valid_date', count(*) FILTER (WHERE date < DATE '2020-01-01'),
       count(*) FILTER (WHERE NOT coalesce(date < DATE '2020-01-01', false)) FROM gold
"""

RULES_BY_TAG_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
checks AS (
  SELECT coalesce(id > 0, false) AS valid_positive_id,
         coalesce(date < DATE '2020-01-01', false) AS valid_date,
         state IS NOT NULL AS has_state,
         name IS NOT NULL AS has_name,
         coalesce(regexp_matches(zipcode, '^[0-9]{{5}}$'), false) AS zip5
  FROM silver)
SELECT 'validity' AS tag, 'valid_positive_id' AS rule, count_if(valid_positive_id) AS passed,
       count_if(NOT valid_positive_id) AS failed FROM checks
UNION ALL SELECT 'validity', 'valid_date', count_if(valid_date), count_if(NOT valid_date) FROM checks
UNION ALL SELECT 'completeness', 'has_state', count_if(has_state), count_if(NOT has_state) FROM checks
UNION ALL SELECT 'completeness', 'has_name', count_if(has_name), count_if(NOT has_name) FROM checks
UNION ALL SELECT 'format', 'zip5', count_if(zip5), count_if(NOT zip5) FROM checks
"""

QUARANTINED_ROWS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
f AS (
  SELECT *, list_filter([CASE WHEN NOT coalesce(id > 0, false) THEN 'valid_positive_id' END,
                         CASE WHEN NOT coalesce(date < DATE '2020-01-01', false) THEN 'valid_date' END],
                        lambda x: x IS NOT NULL) AS failed_rules
  FROM silver)
SELECT * FROM f WHERE len(failed_rules) > 0
"""

BRONZE_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM fake_rows)
SELECT 'id', 'bigint', count(id), count(DISTINCT id), (SELECT n FROM t) FROM fake_rows
UNION ALL SELECT 'name', 'string', count(name), count(DISTINCT name), (SELECT n FROM t) FROM fake_rows
UNION ALL SELECT 'date', 'string', count(date), count(DISTINCT date), (SELECT n FROM t) FROM fake_rows
UNION ALL SELECT 'zipcode', 'string', count(zipcode), count(DISTINCT zipcode), (SELECT n FROM t) FROM fake_rows
UNION ALL SELECT 'state', 'string', count(state), count(DISTINCT state), (SELECT n FROM t) FROM fake_rows
"""

SPEND_BY_STATE_SQL = f"""
WITH gold AS ({GOLD_ROWS_SQL})
SELECT state, count(*) AS gold_rows, sum(value_spent) AS total_spent, avg(value_spent) AS avg_spent,
       count(*) FILTER (WHERE NOT coalesce(date < DATE '2020-01-01', false)) AS date_failures
FROM gold GROUP BY state
"""

# Each statement above named and typed as its job returns the rows.
GOLD_ROWS_SQL = typed(
    GOLD_ROWS_SQL,
    "id bigint, name string, date date, zipcode string, state string, value_spent bigint, id_plus_one bigint",
)
LAYER_RULE_COUNTS_SQL = typed(
    LAYER_RULE_COUNTS_SQL,
    "layer string, rule string, passed bigint, failed bigint",
)
RULES_BY_TAG_SQL = typed(
    RULES_BY_TAG_SQL,
    "tag string, rule string, passed bigint, failed bigint",
)
QUARANTINED_ROWS_SQL = typed(
    QUARANTINED_ROWS_SQL,
    "id bigint, name string, date date, zipcode string, state string, failed_rules array<string>",
)
BRONZE_PROFILE_SQL = typed(
    BRONZE_PROFILE_SQL,
    "column_name string, data_type string, non_null bigint, distinct_values bigint, total_rows bigint",
)
SPEND_BY_STATE_SQL = typed(
    SPEND_BY_STATE_SQL,
    "state string, gold_rows bigint, total_spent bigint, avg_spent double, date_failures bigint",
)
