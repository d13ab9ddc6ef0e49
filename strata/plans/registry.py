"""Jobs over the model registry and the metric history of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import format_epoch_ms, truncate_or_default
from strata.session import read_table
from strata.plans.sql import typed

MIN_ACCURACY = 0.9
MIN_F1 = 0.9


def latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """``(run_id, key, value)``: the value of the greatest step, then the
    greatest timestamp, then the greatest value.  A map-side-combined
    ``max_by``, so a run with a long history never lands in one task whole."""
    return run_metrics.groupBy("run_id", "key").agg(
        F.max_by("value", F.struct("step", "timestamp_ms", "value")).alias("value")
    )


def run_metric_columns(run_metrics: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run with the latest value of each key as a column."""
    latest = latest_metrics(run_metrics.where(F.col("key").isin(keys)))
    return latest.groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys]
    )


def versions(model_versions: DataFrame) -> DataFrame:
    """One row per (model, version); registry rows repeated in delivery are copies."""
    return model_versions.dropDuplicates(["model", "version"])


def latest_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's current value per metric key."""
    return latest_metrics(read_table(spark, sf_dir, "run_metrics"))


def recent_versions(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Per model: version count and its ``k`` newest versions with creation
    time, short description, aliases and key metrics."""
    mv = versions(read_table(spark, sf_dir, "model_versions"))
    w = Window.partitionBy("model")
    ranked = mv.withColumn("rank", F.row_number().over(w.orderBy(F.desc("version")))).withColumn(
        "total_versions", F.count(F.lit(1)).over(w)
    ).where(F.col("rank") <= k)
    keys = ["test_accuracy", "test_f1", "val_accuracy"]
    mets = run_metric_columns(read_table(spark, sf_dir, "run_metrics"), keys)
    return ranked.join(mets, "run_id", "left").select(
        "model", F.col("total_versions").cast("bigint"), F.col("rank").cast("int"), "version", "run_id",
        "status", F.array_sort("aliases").alias("aliases"),
        format_epoch_ms("created_ms").alias("created"),
        truncate_or_default("description").alias("description_short"),
        *keys,
    )


def promotion_gate(spark: SparkSession, sf_dir: str, min_accuracy: float = MIN_ACCURACY,
                   min_f1: float = MIN_F1) -> DataFrame:
    """Whether each model's challenger meets the accuracy and F1 bar."""
    mv = versions(read_table(spark, sf_dir, "model_versions"))
    models = mv.select("model").distinct()
    challenger = mv.where(F.array_contains("aliases", "challenger")).select(
        "model", F.col("version").alias("challenger_version"), "run_id"
    )
    mets = run_metric_columns(read_table(spark, sf_dir, "run_metrics"), ["test_accuracy", "test_f1"])
    has = F.col("challenger_version").isNotNull()
    acc = F.when(has, F.coalesce(F.col("test_accuracy"), F.lit(0.0)))
    f1 = F.when(has, F.coalesce(F.col("test_f1"), F.lit(0.0)))
    return (
        models.join(challenger, "model", "left")
        .join(mets, "run_id", "left")
        .select(
            "model", "challenger_version", acc.alias("test_accuracy"), f1.alias("test_f1"),
            F.coalesce((acc >= min_accuracy) & (f1 >= min_f1), F.lit(False)).alias("passes"),
        )
    )


def aliases(model_versions: DataFrame) -> DataFrame:
    """``(model, alias, version, run_id, path, status, created_ms)``."""
    return (
        versions(model_versions)
        .select("model", F.explode("aliases").alias("alias"), "version", "run_id", "path", "status",
                "created_ms")
        .where(F.col("alias").isNotNull())
    )


def alias_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every model alias resolved to the version it points to."""
    return aliases(read_table(spark, sf_dir, "model_versions"))


def run_leaderboard(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` runs by test F1 (ties by run id) with the version each produced."""
    mets = run_metric_columns(read_table(spark, sf_dir, "run_metrics"), ["test_f1", "test_accuracy"])
    best = mets.where(F.col("test_f1").isNotNull()).orderBy(F.desc("test_f1"), "run_id").limit(top)
    produced = versions(read_table(spark, sf_dir, "model_versions")).groupBy("run_id").agg(
        F.min_by(F.struct("model", "version"), F.struct("model", "version")).alias("mv")
    )
    ranked = best.join(produced, "run_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("test_f1"), "run_id"))
    )
    return ranked.select(
        F.col("rank").cast("int"), "run_id", "test_f1", "test_accuracy",
        F.col("mv.model").alias("model"), F.col("mv.version").alias("version"),
    )


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

LATEST_SQL = """
SELECT run_id, key, arg_max(value, (step, timestamp_ms, value)) AS value FROM run_metrics GROUP BY ALL
"""

RECENT_VERSIONS_SQL = f"""
WITH mv AS (SELECT DISTINCT ON (model, version) * FROM model_versions),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY version DESC) AS rk,
             count(*) OVER (PARTITION BY model) AS total FROM mv),
l AS ({LATEST_SQL}),
m AS (SELECT run_id, max(value) FILTER (WHERE key = 'test_accuracy') AS ta,
             max(value) FILTER (WHERE key = 'test_f1') AS tf,
             max(value) FILTER (WHERE key = 'val_accuracy') AS va FROM l GROUP BY run_id)
SELECT model, total, rk, version, r.run_id, status, list_sort(aliases),
       strftime(make_timestamp(created_ms * 1000), '%Y-%m-%d %H:%M'),
       coalesce(nullif(substr(description, 1, 100), ''), 'No description'), ta, tf, va
FROM r LEFT JOIN m ON r.run_id = m.run_id WHERE rk <= 3
"""

PROMOTION_SQL = f"""
WITH mv AS (SELECT DISTINCT ON (model, version) * FROM model_versions),
c AS (SELECT model, version, run_id FROM mv WHERE list_contains(aliases, 'challenger')),
l AS ({LATEST_SQL}),
m AS (SELECT run_id, max(value) FILTER (WHERE key = 'test_accuracy') AS ta,
             max(value) FILTER (WHERE key = 'test_f1') AS tf FROM l GROUP BY run_id),
g AS (SELECT DISTINCT model FROM mv)
SELECT g.model, c.version,
  CASE WHEN c.version IS NOT NULL THEN coalesce(m.ta, 0) END,
  CASE WHEN c.version IS NOT NULL THEN coalesce(m.tf, 0) END,
  c.version IS NOT NULL AND coalesce(m.ta, 0) >= 0.9 AND coalesce(m.tf, 0) >= 0.9
FROM g LEFT JOIN c ON g.model = c.model LEFT JOIN m ON c.run_id = m.run_id
"""

ALIAS_SQL = """
WITH mv AS (SELECT DISTINCT ON (model, version) * FROM model_versions)
SELECT model, a, version, run_id, path, status, created_ms
FROM (SELECT *, unnest(aliases) AS a FROM mv) WHERE a IS NOT NULL
"""

LEADERBOARD_SQL = f"""
WITH l AS ({LATEST_SQL}),
m AS (SELECT run_id, max(value) FILTER (WHERE key = 'test_f1') AS tf,
             max(value) FILTER (WHERE key = 'test_accuracy') AS ta FROM l GROUP BY run_id),
p AS (SELECT run_id, arg_min(model, (model, version)) AS m, arg_min(version, (model, version)) AS v
       FROM model_versions GROUP BY run_id),
b AS (SELECT * FROM m WHERE tf IS NOT NULL ORDER BY tf DESC, run_id LIMIT 10)
SELECT row_number() OVER (ORDER BY tf DESC, b.run_id), b.run_id, tf, ta, p.m, p.v
FROM b LEFT JOIN p ON b.run_id = p.run_id
"""

# Each statement above named and typed as its job returns the rows.
LATEST_SQL = typed(
    LATEST_SQL,
    "run_id string, key string, value double",
)
RECENT_VERSIONS_SQL = typed(
    RECENT_VERSIONS_SQL,
    "model string, total_versions bigint, rank int, version int, run_id string, status string, aliases array<string>, created string, description_short string, test_accuracy double, test_f1 double, val_accuracy double",
)
PROMOTION_SQL = typed(
    PROMOTION_SQL,
    "model string, challenger_version int, test_accuracy double, test_f1 double, passes boolean",
)
ALIAS_SQL = typed(
    ALIAS_SQL,
    "model string, alias string, version int, run_id string, path string, status string, created_ms bigint",
)
LEADERBOARD_SQL = typed(
    LEADERBOARD_SQL,
    "rank int, run_id string, test_f1 double, test_accuracy double, model string, version int",
)
