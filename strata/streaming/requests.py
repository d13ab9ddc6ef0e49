"""Streaming jobs over the serving log as it arrives.

Retried requests are logged twice with identical rows.  Each micro-batch keeps
the requests that no earlier one has stored.  So a request counts once and is never
lost, however late it comes and in whatever order files arrive.  Metrics are sums
over these new requests, one small table for each batch.

An index of the stored request ids tells which are new.  Its pieces are listed with
their day and range of ids, and a batch reads only those that may hold one of its own.
A day with many pieces has them merged, so their number stays bounded.

A batch that runs again after a failure replaces its own output and looks at
earlier batches only.  All jobs run with ``availableNow`` and a checkpoint.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.serving import served_prediction
from strata.plans.sql import typed
from strata.sources.files import exists, list_files, read_text, write_text


#: A day's pieces are merged when there are more.
MOST_PIECES = 8
#: The day of requests that have no time.
NO_DAY = "none"


def index_pieces(spark: SparkSession, sink: str, before: int | None = None) -> list[dict]:
    """Pieces of the id index, as ``day``, ``folder``, ``first`` and ``last`` id, after all batches or those ``before`` one."""
    names = [name for name in list_files(spark, f"{sink}/index") if name.endswith(".json")]
    earlier = [name for name in names if before is None or int(name.removesuffix(".json")) < before]
    return json.loads(read_text(spark, f"{sink}/index/{earlier[-1]}")) if earlier else []


def _ids(spark: SparkSession, sink: str, pieces: list[dict]) -> DataFrame:
    paths = [f"{sink}/ids/{p['folder']}/day={p['day']}" for p in pieces]
    return spark.read.schema("request_id bigint, day string").option("basePath", f"{sink}/ids").parquet(*paths)


def _add_piece(ids: DataFrame, sink: str) -> list[dict]:
    """Write ids to a new folder, a piece for each day."""
    folder = f"piece={uuid.uuid4().hex}"
    ids.select("request_id", "day").write.partitionBy("day").parquet(f"{sink}/ids/{folder}")
    ranges = ids.groupBy("day").agg(F.min("request_id").alias("first"), F.max("request_id").alias("last")).collect()
    return [{"folder": folder, **r.asDict()} for r in ranges]


def store_new_requests(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Store and return the requests of a batch that earlier batches lack."""
    spark = batch.sparkSession
    day = F.coalesce(F.date_format("ts", "yyyy-MM-dd"), F.lit(NO_DAY))
    rows = batch.dropDuplicates(["request_id"]).withColumn("day", day)
    pieces = index_pieces(spark, sink, before=batch_id)
    wanted = {r["day"]: r for r in batch.groupBy(day.alias("day")).agg(F.min("request_id").alias("first"), F.max("request_id").alias("last")).collect()}
    near = [p for p in pieces if p["day"] in wanted and p["first"] <= wanted[p["day"]]["last"] and p["last"] >= wanted[p["day"]]["first"]]
    if near:
        rows = rows.join(_ids(spark, sink, near), ["request_id", "day"], "left_anti")
    target = f"{sink}/requests/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy("day").parquet(target)
    fresh = spark.read.schema(rows.schema).parquet(target)

    pieces += _add_piece(fresh, sink)
    days = Counter(p["day"] for p in pieces)
    if full := [p for p in pieces if days[p["day"]] > MOST_PIECES]:
        pieces = [p for p in pieces if p not in full] + _add_piece(_ids(spark, sink, full).repartitionByRange("day", "request_id"), sink)
    # A batch that failed after this point has published its pieces already.
    if not exists(spark, version := f"{sink}/index/{batch_id:012d}.json"):
        write_text(spark, version, json.dumps(pieces))
    return fresh


def _start(log: DataFrame, sink: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_requests(batch, batch_id, sink)
        if summarise:
            summarise(fresh).write.mode("overwrite").parquet(f"{sink}/sums/batch={batch_id}")

    return log.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_dedup(log: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Add each new request once to the request table."""
    return _start(log, sink, checkpoint)


def request_table(spark: SparkSession, sink: str, log: DataFrame) -> DataFrame:
    """All requests stored so far, with the columns of ``log``."""
    return spark.read.schema(log.schema).parquet(f"{sink}/requests").select(log.columns)


def _sums() -> list[Column]:
    ok = ~F.col("is_error")
    labelled = ok & F.col("label").isNotNull()
    latency = F.when(ok, F.col("latency_ms"))
    return [
        F.count_if(ok).alias("served"), F.count_if("is_error").alias("errors"), F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (served_prediction() == F.col("label"))).alias("correct"),
        F.sum(latency).alias("latency_sum"), F.count(latency).alias("latency_n"),
    ]


def _totals(spark: SparkSession, sink: str, *keys: str) -> DataFrame:
    names = ["served", "errors", "labelled", "correct", "latency_sum", "latency_n"]
    rows = spark.read.parquet(f"{sink}/sums")
    return rows.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])


def _mean_latency() -> Column:
    return (F.col("latency_sum") / F.nullif(F.col("latency_n"), F.lit(0))).alias("mean_latency_ms")


def start_ab_metrics(log: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running A/B sums per model and arm."""
    return _start(log, sink, checkpoint, lambda new: new.groupBy("model", "arm").agg(*_sums()))


def ab_metrics_table(spark: SparkSession, sink: str) -> DataFrame:
    """A/B metrics of all requests so far."""
    return _totals(spark, sink, "model", "arm").where("served > 0").select(
        "model", "arm", F.col("served").alias("requests"), (F.col("correct") / F.nullif(F.col("labelled"), F.lit(0))).alias("accuracy"),
        _mean_latency(), "errors", (F.col("errors") / (F.col("served") + F.col("errors"))).alias("error_rate"),
    )


def start_hourly_traffic(log: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running sums per hour of request time, model and arm."""
    hour = F.date_trunc("hour", "ts").alias("window_start")
    return _start(log, sink, checkpoint, lambda new: new.groupBy(hour, "model", "arm").agg(*_sums()))


def hourly_traffic_table(spark: SparkSession, sink: str) -> DataFrame:
    """Hourly traffic of all requests so far."""
    return _totals(spark, sink, "window_start", "model", "arm").select(
        "window_start", "model", "arm", (F.col("served") + F.col("errors")).alias("requests"), "errors", _mean_latency())


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

DISTINCT_REQUESTS_SQL = "SELECT DISTINCT * FROM prediction_log"

RUNNING_AB_SQL = f"""
WITH s AS (SELECT *, CASE WHEN arm = 'champion' THEN champion_pred ELSE challenger_pred END AS prediction
           FROM ({DISTINCT_REQUESTS_SQL}))
SELECT model, arm, count(*) FILTER (WHERE NOT is_error) AS requests,
  count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL AND prediction = label)
    / nullif(count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL), 0),
  avg(latency_ms) FILTER (WHERE NOT is_error),
  count(*) FILTER (WHERE is_error),
  count(*) FILTER (WHERE is_error) / count(*)
FROM s GROUP BY model, arm HAVING count(*) FILTER (WHERE NOT is_error) > 0
"""

HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, model, arm, count(*),
       count(*) FILTER (WHERE is_error), avg(latency_ms) FILTER (WHERE NOT is_error)
FROM ({DISTINCT_REQUESTS_SQL}) GROUP BY ALL
"""

# Each statement above named and typed as its job returns the rows.
DISTINCT_REQUESTS_SQL = typed(
    DISTINCT_REQUESTS_SQL,
    "request_id bigint, ts timestamp, logged_at timestamp, model string, version int, arm string, stage int, sample_id bigint, champion_pred int, challenger_pred int, label int, latency_ms double, is_error boolean",
)
RUNNING_AB_SQL = typed(
    RUNNING_AB_SQL,
    "model string, arm string, requests bigint, accuracy double, mean_latency_ms double, errors bigint, error_rate double",
)
HOURLY_SQL = typed(
    HOURLY_SQL,
    "window_start timestamp, model string, arm string, requests bigint, errors bigint, mean_latency_ms double",
)
