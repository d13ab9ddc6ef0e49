"""Jobs over the serving log of champion and challenger models.

Retried requests are logged more than once with identical rows, so every job
first keeps one row per ``request_id``.  The served prediction is the
champion's for the champion arm and the challenger's otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import unit_hash
from strata.operators import metrics
from strata.operators.joins import hot_keys, lookup_join
from strata.operators.quantiles import bracket_aggs, resolve_percentile
from strata.session import materialize, read_table
from strata.plans.sql import typed

CLASSES = [0, 1, 2]
# Class index to cultivar name.
CLASS_NAMES = {0: "cultivar_a", 1: "cultivar_b", 2: "cultivar_c"}
# Planned challenger share of traffic in each rollout stage.
PLANNED_SHARE = {1: 0.05, 2: 0.20, 3: 0.50, 4: 1.00}
BASELINE_ACCURACY = 0.90
BASELINE_F1 = 0.90
FEATURES = [
    "alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols",
    "flavanoids", "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue",
    "od280_od315_of_diluted_wines", "proline",
]


def served_prediction() -> Column:
    return F.when(F.col("arm") == "champion", F.col("champion_pred")).otherwise(F.col("challenger_pred"))


def requests(log: DataFrame) -> DataFrame:
    """One row per request_id (copies of a request are identical)."""
    return log.dropDuplicates(["request_id"])


def scored(log: DataFrame) -> DataFrame:
    """Successful requests with a known label and served prediction."""
    return (
        requests(log)
        .withColumn("prediction", served_prediction())
        .where(~F.col("is_error") & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    )


def _log(spark, sf_dir):
    return read_table(spark, sf_dir, "prediction_log")


def confusion_matrix_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nine (label, prediction) cells per model version, empty cells as 0."""
    cells = metrics.confusion_counts(scored(_log(spark, sf_dir)), ["model", "version"])
    return metrics.confusion_grid(cells, ["model", "version"], CLASSES)


def classification_metrics_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per model version."""
    return metrics.classification_metrics(scored(_log(spark, sf_dir)), ["model", "version"])


def classification_report_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-class and averaged report rows per model version."""
    return metrics.classification_report(scored(_log(spark, sf_dir)), ["model", "version"])


def _class_name(c: Column) -> Column:
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(names, c)


def predictions_with_class_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request's label and served prediction as class names."""
    return requests(_log(spark, sf_dir)).select(
        "request_id", "model",
        _class_name(F.col("label")).alias("label_name"),
        _class_name(served_prediction()).alias("prediction_name"),
    )


def champion_challenger_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both models' metrics on the same shadow-scored requests, per model,
    with percent change and a promote-or-keep decision."""
    shadow = requests(_log(spark, sf_dir)).where(
        ~F.col("is_error") & F.col("label").isNotNull()
        & F.col("champion_pred").isNotNull() & F.col("challenger_pred").isNotNull()
    )
    sides = shadow.select(
        "model", "label", "arm", "latency_ms",
        F.explode(F.array(
            F.struct(F.lit("champion").alias("side"), F.col("champion_pred").alias("prediction")),
            F.struct(F.lit("challenger").alias("side"), F.col("challenger_pred").alias("prediction")),
        )).alias("s"),
    ).select("model", "label", "arm", "latency_ms", "s.side", "s.prediction")
    served = F.col("arm") == F.col("side")
    cells = materialize(sides.groupBy("model", "side", "label", "prediction").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(served, F.col("latency_ms"))).alias("_lat_sum"),
        F.count(F.when(served, F.col("latency_ms"))).alias("_lat_n"),
    ))
    quality = metrics.weighted_metrics(cells.select("model", "side", "label", "prediction", "requests"),
                                       ["model", "side"])
    latency = cells.groupBy("model", "side").agg(
        (F.sum("_lat_sum") / F.nullif(F.sum("_lat_n"), F.lit(0))).alias("mean_latency_ms"))
    per_side = quality.join(latency, ["model", "side"])
    long = per_side.select(
        "model", "side",
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("v")),
            F.struct(F.lit("precision").alias("metric"), F.col("weighted_precision").alias("v")),
            F.struct(F.lit("recall").alias("metric"), F.col("weighted_recall").alias("v")),
            F.struct(F.lit("f1").alias("metric"), F.col("weighted_f1").alias("v")),
            F.struct(F.lit("mean_latency_ms").alias("metric"), F.col("mean_latency_ms").alias("v")),
        )).alias("m"),
    )
    wide = long.groupBy("model", F.col("m.metric").alias("metric")).agg(
        F.max(F.when(F.col("side") == "champion", F.col("m.v"))).alias("champion"),
        F.max(F.when(F.col("side") == "challenger", F.col("m.v"))).alias("challenger"),
    )
    decision = wide.where(F.col("metric") == "f1").select(
        "model",
        F.when(F.col("challenger") > F.col("champion"), F.lit("promote")).otherwise(F.lit("keep"))
        .alias("decision"),
    )
    pct = F.when((F.col("champion") != 0) & F.col("champion").isNotNull(),
                 (F.col("challenger") - F.col("champion")) / F.col("champion") * 100)
    return wide.join(decision, "model").select(
        "model", "metric", "champion", "challenger", pct.alias("pct_change"), "decision"
    )


def assign_arms(df: DataFrame, key: str, share: float, seed: int = 0) -> DataFrame:
    """Adds ``arm``: 'challenger' when the key's unit hash is below ``share``."""
    return df.withColumn(
        "arm", F.when(unit_hash(F.col(key), seed) < F.lit(share), F.lit("challenger")).otherwise(F.lit("champion"))
    )


def ab_assignment(spark: SparkSession, sf_dir: str, share: float = 0.05, seed: int = 0) -> DataFrame:
    """Repeatable champion/challenger assignment of every distinct request."""
    ids = _log(spark, sf_dir).select("request_id").distinct()
    return assign_arms(ids, "request_id", share, seed)


def arm_metrics(reqs: DataFrame, by: list[str], with_p95: bool = True) -> DataFrame:
    """Per group: successes, accuracy over labelled successes, mean (and exact
    p95) latency of successes, errors and error rate; groups without a
    success are left out.  The p95 sketch bracket is computed in the same
    aggregation as the counts, so the log is read twice, not three times."""
    ok = ~F.col("is_error")
    pred = served_prediction()
    success_latency = F.when(ok, F.col("latency_ms"))
    aggs = [
        F.count_if(ok).alias("requests"),
        (F.count_if(ok & F.col("label").isNotNull() & (pred == F.col("label")))
         / F.nullif(F.count_if(ok & F.col("label").isNotNull()), F.lit(0))).alias("accuracy"),
        F.avg(success_latency).alias("mean_latency_ms"),
        F.count_if(F.col("is_error")).alias("errors"),
    ]
    if with_p95:
        aggs += bracket_aggs(success_latency, 0.95)
    base = reqs.groupBy(*by).agg(*aggs).where(F.col("requests") > 0)
    base = base.withColumn("error_rate", F.col("errors") / (F.col("requests") + F.col("errors")))
    if not with_p95:
        return base
    base = materialize(base)
    vals = reqs.where(ok & F.col("latency_ms").isNotNull()).select(*by, F.col("latency_ms").cast("double").alias("_v"))
    p95 = resolve_percentile(vals, base, by, 0.95, "p95_latency_ms")
    return base.drop("_k", "_b").join(p95, by, "left")


def ab_arm_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A/B metrics per model and arm, with exact p95 latency."""
    out = arm_metrics(requests(_log(spark, sf_dir)), ["model", "arm"])
    return out.select("model", "arm", "requests", "accuracy", "mean_latency_ms", "p95_latency_ms",
                      "errors", "error_rate")


def rollout_stage_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model and rollout stage: both arms' successes and accuracy, and
    whether to continue or roll back."""
    reqs = requests(_log(spark, sf_dir)).where(F.col("stage").isNotNull())
    m = arm_metrics(reqs, ["model", "stage", "arm"], with_p95=False)
    arm = lambda a, c: F.max(F.when(F.col("arm") == a, F.col(c)))
    wide = m.groupBy("model", "stage").agg(
        arm("champion", "requests").alias("champion_requests"),
        arm("challenger", "requests").alias("challenger_requests"),
        arm("champion", "accuracy").alias("champion_accuracy"),
        arm("challenger", "accuracy").alias("challenger_accuracy"),
    )
    verdict = (
        F.when(F.col("champion_requests").isNull() | F.col("challenger_requests").isNull(), F.lit(None))
        .when(F.col("challenger_accuracy") < 0.95 * F.col("champion_accuracy"), F.lit("rollback"))
        .otherwise(F.lit("continue"))
    )
    return wide.withColumn("verdict", verdict.cast("string"))


def performance_monitor(rows: DataFrame, by: list[str],
                        baseline_accuracy: float = BASELINE_ACCURACY,
                        baseline_f1: float = BASELINE_F1) -> DataFrame:
    """Accuracy and weighted F1 per group against baselines, with a retrain
    flag and the first reason that applies."""
    m = metrics.classification_metrics(rows, by)
    acc_low = F.col("accuracy") < 0.95 * baseline_accuracy
    f1_low = F.col("weighted_f1") < 0.95 * baseline_f1
    return m.select(
        *by, "n", "accuracy", F.col("weighted_f1").alias("f1"),
        (F.lit(baseline_accuracy) - F.col("accuracy")).alias("accuracy_degradation"),
        (F.lit(baseline_f1) - F.col("weighted_f1")).alias("f1_degradation"),
        (acc_low | f1_low).alias("requires_retraining"),
        F.when(acc_low, F.lit("Accuracy degradation > 5%"))
        .when(f1_low, F.lit("F1 score degradation > 5%")).alias("reason"),
    )


def daily_performance_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily accuracy and F1 per model against the baselines."""
    rows = scored(_log(spark, sf_dir)).withColumn("day", F.to_date("ts"))
    return performance_monitor(rows, ["model", "day"])


#: Pages up to here are found by a top-k scan, later ones by counts.
EARLY_ROWS = 10_000
_CUTS = 64


def page(df: DataFrame, order: list[str], key: str, offset: int, size: int) -> DataFrame:
    """Rows ``offset`` to ``offset + size`` in ``order`` after keeping one row
    per ``key`` (copies are identical).

    Only the page's own sort positions reach the driver.
    """
    first, last = (_early_page if offset + size <= EARLY_ROWS else _late_page)(df, order, key, offset, size)
    if last is None:
        return df.limit(0)
    rows = df.where(_up_to(order, last))
    if first is not None:
        rows, offset = rows.where(_starting_at(order, first)), 0
    return rows.dropDuplicates([key]).orderBy(*order).offset(offset).limit(size)


def _up_to(order: list[str], position: tuple) -> Column:
    """Whether a row comes at or before a position in lexicographic order."""
    cond = F.col(order[-1]) <= F.lit(position[-1])
    for name, value in zip(reversed(order[:-1]), reversed(position[:-1])):
        cond = (F.col(name) < F.lit(value)) | ((F.col(name) == F.lit(value)) & cond)
    return cond


def _starting_at(order: list[str], position: tuple) -> Column:
    """Whether a row comes at or after a position."""
    cond = F.col(order[-1]) >= F.lit(position[-1])
    for name, value in zip(reversed(order[:-1]), reversed(position[:-1])):
        cond = (F.col(name) > F.lit(value)) | ((F.col(name) == F.lit(value)) & cond)
    return cond


def _early_page(df: DataFrame, order: list[str], key: str, offset: int, size: int) -> tuple[None, tuple | None]:
    """The last position of a page near the start.

    Deduplicating the whole table for it would shuffle all rows, so bounded top-k
    scans are repeated, doubling, until enough distinct positions are seen.
    """
    take = want = offset + size
    while True:
        head = df.select(*order).orderBy(*order).limit(take).collect()
        distinct = list(dict.fromkeys(tuple(r) for r in head))
        if len(distinct) >= want or len(head) < take:
            return None, distinct[min(want, len(distinct)) - 1] if distinct else None
        take *= 2


def _late_page(df: DataFrame, order: list[str], key: str, offset: int, size: int) -> tuple[tuple | None, tuple | None]:
    """The first and last position of a page far from the start.

    Rows are counted in ranges of the first sort column.  The range that holds the
    page's first row is divided again, until few rows are left to sort; a value that
    many rows share is divided by the next column.
    """
    rows = materialize(df.select(*dict.fromkeys([*order, key])).dropDuplicates([key]))
    inside, left, column = rows, offset, 0
    while column < len(order):
        name = order[column]
        cuts = sorted(set(inside.agg(F.percentile_approx(name, [i / _CUTS for i in range(_CUTS + 1)], 10_000)).first()[0] or []))
        if len(cuts) < 2:
            column += 1
            continue
        # Range i holds values up to cut i and above the one before it.
        number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name)))
        before, found = 0, None
        for r in sorted(inside.groupBy(number.alias("range")).count().collect()):
            if before + r["count"] > left:
                found = r
                break
            before += r["count"]
        if found is None:
            return None, None
        left -= before
        low = F.col(name) > F.lit(cuts[found["range"] - 1]) if found["range"] else F.lit(True)
        inside = inside.where(low & (F.col(name) <= F.lit(cuts[found["range"]])) if found["range"] < len(cuts) else low)
        if found["count"] <= EARLY_ROWS:
            break
    start = inside.orderBy(*order).offset(left).limit(1).select(*order).first()
    if start is None:
        return None, None
    own = rows.where(_starting_at(order, start)).orderBy(*order).limit(size).select(*order).collect()
    return tuple(start), tuple(own[-1])


def prediction_log_page(spark: SparkSession, sf_dir: str, offset: int = 5, size: int = 10) -> DataFrame:
    """One page of distinct requests in (ts, request_id) order."""
    return page(_log(spark, sf_dir), ["ts", "request_id"], "request_id", offset, size)


def rollout_traffic_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests, challenger share and versions served per model and stage,
    next to the planned share."""
    plan = F.create_map(*[x for k, v in PLANNED_SHARE.items() for x in (F.lit(k), F.lit(v))])
    return (
        requests(_log(spark, sf_dir))
        .where(F.col("stage").isNotNull())
        .groupBy("model", "stage")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("arm") == "challenger").alias("challenger_requests"),
            F.array_sort(F.collect_set("version")).alias("versions"),
        )
        .select(
            "model", "stage", "requests", "challenger_requests",
            (F.col("challenger_requests") / F.col("requests")).alias("challenger_share"),
            F.try_element_at(plan, F.col("stage")).alias("planned_share"),
            "versions",
        )
    )


def latency_p95_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate daily p95 latency per model and arm, from a sketch whose rank
    error is far below 1% of the group.  Requests without a latency count as
    requests."""
    return (
        requests(_log(spark, sf_dir)).where(~F.col("is_error"))
        .groupBy("model", "arm", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.percentile_approx("latency_ms", 0.95, 10000).cast("double").alias("p95_latency_ms"))
    )


def distinct_samples_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct requests and approximate distinct samples per model and
    day.  Copies of a request are identical, so after keeping one row per
    request a plain count is exact and the sample sketch sees the same set of
    samples; this avoids the row expansion of a distinct aggregate."""
    return (
        requests(_log(spark, sf_dir))
        .groupBy("model", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("sample_id", 0.02).alias("approx_samples"),
        )
    )


def served_requests_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request with the served prediction and its sample's features.

    A tenth of requests are health probes of one sample, so the join splits
    off hot sample ids and broadcasts their few sample rows.
    """
    log = _log(spark, sf_dir)
    reqs = requests(log).select(
        "request_id", "model", "arm", "ts", served_prediction().alias("prediction"), "label", "sample_id"
    )
    samples = read_table(spark, sf_dir, "wine_samples").select("sample_id", "source", "target", *FEATURES)
    # Retried copies barely change key frequencies, so hot samples are found
    # on the raw log, which needs no deduplication shuffle.
    hot = hot_keys(log, "sample_id")
    return lookup_join(reqs, samples, "sample_id", "left", hot=hot).select(
        "request_id", "model", "arm", "ts", "prediction", "label", "source", "target", *FEATURES
    )


def input_quality(reqs: DataFrame, samples: DataFrame, features: list[str]) -> DataFrame:
    """Per model, day and feature: requests, and those whose value is missing or
    outside the range of the training rows.

    Requests are counted per sample before the join, so a sample that most
    requests use is one row a day.  NaN counts as missing.
    """
    present = {f: F.when(~F.isnan(f), F.col(f)) for f in features}
    ranges = samples.where("source = 'train'").agg(
        *[F.struct(F.min(v), F.max(v)).alias(f) for f, v in present.items()]
    ).first()
    outside = {f: ~v.between(*(F.lit(limit).cast("double") for limit in ranges[f])) for f, v in present.items()}
    checked = samples.select("sample_id", *[
        F.struct(v.isNull().alias("missing"), F.coalesce(outside[f], F.lit(False)).alias("outside")).alias(f)
        for f, v in present.items()
    ])
    uses = reqs.groupBy("model", F.to_date("ts").alias("day"), "sample_id").agg(F.count(F.lit(1)).alias("uses"))
    total = lambda condition: F.sum(F.when(condition, F.col("uses")).otherwise(0))
    per_day = uses.join(checked, "sample_id", "left").groupBy("model", "day").agg(
        F.sum("uses").alias("requests"),
        F.array(*[
            F.struct(F.lit(f).alias("feature"),
                     total(F.coalesce(F.col(f)["missing"], F.lit(True))).alias("missing"),
                     total(F.col(f)["outside"]).alias("out_of_range"))
            for f in features
        ]).alias("found"),
    )
    return per_day.select("model", "day", "requests", F.inline("found")).select(
        "model", "day", "feature", "requests", "missing", "out_of_range"
    )


def serving_input_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests per model, day and feature whose value was missing or never seen in training."""
    return input_quality(requests(_log(spark, sf_dir)), read_table(spark, sf_dir, "wine_samples"), FEATURES)


def log_arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How late requests reach the log, per model and request day: requests,
    those logged more than an hour or a day after they were served, and the
    mean and largest delay in seconds; the basis for a stream's lateness
    limit."""
    delay_us = F.unix_micros(F.col("logged_at")) - F.unix_micros(F.col("ts"))
    delay = delay_us / 1e6
    return (
        requests(_log(spark, sf_dir))
        .groupBy("model", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(delay > 3600).alias("late_over_hour"),
            F.count_if(delay > 86400).alias("late_over_day"),
            F.round(F.avg(delay_us) / 1e6, 3).alias("mean_delay_s"),
            (F.max(delay_us) / 1e6).alias("max_delay_s"),
        )
    )


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

REQUESTS_SQL = "SELECT DISTINCT * FROM prediction_log"
SCORED_SQL = f"""
SELECT *, CASE WHEN arm = 'champion' THEN champion_pred ELSE challenger_pred END AS prediction
FROM ({REQUESTS_SQL})
"""
OK_SQL = f"SELECT * FROM ({SCORED_SQL}) WHERE NOT is_error AND label IS NOT NULL AND prediction IS NOT NULL"

CONFUSION_SQL = f"""
WITH s AS ({OK_SQL}), g AS (SELECT DISTINCT model, version FROM s),
c AS (SELECT unnest([0, 1, 2]) AS k)
SELECT g.model, g.version, a.k AS label, b.k AS prediction,
       (SELECT count(*) FROM s WHERE s.model = g.model AND s.version = g.version
          AND s.label = a.k AND s.prediction = b.k) AS requests
FROM g, c a, c b
"""


def _per_class_sql(src: str, by: str) -> str:
    return f"""
    cls AS (SELECT DISTINCT {by}, label AS k FROM {src} UNION SELECT DISTINCT {by}, prediction FROM {src}),
    pc AS (
      SELECT {', '.join('c.' + b.strip() for b in by.split(','))}, c.k,
        (SELECT count(*) FROM {src} s WHERE {' AND '.join(f's.{b.strip()} = c.{b.strip()}' for b in by.split(','))} AND s.label = c.k AND s.prediction = c.k) AS tp,
        (SELECT count(*) FROM {src} s WHERE {' AND '.join(f's.{b.strip()} = c.{b.strip()}' for b in by.split(','))} AND s.label = c.k) AS support,
        (SELECT count(*) FROM {src} s WHERE {' AND '.join(f's.{b.strip()} = c.{b.strip()}' for b in by.split(','))} AND s.prediction = c.k) AS predicted,
        (SELECT count(*) FROM {src} s WHERE {' AND '.join(f's.{b.strip()} = c.{b.strip()}' for b in by.split(','))}) AS n
      FROM cls c),
    pcm AS (
      SELECT *, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS prec,
             CASE WHEN support = 0 THEN 0 ELSE tp / support END AS rec,
             CASE WHEN predicted + support = 0 THEN 0 ELSE 2 * tp / (predicted + support) END AS f1
      FROM pc)"""


METRICS_SQL = f"""
WITH s AS ({OK_SQL}), {_per_class_sql('s', 'model, version')}
SELECT model, version, max(n), sum(tp) / max(n), sum(prec * support / n), sum(rec * support / n),
       sum(f1 * support / n)
FROM pcm GROUP BY model, version
"""

REPORT_SQL = f"""
WITH s AS ({OK_SQL}), {_per_class_sql('s', 'model, version')}
SELECT model, version, CAST(k AS VARCHAR), prec, rec, f1, support FROM pcm
UNION ALL SELECT model, version, 'accuracy', NULL, NULL, sum(tp) / max(n), max(n) FROM pcm GROUP BY ALL
UNION ALL SELECT model, version, 'macro avg', avg(prec), avg(rec), avg(f1), max(n) FROM pcm GROUP BY ALL
UNION ALL SELECT model, version, 'weighted avg', sum(prec * support / n), sum(rec * support / n),
                 sum(f1 * support / n), max(n) FROM pcm GROUP BY ALL
"""

CLASS_NAMES_SQL = f"""
SELECT request_id, model,
  CASE label WHEN 0 THEN 'cultivar_a' WHEN 1 THEN 'cultivar_b' WHEN 2 THEN 'cultivar_c' END,
  CASE prediction WHEN 0 THEN 'cultivar_a' WHEN 1 THEN 'cultivar_b' WHEN 2 THEN 'cultivar_c' END
FROM ({SCORED_SQL})
"""

COMPARE_SQL = f"""
WITH r AS (SELECT * FROM ({REQUESTS_SQL}) WHERE NOT is_error AND label IS NOT NULL
           AND champion_pred IS NOT NULL AND challenger_pred IS NOT NULL),
sides AS (
  SELECT model, 'champion' AS side, label, champion_pred AS prediction,
         CASE WHEN arm = 'champion' THEN latency_ms END AS lat FROM r
  UNION ALL
  SELECT model, 'challenger', label, challenger_pred,
         CASE WHEN arm = 'challenger' THEN latency_ms END FROM r),
{_per_class_sql('sides', 'model, side')},
m AS (SELECT model, side, sum(tp) / max(n) AS accuracy, sum(prec * support / n) AS precision,
             sum(rec * support / n) AS recall, sum(f1 * support / n) AS f1
      FROM pcm GROUP BY model, side),
lat AS (SELECT model, side, avg(lat) AS mean_latency_ms FROM sides GROUP BY model, side),
long AS (
  SELECT m.model, m.side, u.metric, u.v FROM m JOIN lat USING (model, side),
  LATERAL (SELECT unnest(['accuracy', 'precision', 'recall', 'f1', 'mean_latency_ms']) AS metric,
                  unnest([m.accuracy, m.precision, m.recall, m.f1, lat.mean_latency_ms]) AS v) u),
w AS (SELECT model, metric, max(v) FILTER (WHERE side = 'champion') AS champion,
             max(v) FILTER (WHERE side = 'challenger') AS challenger FROM long GROUP BY model, metric)
SELECT model, metric, champion, challenger,
       CASE WHEN champion <> 0 THEN (challenger - champion) / champion * 100 END,
       (SELECT CASE WHEN x.challenger > x.champion THEN 'promote' ELSE 'keep' END FROM w x
        WHERE x.model = w.model AND x.metric = 'f1')
FROM w
"""

AB_ASSIGNMENT_SQL = """
SELECT request_id,
  CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT)
            / 4294967296.0 < 0.05 THEN 'challenger' ELSE 'champion' END
FROM (SELECT DISTINCT request_id FROM prediction_log)
"""

AB_ARM_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT model, arm, count(*) FILTER (WHERE NOT is_error) AS requests,
  count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL AND prediction = label)
    / nullif(count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL), 0),
  avg(latency_ms) FILTER (WHERE NOT is_error),
  quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT is_error),
  count(*) FILTER (WHERE is_error),
  count(*) FILTER (WHERE is_error) / count(*)
FROM s GROUP BY model, arm HAVING count(*) FILTER (WHERE NOT is_error) > 0
"""

ROLLOUT_SQL = f"""
WITH s AS ({SCORED_SQL}),
a AS (SELECT model, stage, arm, count(*) FILTER (WHERE NOT is_error) AS requests,
        count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL AND prediction = label)
          / nullif(count(*) FILTER (WHERE NOT is_error AND label IS NOT NULL), 0) AS accuracy
      FROM s WHERE stage IS NOT NULL GROUP BY model, stage, arm
      HAVING count(*) FILTER (WHERE NOT is_error) > 0),
w AS (SELECT model, stage,
        max(requests) FILTER (WHERE arm = 'champion') AS cr, max(requests) FILTER (WHERE arm = 'challenger') AS hr,
        max(accuracy) FILTER (WHERE arm = 'champion') AS ca, max(accuracy) FILTER (WHERE arm = 'challenger') AS ha
      FROM a GROUP BY model, stage)
SELECT model, stage, cr, hr, ca, ha,
  CASE WHEN cr IS NULL OR hr IS NULL THEN NULL WHEN ha < 0.95 * ca THEN 'rollback' ELSE 'continue' END
FROM w
"""

DAILY_SQL = f"""
WITH s AS (SELECT *, CAST(ts AS DATE) AS day FROM ({OK_SQL})), {_per_class_sql('s', 'model, day')},
m AS (SELECT model, day, max(n) AS n, sum(tp) / max(n) AS acc, sum(f1 * support / n) AS f1
      FROM pcm GROUP BY model, day)
SELECT model, day, n, acc, f1, 0.90 - acc, 0.90 - f1,
  acc < 0.95 * 0.90 OR f1 < 0.95 * 0.90,
  CASE WHEN acc < 0.95 * 0.90 THEN 'Accuracy degradation > 5%'
       WHEN f1 < 0.95 * 0.90 THEN 'F1 score degradation > 5%' END
FROM m
"""

PAGE_SQL = f"SELECT * FROM ({REQUESTS_SQL}) ORDER BY ts, request_id LIMIT 10 OFFSET 5"

TRAFFIC_SHARE_SQL = f"""
SELECT model, stage, count(*), count(*) FILTER (WHERE arm = 'challenger'),
  count(*) FILTER (WHERE arm = 'challenger') / count(*),
  CASE stage WHEN 1 THEN 0.05 WHEN 2 THEN 0.20 WHEN 3 THEN 0.50 WHEN 4 THEN 1.00 END,
  list_sort(list_distinct(list(version)))
FROM ({REQUESTS_SQL}) WHERE stage IS NOT NULL GROUP BY model, stage
"""

ENRICHED_SQL = f"""
SELECT r.request_id, r.model, r.arm, r.ts, r.prediction, r.label, w.source, w.target,
  {', '.join('w.' + f for f in FEATURES)}
FROM ({SCORED_SQL}) r LEFT JOIN wine_samples w ON r.sample_id = w.sample_id
"""

INPUT_QUALITY_SQL = f"""
WITH r AS (SELECT model, CAST(ts AS DATE) AS day, sample_id FROM ({REQUESTS_SQL})),
v AS (SELECT sample_id, source, unnest([{', '.join(f"'{f}'" for f in FEATURES)}]) AS feature,
             unnest([{', '.join(FEATURES)}]) AS raw FROM wine_samples),
s AS (SELECT sample_id, source, feature, CASE WHEN NOT isnan(raw) THEN raw END AS value FROM v),
b AS (SELECT feature, min(value) FILTER (WHERE source = 'train') AS low,
             max(value) FILTER (WHERE source = 'train') AS high FROM s GROUP BY feature)
SELECT r.model, r.day, b.feature, count(*), count(*) FILTER (WHERE s.value IS NULL),
       count(*) FILTER (WHERE s.value < b.low OR s.value > b.high)
FROM r CROSS JOIN b LEFT JOIN s ON s.sample_id = r.sample_id AND s.feature = b.feature
GROUP BY ALL
"""

LATENESS_SQL = f"""
WITH r AS (SELECT *, epoch_us(logged_at) - epoch_us(ts) AS us FROM ({REQUESTS_SQL}))
SELECT model, CAST(ts AS DATE), count(*), count(*) FILTER (WHERE us / 1e6 > 3600),
       count(*) FILTER (WHERE us / 1e6 > 86400), round(avg(us) / 1e6, 3), max(us) / 1e6
FROM r GROUP BY ALL
"""

# Each statement above named and typed as its job returns the rows.
CONFUSION_SQL = typed(
    CONFUSION_SQL,
    "model string, version int, label int, prediction int, requests bigint",
)
METRICS_SQL = typed(
    METRICS_SQL,
    "model string, version int, n bigint, accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double",
)
REPORT_SQL = typed(
    REPORT_SQL,
    "model string, version int, row_label string, precision double, recall double, f1 double, support bigint",
)
CLASS_NAMES_SQL = typed(
    CLASS_NAMES_SQL,
    "request_id bigint, model string, label_name string, prediction_name string",
)
COMPARE_SQL = typed(
    COMPARE_SQL,
    "model string, metric string, champion double, challenger double, pct_change double, decision string",
)
AB_ASSIGNMENT_SQL = typed(
    AB_ASSIGNMENT_SQL,
    "request_id bigint, arm string",
)
AB_ARM_SQL = typed(
    AB_ARM_SQL,
    "model string, arm string, requests bigint, accuracy double, mean_latency_ms double, p95_latency_ms double, errors bigint, error_rate double",
)
ROLLOUT_SQL = typed(
    ROLLOUT_SQL,
    "model string, stage int, champion_requests bigint, challenger_requests bigint, champion_accuracy double, challenger_accuracy double, verdict string",
)
DAILY_SQL = typed(
    DAILY_SQL,
    "model string, day date, n bigint, accuracy double, f1 double, accuracy_degradation double, f1_degradation double, requires_retraining boolean, reason string",
)
PAGE_SQL = typed(
    PAGE_SQL,
    "request_id bigint, ts timestamp, logged_at timestamp, model string, version int, arm string, stage int, sample_id bigint, champion_pred int, challenger_pred int, label int, latency_ms double, is_error boolean",
)
TRAFFIC_SHARE_SQL = typed(
    TRAFFIC_SHARE_SQL,
    "model string, stage int, requests bigint, challenger_requests bigint, challenger_share double, planned_share double, versions array<int>",
)
ENRICHED_SQL = typed(
    ENRICHED_SQL,
    "request_id bigint, model string, arm string, ts timestamp, prediction int, label int, source string, target int, alcohol double, malic_acid double, ash double, alcalinity_of_ash double, magnesium double, total_phenols double, flavanoids double, nonflavanoid_phenols double, proanthocyanins double, color_intensity double, hue double, od280_od315_of_diluted_wines double, proline double",
)
LATENESS_SQL = typed(
    LATENESS_SQL,
    "model string, day date, requests bigint, late_over_hour bigint, late_over_day bigint, mean_delay_s double, max_delay_s double",
)
INPUT_QUALITY_SQL = typed(
    INPUT_QUALITY_SQL,
    "model string, day date, feature string, requests bigint, missing bigint, out_of_range bigint",
)
