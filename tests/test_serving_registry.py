"""Serving-log and registry jobs, checked against plain SQL."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quantiles import exact_percentile
from strata.plans import promotion, registry, robustness, serving
from tests.oracle import assert_same, duck

CASES = [
    (serving.confusion_matrix_by_model, serving.CONFUSION_SQL),
    (serving.classification_metrics_by_model, serving.METRICS_SQL),
    (serving.classification_report_by_model, serving.REPORT_SQL),
    (serving.predictions_with_class_names, serving.CLASS_NAMES_SQL),
    (serving.champion_challenger_compare, serving.COMPARE_SQL),
    (serving.ab_assignment, serving.AB_ASSIGNMENT_SQL),
    (serving.ab_arm_metrics, serving.AB_ARM_SQL),
    (serving.rollout_stage_verdicts, serving.ROLLOUT_SQL),
    (serving.daily_performance_monitor, serving.DAILY_SQL),
    (serving.prediction_log_page, serving.PAGE_SQL),
    (promotion.promote_challengers, promotion.PROMOTED_SQL),
    (robustness.accuracy_by_feature_range, robustness.ACCURACY_BY_RANGE_SQL),
    (serving.rollout_traffic_share, serving.TRAFFIC_SHARE_SQL),
    (serving.served_requests_enriched, serving.ENRICHED_SQL),
    (serving.log_arrival_lateness, serving.LATENESS_SQL),
    (serving.serving_input_quality, serving.INPUT_QUALITY_SQL),
    (registry.latest_run_metrics, registry.LATEST_SQL),
    (registry.recent_versions, registry.RECENT_VERSIONS_SQL),
    (registry.promotion_gate, registry.PROMOTION_SQL),
    (registry.alias_resolution, registry.ALIAS_SQL),
    (registry.run_leaderboard, registry.LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, job, sql, which):
    folder = f"{tables_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_latency_p95_approx_rank_bound(spark, sf001):
    got = serving.latency_p95_approx(spark, sf001)
    con = duck(sf001)
    con.register("approx", got.toPandas())
    bad = con.execute("""
        WITH r AS (SELECT DISTINCT * FROM prediction_log WHERE NOT is_error),
        c AS (SELECT a.model, a.arm, a.day, a.requests, a.p95_latency_ms,
                     count(*) FILTER (WHERE r.latency_ms <= a.p95_latency_ms) AS le,
                     count(*) AS k, count(*) FILTER (WHERE r.latency_ms = a.p95_latency_ms) AS hit
              FROM approx a JOIN r ON r.model = a.model AND r.arm = a.arm AND CAST(r.ts AS DATE) = a.day
              GROUP BY ALL)
        SELECT * FROM c WHERE k <> requests OR hit = 0
           OR abs(le - 0.95 * k) > greatest(0.01 * k, 1)
              AND (le - hit > 0.95 * k + greatest(0.01 * k, 1) OR le < 0.95 * k - greatest(0.01 * k, 1))
        """).fetchall()
    assert bad == []


def test_distinct_samples_within_tolerance(spark, sf001):
    got = serving.distinct_samples_approx(spark, sf001).toPandas()
    con = duck(sf001)
    con.register("approx", got)
    bad = con.execute("""
        SELECT * FROM approx a JOIN (SELECT model, CAST(ts AS DATE) AS day, count(DISTINCT request_id) AS r,
                                            count(DISTINCT sample_id) AS s FROM prediction_log GROUP BY ALL) e
        USING (model, day) WHERE a.requests <> e.r OR abs(a.approx_samples - e.s) > 0.1 * e.s""").fetchall()
    assert bad == []


def test_exact_percentile_on_skewed_groups(spark):
    # Made-up values: one group holds most rows, one group has a single value,
    # and repeated values straddle the wanted rank.
    rows = [("big", float(i % 997)) for i in range(50000)] + [("spread", i * 0.5) for i in range(60000)] + [("one", 3.0)] + \
           [("ties", v) for v in [1.0] * 10 + [2.0] * 10 + [None]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.p for r in exact_percentile(df, ["g"], "v", 0.95, alias="p").collect()}
    want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", 0.95).alias("p")).collect()}
    assert got == pytest.approx(want)


def test_page_with_many_copies(spark):
    # Made-up log: the first request is repeated more times than a page holds.
    rows = [(1, 10)] * 40 + [(i, 10 + i) for i in range(2, 30)]
    df = spark.createDataFrame(rows, "request_id bigint, ts bigint")
    got = [r.request_id for r in serving.page(df, ["ts", "request_id"], "request_id", 5, 10).collect()]
    assert got == list(range(6, 16))


def test_page_far_from_the_start(spark, monkeypatch):
    # Made-up log: copies, and one time that a third of all requests share.
    monkeypatch.setattr(serving, "EARLY_ROWS", 40)
    rows = [(i * 7 % 3001, 500 if i % 3 == 0 else i % 997) for i in range(3001)]
    df = spark.createDataFrame(rows + rows[:700], "request_id bigint, ts bigint")
    want = sorted((ts, i) for i, ts in set(rows))
    for offset in (41, 1500, 1733, 2990, 3001):
        got = [(r.ts, r.request_id) for r in serving.page(df, ["ts", "request_id"], "request_id", offset, 15).collect()]
        assert got == want[offset : offset + 15]


def test_lookup_join_salting_matches_plain_join(spark):
    from strata.operators.joins import lookup_join
    # Made-up rows: key 0 holds most of the big side; key 7 has no lookup row.
    big = spark.createDataFrame([(i, 0 if i % 3 else i % 50) for i in range(6000)] + [(9999, 7), (10000, None)],
                                "rid bigint, k bigint")
    look = spark.createDataFrame([(k, f"v{k}") for k in range(50)], "k bigint, v string")
    for how in ("left", "inner"):
        got = sorted(map(tuple, lookup_join(big, look, "k", how, fraction=0.5).select("rid", "k", "v").collect()),
                     key=str)
        want = sorted(map(tuple, big.join(look, "k", how).select("rid", "k", "v").collect()), key=str)
        assert got == want


def test_input_quality_counts_missing_and_unseen_values(spark):
    # Made-up samples: training spans 1 to 3 for f and has no value of g.
    nan = float("nan")
    samples = spark.createDataFrame(
        [(1, "train", 1.0, None), (2, "train", 3.0, nan), (3, "train", nan, None), (4, "live", 3.5, 1.0), (5, "live", None, 2.0)],
        "sample_id bigint, source string, f double, g double",
    )
    reqs = spark.createDataFrame([("m", s) for s in (1, 2, 3, 4, 4, 5, 99)], "model string, sample_id bigint").withColumn("ts", F.lit("2024-01-01").cast("timestamp"))
    got = {r.feature: (r.requests, r.missing, r.out_of_range) for r in serving.input_quality(reqs, samples, ["f", "g"]).collect()}
    assert got == {"f": (7, 3, 2), "g": (7, 4, 0)}


def test_promotion_and_rollback_move_aliases(spark):
    # Made-up registry: model b has no champion yet, model c is not chosen.
    rows = [("a", "champion", 1), ("a", "challenger", 2), ("a", "previous_champion", 0), ("a", "canary", 2), ("b", "challenger", 5), ("c", "champion", 7), ("c", "challenger", 8)]
    aliases, models = spark.createDataFrame(rows, "model string, alias string, version int"), spark.createDataFrame([("a",), ("b",)], "model string")
    after = promotion.promote(aliases, models)
    assert {tuple(r) for r in after.collect()} == {("a", "champion", 2), ("a", "previous_champion", 1), ("a", "canary", 2), ("b", "champion", 5), *rows[5:]}
    back = promotion.roll_back(after, models)
    assert {tuple(r) for r in back.collect()} == {("a", "champion", 1), ("a", "previous_champion", 1), ("a", "rolled_back", 2), ("a", "canary", 2), ("b", "champion", 5), *rows[5:]}
