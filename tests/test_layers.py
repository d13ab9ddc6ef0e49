"""Layered tables and quality rules, checked against plain SQL."""

import pytest

from strata.plans import layers
from tests.oracle import assert_same, duck

CASES = [
    (layers.layered_batch_refresh, layers.GOLD_ROWS_SQL),
    (layers.layer_quality_report, layers.LAYER_RULE_COUNTS_SQL),
    (layers.quality_rules_by_tag, layers.RULES_BY_TAG_SQL),
    (layers.silver_quarantine, layers.QUARANTINED_ROWS_SQL),
    (layers.bronze_profile, layers.BRONZE_PROFILE_SQL),
    (layers.gold_spend_by_state, layers.SPEND_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, job, sql, which):
    folder = f"{tables_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_bronze_properties_and_rule_totals(spark, sf001):
    run = layers._run(spark, sf001)
    props = run.lake.properties("bronze")
    assert props["quality"] == "bronze" and props["layer"] == "landing"
    bronze_rows = run.lake.read("bronze").count()
    gold_rows = run.lake.read("gold").count()
    for layer, _, passed, failed in run.quality:
        assert passed + failed == (bronze_rows if layer == "bronze" else gold_rows)


def test_full_refresh_replaces(spark, sf001):
    run = layers._run(spark, sf001)
    first = run.lake.read("gold").count()
    layers.refresh(spark, spark.read.parquet(f"{sf001}/fake_rows.parquet"),
                   spark.read.parquet(f"{sf001}/spend_lookup.parquet"), run.lake)
    assert run.lake.read("gold").count() == first
