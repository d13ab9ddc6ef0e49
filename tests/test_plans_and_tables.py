"""Physical-plan properties and table write modes."""

import pytest
from pyspark.sql import functions as F

from strata.plans import layers
from strata.sources.tables import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layered_gold_runs_without_python(spark, sf001):
    silver = layers.silver_rows(spark.read.parquet(f"{sf001}/fake_rows.parquet"))
    gold = layers.gold_rows(silver, spark.read.parquet(f"{sf001}/spend_lookup.parquet"))
    plan = _plan(gold)
    assert "EvalPython" not in plan and "Python" not in plan


def test_parquet_scan_prunes_and_pushes(spark, sf001):
    df = spark.read.parquet(f"{sf001}/pii_people.parquet").where(F.col("state") == "Texas").select("id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Texas)]" in plan
    assert "ReadSchema: struct<id:bigint,state:string>" in plan


def test_write_modes(spark, tmp_path):
    lake = Lake(spark, "modes_test", str(tmp_path / "lake"))
    first, second = spark.range(3), spark.range(10, 15)
    lake.overwrite(first, "t")
    lake.overwrite(second, "t")
    assert sorted(r.id for r in lake.read("t").collect()) == list(range(10, 15))
    lake.append(first, "t")
    assert lake.read("t").count() == 8
    lake.write_if_absent(first, "u", on_exists="ignore")
    lake.write_if_absent(second, "u", on_exists="ignore")
    assert sorted(r.id for r in lake.read("u").collect()) == [0, 1, 2]
    with pytest.raises(Exception):
        lake.write_if_absent(second, "u", on_exists="error")
