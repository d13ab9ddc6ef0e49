"""Gates, reports and training runs over small made-up tables with results worked out by hand."""

import datetime as dt

import pytest
from strata.plans.serving import FEATURES
from strata.session import read_table
from strata.sources.tables import Lake

ONE_SETTING = {"n_estimators": [5], "max_depth": [3], "min_samples_split": [2], "min_samples_leaf": [1]}


@pytest.fixture
def tables(spark, tables_root, tmp_path):
    """Made-up samples of three separable classes and a made-up serving log.

    Model "good" is always right.  Model "weak" answers 0 to ten requests, five of class 1.
    """
    real = lambda name: read_table(spark, f"{tables_root}/sf0.001", name)

    def store(name, rows):
        spark.createDataFrame(rows, real(name).schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def build(live_factor):
        at = dt.datetime(2024, 1, 1)
        # Few distinct values, so that forests, which cut features into bins, can separate the classes.
        values = lambda i, factor: [factor * (10.0 * (i % 3 + 1) + i % 5 / 10) for _ in FEATURES]
        store("wine_samples", [
            (i + 1000 * (source == "live"), at, source, *values(i, live_factor if source == "live" else 1), i % 3, "made-up")
            for source in ("train", "live") for i in range(150)
        ])
        requests = [("good", 1, i % 3, i % 3) for i in range(10)] + [("weak", 2, 0, i % 2) for i in range(10)]
        store("prediction_log", [
            (n, at, at, model, version, "champion", 1, n, answer, None, label, 10.0, False)
            for n, (model, version, answer, label) in enumerate(requests)
        ])
        real("model_versions").write.parquet(f"{tmp_path}/model_versions.parquet")
        return str(tmp_path)

    return build


def test_full_refresh_replaces_tables(spark):
    lake = Lake.for_job(spark, "refresh_test")
    lake.overwrite(spark.range(3), "t")
    again = Lake.for_job(spark, "refresh_test")
    again.overwrite(again.read("t").where("id > 0"), "t")
    assert sorted(r.id for r in lake.read("t").collect()) == [1, 2]
