"""Input in an unusual order or form changes no result and stops no job."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.csv import parse_people
from strata.plans.serving import latency_p95_approx
from strata.session import read_table, run_dir
from strata.sources.landing import landing_lines
from strata.streaming import requests


def test_request_streams_count_every_request_in_any_order(spark, tables_root):
    log = read_table(spark, f"{tables_root}/sf0.001", "prediction_log")
    expected = log.select("request_id").distinct().count()
    root = run_dir(spark, "late-requests")
    landing = f"{root}/landing"
    days = log.select(F.dayofyear("logged_at") % 3).distinct().count()
    for part in reversed(range(days)):
        log.where(F.dayofyear("logged_at") % 3 == part).repartition(6, F.rand(1)).write.mode("append").parquet(landing)
        stream = lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 4).parquet(landing)
        requests.start_dedup(stream(), f"{root}/clean", f"{root}/c1").awaitTermination()
        requests.start_ab_metrics(stream(), f"{root}/ab", f"{root}/c2").awaitTermination()
        requests.start_hourly_traffic(stream(), f"{root}/hourly", f"{root}/c3").awaitTermination()
    clean = requests.request_table(spark, f"{root}/clean", log)
    assert clean.count() == clean.select("request_id").distinct().count() == expected
    total = requests.ab_metrics_table(spark, f"{root}/ab").agg(F.sum(F.col("requests") + F.col("errors"))).first()[0]
    assert total == requests.hourly_traffic_table(spark, f"{root}/hourly").agg(F.sum("requests")).first()[0] == expected


def test_requests_are_stored_once_with_few_index_pieces(spark, tmp_path, monkeypatch):
    # Made-up requests; half of them have no time, and every batch repeats older ones.
    monkeypatch.setattr(requests, "MOST_PIECES", 3)
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sink = str(tmp_path)
    for batch in range(6):
        rows = [(i, at if i % 2 else None) for i in range(batch * 5, batch * 10 + 10)]
        log = spark.createDataFrame(rows, "request_id bigint, ts timestamp")
        for _ in range(2 if batch in (2, 5) else 1):
            requests.store_new_requests(log, batch, sink)
    stored = [r.request_id for r in requests.request_table(spark, sink, log).collect()]
    assert sorted(stored) == list(range(60))
    pieces = requests.index_pieces(spark, sink)
    assert {p["day"] for p in pieces} == {"2024-01-01", requests.NO_DAY} and len(pieces) <= 6


def test_csv_with_odd_names_numbers_and_many_quotes(spark, tmp_path):
    folder = tmp_path / "d 1"
    folder.mkdir()
    wide = ",".join(f'"q,{i}"' for i in range(10_000))
    (folder / "é a+b.csv").write_text(f'id,name,age\n1,"Lee, Ann",99999999999\n2,{wide}\n', encoding="utf-8")
    rows = sorted(parse_people(landing_lines(spark, str(tmp_path))).collect())
    assert [(r.id, r.name, r.age, r.source_file) for r in rows] == [(1, "Lee, Ann", None, "d 1/é a+b.csv"), (2, "q,0", None, "d 1/é a+b.csv")]


def test_requests_without_latency_are_counted(spark, odd_dir):
    log = read_table(spark, odd_dir, "prediction_log").where("NOT is_error")
    counted = latency_p95_approx(spark, odd_dir).agg(F.sum("requests")).first()[0]
    assert counted == log.select("request_id").distinct().count()
