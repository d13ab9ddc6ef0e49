"""Synthetic rows: shapes, ranges, repeatability and stream replay."""

import re

from strata.plans import synthetic as jobs
from strata.sources import synthetic
from tests.oracle import rows_of_spark

SCHEMA = "id int, name string, date string, zipcode string, state string, n int, d date, other string, x bigint"


def test_rows_follow_field_rules(spark):
    rows = synthetic.synthetic_rows(spark, SCHEMA, 500, seed=3).collect()
    assert sorted(r.id for r in rows) == list(range(500))
    for r in rows:
        assert r.name and " " in r.name
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.date)
        assert re.fullmatch(r"\d{5}", r.zipcode)
        assert r.state in synthetic.US_STATES
        assert 1 <= r.n <= 100000 and r.d is not None and r.other and r.x is None


def test_same_rows_on_any_partitioning_other_seed_differs(spark):
    a = rows_of_spark(synthetic.synthetic_rows(spark, SCHEMA, 300, seed=3, partitions=1))
    b = rows_of_spark(synthetic.synthetic_rows(spark, SCHEMA, 300, seed=3, partitions=7))
    c = rows_of_spark(synthetic.synthetic_rows(spark, SCHEMA, 300, seed=4))
    assert a == b and a != c


def test_stream_equals_batch_after_restart(spark, sf001):
    got = jobs.synthetic_stream_rows(spark, sf001, num_rows=10, max_rows=200)
    want = jobs.synthetic.synthetic_rows(spark, jobs.stand_in_schema(spark, sf001, "fake_rows"), 200, jobs.SEED)
    assert got.count() == 200
    assert rows_of_spark(got) == rows_of_spark(want)


def test_people_constraints(spark, sf001):
    df = jobs.synthetic_people(spark, sf001, n=2000)
    rows = df.collect()
    assert sorted(r.id for r in rows) == list(range(1, 2001))
    import datetime as dt
    as_of = dt.date(2024, 6, 30)
    for r in rows:
        assert all(v is not None for v in r)
        assert r.email.count("@") == 1 and not r.email.startswith("@") and not r.email.endswith("@")
        assert re.fullmatch(r"[0-9-]+", r.phone_number) and re.fullmatch(r"[0-9-]+", r.ssn)
        assert re.fullmatch(r"\d{5}", r.postal_code) and r.state in synthetic.US_STATES
        age = as_of.year - r.date_of_birth.year - ((as_of.month, as_of.day) < (r.date_of_birth.month, r.date_of_birth.day))
        assert 18 <= age <= 90
        assert 30000 <= r.income <= 150000 and round(r.income, 2) == r.income
    assert df.columns == spark.read.parquet(f"{sf001}/pii_people.parquet").columns
