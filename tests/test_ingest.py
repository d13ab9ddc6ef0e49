"""CSV landing jobs: SQL checks on the landed lines and folder reads."""

import pytest
from pyspark.sql import functions as F

from strata.operators import csv
from strata.plans import ingest, reconciliation
from strata.sources.landing import landing_lines, text_lines
from strata.sources.tables import Lake
from tests.oracle import assert_same, duck

CASES = [
    (ingest.csv_rejected_lines, ingest.REJECTED_SQL),
    (ingest.csv_header_history, ingest.HEADER_HISTORY_SQL),
    (ingest.people_latest_from_drops, ingest.LATEST_SQL),
    (ingest.csv_resent_files, ingest.RESENT_SQL),
    (reconciliation.people_feed_reconciliation, reconciliation.RECONCILED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, job, sql, which):
    folder = f"{tables_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def _write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_folder_with_differing_headers(spark, tmp_path):
    # Made-up landing files: a wider file, reordered and upper-case headers,
    # quoted names, bad numbers, blank and short lines.
    land = tmp_path / "landing"
    _write(land, "d1/file1.csv", "id,name,age\n1,ann,19\n2,\"b, c\",31\n3,cy,n/a\n\n\n")
    _write(land, "d1/file3.csv", "id,name,age,is_valid\n4,dee,29,true\n5,eve,45,false\n6,fay,,maybe\n")
    _write(land, "d2/file4.csv", "name,age,id\n gil ,40,7\nhal,-1,8\n")
    _write(land, "d2/file5.csv", "ID,Name,Age\n9,ivy\n10,jo,20,extra\n")
    _write(land, "d2/empty.csv", "id,name,age\n")
    lake = Lake(spark, "ingest_test", str(tmp_path / "lake"))
    n = ingest.load_folder(spark, str(land), lake, clock=F.lit("2024-01-01 00:00:00").cast("timestamp"))
    got = {r.id: r for r in lake.read("people").collect()}
    assert n == 10 and len(got) == 10
    assert got[2].name == "b, c" and got[2].age_plus_id == 33 and got[2].is_valid is None
    assert got[3].age is None and got[3].age_plus_id is None
    assert got[4].is_valid is True and got[6].is_valid is None and got[6].age is None
    assert got[7].name == " gil " and got[7].age == 40 and got[7].source_file == "d2/file4.csv"
    assert got[8].age == -1
    assert got[9].age is None and got[10].age == 20


def test_large_files_are_split_and_numbered(spark, tmp_path):
    folder = tmp_path / "landing"
    for name, rows in (("big", 6000), ("small", 3)):
        _write(folder, f"{name}.csv", "id,name,age\n" + "".join(f"{i},{name}{i},{i % 90}\n" for i in range(2, rows + 2)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        assert text_lines(spark.read, str(folder), "").select("block").distinct().count() > 5
        found = landing_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.header for r in found} == {"id,name,age"} and len(found) == 6000 + 3 + 4
    assert all(r.line == "" or r.line_no == 1 or r.line.startswith(f"{r.line_no},") for r in found)


def test_rejected_reasons(spark, tmp_path):
    land = tmp_path / "landing"
    _write(land, "a.csv", "id,name,age\n1,ann,19\nx,bob,3\n2,cy,n/a\n3,dee\n4,eve,\n5,\"f, g\",7\n")
    lines = landing_lines(spark, str(land))
    got = {r.line_no: r.reason for r in csv.rejected_lines(lines).collect()}
    assert got == {3: "bad_id", 4: "bad_age", 5: "field_count"}


def test_csv_scan_one_layout(spark, tmp_path):
    from strata.sources.landing import csv_scan
    land = tmp_path / "plain"
    _write(land, "a.csv", "id,name,age\n1,ann,19\n2,bob,31\n")
    _write(land, "b.csv", "id,name,age\n3,cy,26\n")
    df = csv_scan(spark, str(land))
    assert dict(df.dtypes)["age"] == "int"
    assert df.agg(F.sum(F.col("age") + F.col("id"))).first()[0] == 20 + 33 + 29


def test_first_load_keeps_text_and_an_existing_table(spark, tmp_path):
    # Made-up exports with text that CSV readers often change.
    land = tmp_path / "exports"
    _write(land, "a.csv", 'id,note,age\n1," a, ""b"" ",007\n2,"two\r\nlines",\n3,,5\n')
    _write(land, "b.csv", 'id,note,age\n4, \\ ,0\n5,"",1\n')
    lake = Lake(spark, "first_load_test", str(tmp_path / "lake"))
    load = lambda folder: ingest.first_load(spark, str(folder), lake, "people", "id bigint, note string, age string")
    rows = lambda: {r.id: (r.note, r.age) for r in lake.read("people").collect()}
    want = {1: (' a, "b" ', "007"), 2: ("two\r\nlines", None), 3: (None, "5"), 4: (" \\ ", "0"), 5: (None, "1")}
    assert load(land) == 5 and rows() == want
    _write(tmp_path / "more", "c.csv", "id,note,age\n9,new,9\n")
    assert load(tmp_path / "more") == 0 and rows() == want
