"""CSV files cut into many blocks give the same rows as one reader that takes them whole."""

import csv
import random

import pytest

from strata.sources.csv_files import lines_by_block, read_csv_files

SCHEMA = "id bigint, name string, note string, score double, day date"


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, rows, header, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


def text(rng):
    return "".join(rng.choice(["a", "é", " ", ",", '"', "\n", "\r\n", "b c", "'", "\\"]) for _ in range(rng.randrange(0, 40)))


def test_one_file_in_many_blocks(spark, tmp_path, small_blocks):
    rng = random.Random(7)
    rows = [(i, text(rng), "x" * rng.choice([0, 3, 2000 if i % 97 == 0 else 5])) for i in range(1200)]
    write(tmp_path / "in" / "big.csv", rows, ["id", "name", "note"])
    lines = lines_by_block(spark, str(tmp_path / "in"))
    assert lines.select("block").distinct().count() > 8
    found = read_csv_files(spark, str(tmp_path / "in"), SCHEMA)
    assert sorted((r.id, r.name or "", r.note or "") for r in found.collect()) == rows
    assert {r.record_no for r in found.collect()} == set(range(2, 1202))


def test_each_file_has_its_own_header(spark, tmp_path, small_blocks):
    rng = random.Random(9)
    first = [(i, text(rng), i / 4, "2024-02-29") for i in range(200)]
    second = [("2023-01-31", f"n{i}\nm", i, "extra") for i in range(200, 260)]
    write(tmp_path / "a" / "one+1.csv", first, [" ID", "Name", "score", "day"], "\r\n")
    write(tmp_path / "b" / "two 2.csv", second, ["day", "name", "id", "other"])
    write(tmp_path / "c.csv", [], ["id"])
    (tmp_path / "d.csv").write_text('﻿id,score\n\n7,\n"8","oops"\n')
    found = {(r.file_name, r.id): r for r in read_csv_files(spark, str(tmp_path), SCHEMA).collect()}
    assert len(found) == 262
    assert all((found["a/one+1.csv", i].name or "", found["a/one+1.csv", i].score, str(found["a/one+1.csv", i].day)) == (n, s, d) for i, n, s, d in first)
    assert all(found["b/two 2.csv", i].name == n and found["b/two 2.csv", i].score is None for _, n, i, _ in second)
    assert [found["d.csv", i].score for i in (7, 8)] == [None, None]


def test_empty_text_is_kept_apart_from_null_on_demand(spark, tmp_path):
    (tmp_path / "e.csv").write_text('id,name,note\n1,"",\n2,,""\n')
    rows = lambda **options: sorted((r.id, r.name, r.note) for r in read_csv_files(spark, str(tmp_path), SCHEMA, **options).collect())
    assert rows(empty_is_null=False) == [(1, "", None), (2, None, "")]
    assert rows() == [(1, None, None), (2, None, None)]
