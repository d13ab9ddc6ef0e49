"""Column helpers and user functions."""

from pyspark.sql import functions as F

from strata import functions as sf


def test_split_concat_and_cast_add(spark):
    # Made-up values, including NULL and malformed text.
    df = spark.createDataFrame([("a#b#c", "1", "2"), ("solo", "x", "3"), (None, None, "4")], "s string, a string, b string")
    rows = df.select(sf.split_concat("s", "#", 1, "***#").alias("m"), sf.cast_add("a", "b").alias("t")).collect()
    assert [tuple(r) for r in rows] == [("***#b", 3), (None, None), (None, None)]


def test_audit_columns_fixed_clock(spark):
    df = sf.audit_columns(spark.range(2), at=F.lit("2024-01-01 00:00:00").cast("timestamp"), user=F.lit("job"))
    assert {(str(r.processed_at), r.processed_by) for r in df.collect()} == {("2024-01-01 00:00:00", "job")}


def test_in_values_exact(spark):
    df = spark.createDataFrame([("Texas",), ("texas",), (None,)], "s string")
    assert [r[0] for r in df.select(sf.in_values("s", ["Texas", "Ohio"])).collect()] == [True, False, False]


def test_udf_equals_expression_and_keeps_null(spark):
    df = spark.createDataFrame([(1,), (None,), (41,)], "x long")
    got = df.select(sf.add_one_udf()("x").alias("u"), (F.col("x") + 1).alias("e")).collect()
    assert all(r.u == r.e for r in got)


def test_sql_function_mask(spark):
    sf.register_sql_function(spark, "mask_mail", "e STRING", "STRING",
                             "CASE WHEN instr(e, '@') > 0 THEN concat('***@', split(e, '@')[1]) END")
    got = [r[0] for r in spark.sql("SELECT mask_mail(e) FROM VALUES ('x@y.z'), ('nope') AS t(e)").collect()]
    assert got == ["***@y.z", None]
