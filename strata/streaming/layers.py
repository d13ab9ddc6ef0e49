"""Streaming bronze and silver tables.

Bronze appends landed rows as they are; silver reads bronze incrementally
(the bronze sink's commit log makes it an exactly-once source) and parses
dates strictly, leaving names untouched.  Each table has its own checkpoint,
so either can be stopped and restarted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import parse_date_strict
from strata.plans.sql import typed


def _append(stream: DataFrame, path: str, checkpoint: str):
    return (stream.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def silver_stream(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("id").cast("bigint").alias("id"), "name", parse_date_strict("date").alias("date"),
        "zipcode", "state",
    )


def refresh(spark: SparkSession, landed: DataFrame, root: str) -> None:
    """Run bronze, then silver, over everything new since the last run."""
    _append(landed, f"{root}/bronze", f"{root}/_checkpoints/bronze").awaitTermination()
    bronze = spark.readStream.schema(landed.schema).parquet(f"{root}/bronze")
    _append(silver_stream(bronze), f"{root}/silver", f"{root}/_checkpoints/silver").awaitTermination()


SILVER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("zipcode", T.StringType()),
    T.StructField("state", T.StringType()),
])


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/silver")


# The same question in plain SQL (DuckDB dialect), used to check the job.
SILVER_STREAM_SQL = """
SELECT id, name,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       zipcode, state
FROM fake_rows
"""

# Each statement above named and typed as its job returns the rows.
SILVER_STREAM_SQL = typed(
    SILVER_STREAM_SQL,
    "id bigint, name string, date date, zipcode string, state string",
)
