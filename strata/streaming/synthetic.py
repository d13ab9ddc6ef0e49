"""A replayable stream of synthetic rows.

The Python stream reader only hands out id ranges: each micro-batch is the
next ``num_rows`` ids, until exactly ``max_rows``.  Offsets are the next id,
so Spark's checkpoint alone decides where a restarted stream resumes, and an
offset range always maps to the same ids.  The row values are then computed
from the ids by the same column expressions as the batch generator, on the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from strata.sources.synthetic import DEFAULT_SCHEMA, generate

SOURCE_NAME = "synthetic_id_ranges"


class IdRangeReader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict):
        self.num_rows = int(options.get("num_rows", 2))
        self.max_rows = int(options.get("max_rows", 1000))

    def initialOffset(self) -> dict:
        return {"offset": 0}

    def read(self, start: dict):
        first = int(start["offset"])
        if first >= self.max_rows:
            return iter([]), start
        last = min(first + self.num_rows, self.max_rows)
        return iter([(first, last)]), {"offset": last}

    def readBetweenOffsets(self, start: dict, end: dict):
        first, last = int(start["offset"]), int(end["offset"])
        return iter([(first, last)] if last > first else [])

    def commit(self, end: dict) -> None:
        return None


class IdRangeSource(DataSource):
    """Stream of ``(start, end)`` id ranges; see ``IdRangeReader``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "start bigint, end bigint"

    def simpleStreamReader(self, schema):
        return IdRangeReader(self.options)


def synthetic_stream(spark: SparkSession, schema: str = DEFAULT_SCHEMA, num_rows: int = 2,
                     max_rows: int = 1000, seed: int = 0) -> DataFrame:
    """Streaming DataFrame of generated rows, ``num_rows`` ids per micro-batch."""
    spark.dataSource.register(IdRangeSource)
    ranges = (spark.readStream.format(SOURCE_NAME).option("num_rows", str(num_rows))
              .option("max_rows", str(max_rows)).load())
    ids = ranges.select(F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("id"))
    return generate(ids, schema, seed)
