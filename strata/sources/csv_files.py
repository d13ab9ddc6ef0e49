"""CSV files of any size, each read by as many tasks as it has blocks.

A line feed ends a record only outside quoted text, that is after an even number of
quotes, so no task can tell from its own block where records begin.  The quotes of
every block are counted first.  Their sums tell each block how it starts, and then
all blocks are cut into records at the same time.  Only records with line breaks in
them are put together from several lines, wherever the blocks were cut.

Every file is read by its own header: columns are matched by name, whatever their
order, and one that a file lacks is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import stored
from strata.sources.landing import before_block, qualified, text_lines

#: How fields are written: quotes inside quoted text are doubled, line breaks are kept.
FORMAT = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def lines_by_block(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """``(file_name, arrived_at, block, line, at)``: ``at`` orders the lines of one block.

    Of the files below ``path`` all are read, or only ``files``.
    """
    return text_lines(spark.read, files or path, qualified(spark, path)).withColumn("at", F.monotonically_increasing_id())


def _quotes() -> Column:
    return F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))


def records(lines: DataFrame) -> DataFrame:
    """``(file_name, arrived_at, record_no, record)`` from lines by block; the header is record 1.

    Line breaks in quoted text stay as they are.  A quote that is never closed makes
    the rest of its file one record.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.sum(_quotes()).alias("quotes"))
    block = Window.partitionBy("file_name", "block").orderBy("at")
    quotes_before = F.col("before") + F.coalesce(F.sum(_quotes()).over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.join(before_block(blocks, "quotes"), ["file_name", "block"]).withColumn("begins", (quotes_before % 2 == 0).cast("int")).drop("before")
    marked = marked.withColumn("begun", F.sum("begins").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    marked = stored(marked.withColumn("whole", (F.col("begins") == 1) & (_quotes() % 2 == 0)), "csv-lines")

    begun = before_block(marked.groupBy("file_name", "block").agg(F.sum("begins").alias("records")), "records")
    numbered = marked.join(begun, ["file_name", "block"]).withColumn("record_no", F.col("before") + F.col("begun"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    broken = numbered.where("NOT whole").groupBy("file_name", "record_no").agg(
        F.min("arrived_at").alias("arrived_at"), F.array_join(F.transform(pieces, lambda p: p["line"]), "\n").alias("record")
    )
    columns = ["file_name", "arrived_at", "record_no", "record"]
    whole = numbered.where("whole").withColumnRenamed("line", "record").select(columns)
    return whole.unionByName(broken.select(columns)).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def read_csv_files(spark: SparkSession, path: str, schema: str | StructType, empty_is_null: bool = True, files: list[str] | None = None) -> DataFrame:
    """The rows of all CSV files below ``path``, or of ``files`` there, with the columns of ``schema`` by header name.

    Adds ``file_name``, ``arrived_at`` and ``record_no``.  Header names are compared
    without case and outer spaces.  Text comes back as written; a value that does not
    fit its column's type is NULL.  An empty field is NULL; a quoted empty one is
    empty text unless ``empty_is_null``.  Blank lines are no rows.
    """
    wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    found = records(lines_by_block(spark, path, files))
    found = stored(found.where("record != '' OR record_no = 1"), "csv-records")
    headers = found.where("record_no = 1").select("file_name", F.regexp_replace("record", "^\ufeff", "").alias("header"))
    # Commas bound the number of fields, whatever the quotes say.
    width = 1 + (headers.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0] or 0)
    positions = ", ".join(f"f{i} STRING" for i in range(width))

    def fields(record: str) -> Column:
        # The reader turns its null value and unquoted empty fields into NULL; no text holds U+FFFF.
        parsed = F.from_csv(record, positions, FORMAT | {"nullValue": "\uffff", "emptyValue": ""})
        return F.array(*[parsed[f"f{i}"] for i in range(width)])

    names = headers.select("file_name", F.transform(fields("header"), lambda name: F.lower(F.trim(name))).alias("names"))
    rows = found.where("record_no > 1").join(names, "file_name").withColumn("fields", fields("record"))

    def column(name: str) -> Column:
        value = F.get("fields", F.array_position("names", F.lit(name.lower())).cast("int") - 1)
        return F.nullif(value, F.lit("")) if empty_is_null else value

    return rows.select(*[column(f.name).try_cast(f.dataType).alias(f.name) for f in wanted], "file_name", "arrived_at", "record_no")
