"""Landing folders of CSV files, read as lines with their file and number.

Large files are split at line ends, so a file is read by as many tasks as it has
blocks.  Lines are counted by block first; with the counts of the blocks before it,
each block numbers its own lines.  A file's first line is the header of them all.
The same reader works as a stream, so newly landed files are picked up exactly once
per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as Spark reports file paths."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")


def file_name(root: str) -> Column:
    """The path of a row's file below ``root``."""
    # Spark reports paths percent-encoded, with a plus sign left as it is.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return F.when(path.startswith(f"{root}/"), F.substring(path, len(root) + 2, 1 << 30)).otherwise(path)


def text_lines(reader: DataFrameReader | DataStreamReader, path: str | list[str], root: str) -> DataFrame:
    """``(file_name, arrived_at, block, line)``: lines below ``root`` with the block of the file they begin in."""
    text = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").format("text").load(path)
    return text.select(
        file_name(root).alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
    )


def before_block(blocks: DataFrame, count: str) -> DataFrame:
    """``(file_name, block, before)``: the sum over all earlier blocks of a file; a file has few blocks."""
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file_name", "block", F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias("before"))


def numbered(lines: DataFrame) -> DataFrame:
    """``(file_name, arrived_at, line_no, line, header)`` from ``text_lines``.

    ``arrived_at`` is the file's modification time.  A trailing newline does not make
    an extra line.
    """
    # A task reads a block's lines one after the other, so ids count them.
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    placed = lines.join(blocks.join(before_block(blocks, "lines"), ["file_name", "block"]), ["file_name", "block"])
    nth = F.col("at") - F.col("first")
    sound = F.when((nth >= 0) & (nth < F.col("lines")), nth).otherwise(F.raise_error(F.lit("a file's blocks changed while it was read")))
    plain = placed.select("file_name", "arrived_at", (F.col("before") + sound + 1).cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line"))
    return with_headers(plain)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` (batch)."""
    return numbered(text_lines(spark.read, folder, qualified(spark, folder)))


def landing_line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of files as they land under ``folder``; each batch of the stream is to be ``numbered``."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return text_lines(reader, folder, qualified(spark, folder))


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's line 1 as ``header`` to a table of lines."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return lines.join(headers, "file_name", "left")


def csv_scan(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
             infer_schema: bool = True, schema: str | StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Every CSV file under ``path`` with one shared layout (Spark's reader).

    Pass ``schema`` to skip the inference pass over the data.  Folders whose
    files have differing headers need ``landing_lines`` and the header-aware
    parsing in ``strata.operators.csv`` instead: this reader takes one file's
    header for all files and reads the others by position.

    Text comes back as written, outer spaces included; quotes in quoted text are
    doubled.  ``multi_line`` allows line breaks in quoted text, for which each
    file is read by one task; without it large files are split.
    """
    r = spark.read.option("header", str(header).lower()).option("sep", sep).option("escape", '"').option("multiLine", multi_line)
    r = r.schema(schema) if schema else r.option("inferSchema", str(infer_schema).lower())
    return r.csv(path)
