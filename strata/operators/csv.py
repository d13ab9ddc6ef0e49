"""Parsing people CSV lines whose files have differing headers.

Each line is split on commas outside double quotes and matched to its own
file's header by name (case-insensitive, trimmed), so files with extra,
missing or reordered columns line up; a column a file lacks is NULL and
extra fields are dropped.  Everything is a column expression over the line
and its header, so parsing is a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import csv_fields, is_blank, whole_number

PEOPLE_COLUMNS = ["id", "name", "age", "is_valid", "note"]


def header_names(header: Column) -> Column:
    return F.transform(csv_fields(header), lambda h: F.lower(F.trim(h)))


def field(fields: Column, names: Column, name: str) -> Column:
    """The field under header ``name``; NULL when the header or line lacks it."""
    idx = F.array_position(names, F.lit(name))
    return F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank."""
    return lines.where((F.col("line_no") > 1) & ~is_blank("line"))


def parse_people(lines: DataFrame, clock: Column | None = None, extra: list[str] = ()) -> DataFrame:
    """People rows from data lines with a ``header`` column.

    id and age are whole numbers or NULL, is_valid is 'true'/'false' or NULL,
    note is NULL when empty, age_plus_id is their sum.  ``extra`` header
    names are carried along as text columns.
    """
    fields = csv_fields(F.col("line"))
    names = header_names(F.col("header"))
    age = whole_number(field(fields, names, "age")).try_cast("int")
    ident = whole_number(field(fields, names, "id"))
    flag = field(fields, names, "is_valid")
    note = field(fields, names, "note")
    return data_lines(lines).select(
        ident.alias("id"),
        field(fields, names, "name").alias("name"),
        age.alias("age"),
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("is_valid"),
        F.when(note != "", note).alias("note"),
        F.try_add(age.cast("bigint"), ident).alias("age_plus_id"),
        F.col("file_name").alias("source_file"),
        (clock if clock is not None else F.current_timestamp()).alias("processed_at"),
        "arrived_at", "line_no",
        *[field(fields, names, x).alias(x) for x in extra],
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit their header, with the first reason:
    'field_count', then 'bad_id', then 'bad_age' (non-empty, not whole)."""
    fields = csv_fields(F.col("line"))
    names = header_names(F.col("header"))
    age = field(fields, names, "age")
    reason = (
        F.when(F.size(fields) != F.size(names), F.lit("field_count"))
        .when(whole_number(field(fields, names, "id")).isNull(), F.lit("bad_id"))
        .when((F.coalesce(age, F.lit("")) != "") & whole_number(age).isNull(), F.lit("bad_age"))
    )
    return data_lines(lines).select("file_name", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def header_history(lines: DataFrame) -> DataFrame:
    """Per distinct header text: files, data lines, first and last arrival."""
    per_file = lines.groupBy("file_name").agg(
        F.max_by("line", F.col("line_no") == 1).alias("_first"),
        F.min("line_no").alias("_min_no"),
        F.count_if((F.col("line_no") > 1) & ~is_blank("line")).alias("_data"),
        F.min("arrived_at").alias("_arrived"),
    )
    return per_file.where(F.col("_min_no") == 1).groupBy(F.col("_first").alias("header")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_data").cast("bigint").alias("data_lines"),
        F.min("_arrived").alias("first_arrived"),
        F.max("_arrived").alias("last_arrived"),
    )


def latest_per_id(people: DataFrame) -> DataFrame:
    """The most recently arrived row per id (then greatest file, then line)."""
    order = F.struct("arrived_at", "source_file", "line_no")
    keep = F.struct("name", "age", "is_valid", "source_file", "arrived_at")
    return (
        people.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(keep, order).alias("w"))
        .select("id", "w.*")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``(file_name, arrived_at, lines, fp1, fp2)``: a content fingerprint per
    file from two independent sums of per-line hashes of (line_no, line).

    Sums are combined map-side, so a file's lines are never gathered in one
    place; two files have equal fingerprints when they hold the same lines
    at the same positions (up to a negligible 128-bit collision chance).
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no"))
    wrap = lambda h: F.sum(h.cast("decimal(38,0)"))
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"),
        wrap(h1).alias("fp1"), wrap(h2).alias("fp2"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content equals an earlier-arrived file's:
    ``(file_name, arrived_at, original_file, original_arrived_at)``, the
    original being the earliest arrival (then smallest name) with that content."""
    fp = file_fingerprints(lines)
    first = fp.groupBy("lines", "fp1", "fp2").agg(
        F.min_by(F.struct("arrived_at", "file_name"), F.struct("arrived_at", "file_name")).alias("o"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    return fp.join(first, ["lines", "fp1", "fp2"]).where(F.col("file_name") != F.col("o.file_name")).select(
        "file_name", "arrived_at", F.col("o.file_name").alias("original_file"),
        F.col("o.arrived_at").alias("original_arrived_at"),
    )
