"""Table profiles: per-column types, non-null and distinct counts, class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame, distinct: bool = False, label: str | None = None) -> DataFrame:
    """One row per column: ``column_name, data_type, non_null[, distinct_values]``,
    plus ``total_rows`` and, with a label column, ``classes`` (distinct non-NULL labels).

    All counts come from a single aggregate over the table; the per-column
    figures are then unpivoted from that one row.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    if distinct:
        aggs += [F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
    if label is not None:
        aggs.append(F.count_distinct(F.col(label)).alias("_classes"))
    one = df.agg(*aggs)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    entries = []
    for i, c in enumerate(cols):
        fields = [
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("non_null"),
        ]
        if distinct:
            fields.append(F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
        entries.append(F.struct(*fields))
    out = one.select(F.explode(F.array(*entries)).alias("p"), "_rows", *(["_classes"] if label else []))
    sel = [F.col("p.*"), F.col("_rows").cast("bigint").alias("total_rows")]
    if label is not None:
        sel.append(F.col("_classes").cast("bigint").alias("classes"))
    return out.select(*sel)


def value_counts(df: DataFrame, by: list[str], within: list[str] | None = None) -> DataFrame:
    """Rows per value of ``by`` (NULL is its own value) and, with ``within``,
    the share of the enclosing group.

    The share's denominator is a window over the already-aggregated counts,
    so it runs on a handful of rows, not on the data.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"))
    if within:
        w = Window.partitionBy(*within)
        counts = counts.withColumn("share", F.col("samples") / F.sum("samples").over(w))
    return counts
