"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import run_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, for results that later steps use again.

    A lost executor then costs only its own tasks, and the planner knows the
    table's size when it chooses joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def type_of(df: DataFrame, column: str) -> str:
    """The SQL type of a column, for the schema of a function's result."""
    return df.schema[column].dataType.simpleString()
