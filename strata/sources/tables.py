"""Catalog tables backed by Parquet in a shared folder.

``Lake`` is one database whose tables live under a folder of the cluster's
shared storage.  Writes are the four save modes a pipeline needs
(overwrite, append, ignore, error); table properties record what a layer is.

Every full refresh writes a new folder and then points the table's name at it.
A failed refresh leaves the old table in place, readers of the old rows are not
disturbed, and a table may be replaced by a query that reads it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class Lake:
    """A database of Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _ident(database)
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "Lake":
        """The lasting database of a job: each run replaces or extends its tables."""
        return cls(spark, f"strata_{_ident(job)}", run_dir(spark, job))

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Lake":
        """A new, empty database for one run of a job, in the shared folder."""
        return cls(spark, f"{_ident(job)}_{uuid.uuid4().hex[:10]}", run_dir(spark, job))

    def name(self, table: str) -> str:
        return f"{self.database}.{_ident(table)}"

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{_ident(table)}-{uuid.uuid4().hex[:12]}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.name(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the table's contents (full refresh)."""
        folder = self._new_folder(table)
        df.write.parquet(folder)
        if self.exists(table) and self.read(table).schema == df.schema:
            # One step, so there is a table at any time.
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name(table))
            return
        # The tables are external: dropping one forgets the name and keeps its files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.catalog.createTable(self.name(table), path=folder, source="parquet", schema=df.schema)

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows and keep the old ones."""
        if self.exists(table):
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))
        else:
            self.overwrite(df, table)

    def write_if_absent(self, df: DataFrame, table: str, on_exists: str = "error") -> None:
        """Write only when the table is absent; otherwise do nothing or raise."""
        if on_exists not in ("error", "ignore"):
            raise ValueError("on_exists is 'error' or 'ignore'")
        if not self.exists(table):
            self.overwrite(df, table)
        elif on_exists == "error":
            raise ValueError(f"table {self.name(table)} exists")

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        if not properties:
            return
        body = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({body})")

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def create_if_absent(self, table: str, ddl: str) -> None:
        """``CREATE TABLE IF NOT EXISTS`` with a declared schema."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet "
            f"LOCATION '{self._new_folder(table)}'"
        )

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows by position into an existing table (``INSERT INTO``)."""
        df.write.insertInto(self.name(table))
