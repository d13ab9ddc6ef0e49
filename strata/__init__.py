"""strata: layered lake tables, access control and model operations on Spark.

The package is organised by what a data team runs:

* ``sources``   -- reading and writing tables, CSV landing folders, JDBC
  replication and the repeatable synthetic-data source.
* ``functions`` -- column expressions (masks, strict parsing, hashing).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: quality
  rules, row filters and masks, tag policies, change-data application,
  classification metrics, drift tests, A/B analysis and model training.
* ``streaming`` -- incremental versions of the jobs (file ingestion,
  change-data merge, request-log streams, layered streaming tables).
* ``plans``     -- named jobs that read a folder of Parquet tables and
  return the DataFrame the job publishes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
