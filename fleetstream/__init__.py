"""fleetstream: shared-vehicle telemetry and event-log jobs on Spark.

The package is organised by role:

* ``sources``   – readers for tables, message streams, CSV files and databases.
* ``sinks``     – writers for Parquet folders, warehouse tables, topics and databases.
* ``functions`` – column expressions (geohash, hashing, time, JSON, codes, text rules).
* ``operators`` – DataFrame -> DataFrame building blocks (decode, aggregate, join, fold).
* ``streaming`` – Structured Streaming jobs built from the same operators.
* ``plans``     – complete jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
