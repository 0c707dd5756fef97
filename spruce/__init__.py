"""spruce: profiling, cleaning and preparing tabular data with Spark.

The package is organised by what a piece of code is:

* ``sources``   -- readers and writers (Parquet, CSV, JDBC, idempotent writes)
* ``functions`` -- column expressions (dates, times, text, flags, statistics)
* ``operators`` -- schema-generic ``DataFrame -> DataFrame`` operators
* ``plans``     -- the road-accident recipes that chain operators
* ``streaming`` -- Structured Streaming ingestion and live counts
* ``jobs``      -- runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
