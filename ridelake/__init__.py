"""ridelake: Spark-native cleaning, analytics and modelling for ride-sharing and music-log data.

Layers:

* ``ridelake.sources``   raw-table readers with explicit schemas, file formats, catalog and JDBC I/O
* ``ridelake.functions`` ``Column -> Column`` helpers (geo, units, text, dates, log parsing, JSON)
* ``ridelake.operators`` schema-agnostic ``DataFrame -> DataFrame`` operators (aggregates, windows,
  profiling, sampling, joins)
* ``ridelake.plans``     the ride and music-log jobs built from the layers above; each job takes
  ``(spark, root)`` where ``root`` is the folder holding one Parquet file per raw table
* ``ridelake.ml``        MLlib fits, tuning and scoring, each with a flat-table report
* ``ridelake.streaming`` Structured Streaming versions of the log and scoring jobs

Everything runs inside the caller's ``SparkSession``; only model-sized results reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "ml", "streaming"]
