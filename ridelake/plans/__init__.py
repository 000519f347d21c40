"""The ride and music-log jobs. Each public job takes ``(spark, root)``, where ``root`` is the
folder holding one Parquet file per raw table, and returns a ``DataFrame``."""
