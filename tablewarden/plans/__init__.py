"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` contains the entry points. They take a SparkSession and a data directory
and return a DataFrame. Those that persist results publish them to ``output``, which defaults to a new
directory under ``spark.checkpoint.dir``. ``sql`` contains the equivalent queries in plain DuckDB SQL.
"""

from datetime import datetime

# Default as-of time for the entry points, fixed so that reruns are reproducible.
DEFAULT_CLOCK = datetime(2026, 6, 8)
