"""Spark jobs for cleansing, backup and recovery, governance and read optimization of operational tables.

Each package depends only on those listed before it: ``runtime`` (session and scratch space), ``functions``
(column expressions), ``operators`` (DataFrame transformations), ``sources`` (reading and publishing),
``plans`` (batch jobs and reports) and ``streaming`` (their streaming equivalents).
"""

__version__ = "0.1.0"
