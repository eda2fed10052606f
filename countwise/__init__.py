"""countwise: counting and ordering of text, event and location data on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column functions (``functions``), readers and writers (``sources``),
streaming runners and sinks (``streaming``) and ready-to-run jobs over a
folder of Parquet tables (``plans``).
"""

__version__ = "0.1.0"
