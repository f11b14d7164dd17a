"""Clinical-operations analytics on Apache Spark: typed extract tables, reports, audits, streams and models."""

__version__ = "0.1.0"
