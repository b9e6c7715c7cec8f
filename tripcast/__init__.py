"""tripcast: taxi-trip cleaning, reporting and trip-duration prediction on Spark.

The package is a set of DataFrame-to-DataFrame operators (``tripcast.operators``),
column expressions (``tripcast.functions``), readers and writers
(``tripcast.sources``), batch jobs (``tripcast.plans``) and Structured Streaming
jobs (``tripcast.streaming``). Jobs take paths as arguments and write into the
session's shared checkpoint folder.
"""

__version__ = "0.1.0"
