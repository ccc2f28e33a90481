"""obsflow: Spark jobs for fixed-width weather observations and station metadata.

The library turns raw observation and station lines into typed DataFrames, reports on their
quality, computes maxima, joins readings to station names, sorts and partitions datasets,
packs small files, answers keyed and latest-N lookups, and derives current state from
change logs in batch and with Structured Streaming.

Every operator is a function from DataFrames to DataFrames built from Spark SQL column
expressions, so Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation.  Jobs in :mod:`obsflow.plans` read a folder of input tables and
compose the operators.
"""

__version__ = "0.1.0"
