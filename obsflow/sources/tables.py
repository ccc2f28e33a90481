"""Readers for the raw input tables kept as Parquet under one folder.

=================  ======================================================================
table              contents
=================  ======================================================================
obs_raw            observation lines as delivered: path, line_no, line, received_at
station_raw        station list lines: path, line_no, line
station_store      keyed station table: station_id, name, location, description, updated_at
station_requests   batch of latest-reading lookups: request_id, station_id, as_of, limit_n
hot_requests       lookups with a time window each: request_id, station_id, since, as_of, limit_n
file_drops         small files: path, content, modified_at
cell_writes        sparse-table writes: seq, row_key, family, qualifier, value, written_at
config_writes      configuration writes: seq, path, value, arrived_at
group_ops          membership events: seq, group_name, member, op, logged_at
=================  ======================================================================

Rows of ``obs_raw`` with equal (path, line_no) are replays of one delivered line, and rows of
the logs with equal ``seq`` are replays of one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.session import join_path, path_exists
from obsflow.sources.files import scan_lines

OBS_RAW = "obs_raw"
STATION_RAW = "station_raw"
STATION_STORE = "station_store"
STATION_REQUESTS = "station_requests"
HOT_REQUESTS = "hot_requests"
FILE_DROPS = "file_drops"
CELL_WRITES = "cell_writes"
CONFIG_WRITES = "config_writes"
GROUP_OPS = "group_ops"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def observation_lines(spark: SparkSession, root: str) -> DataFrame:
    """obs_raw with one final carriage return removed from each line.

    Replays are still present; callers dedupe with :func:`obsflow.operators.records.distinct_lines`
    where counts matter, after narrowing to the columns they need.

    A folder without the table is read as text files, one observation a line, plain or
    compressed.  Such lines get a unique number in place of their number in the file and have
    no arrival time.
    """
    if path_exists(spark, join_path(root, f"{OBS_RAW}.parquet")):
        raw = read_table(spark, root, OBS_RAW)
    else:
        raw = scan_lines(spark, root, suffix=None).select(
            "path", F.monotonically_increasing_id().alias("line_no"), "line", F.lit(None).cast("timestamp").alias("received_at"))
    return raw.select("path", "line_no", obs.drop_final_cr("line").alias("line"), "received_at")


def station_lines(spark: SparkSession, root: str) -> DataFrame:
    """station_raw with one final carriage return removed from each line."""
    raw = read_table(spark, root, STATION_RAW)
    return raw.select("path", "line_no", obs.drop_final_cr("line").alias("line"))


def file_drops(spark: SparkSession, root: str) -> DataFrame:
    """The dropped-files table: path, content, modified_at."""
    return read_table(spark, root, FILE_DROPS)

