"""Jobs over the write logs: sparse cells, configuration paths and group membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import changelog as log
from obsflow.session import join_path, new_work_dir
from obsflow.sources.tables import CELL_WRITES, CONFIG_WRITES, GROUP_OPS, read_table

CELL_COLUMNS = ["seq", "row_key", "family", "qualifier", "value"]


def append_cells(writes: DataFrame, table: str) -> None:
    """Append writes to the stored cell table; replays are harmless because reads resolve by seq."""
    writes.select(*CELL_COLUMNS).write.mode("append").parquet(table)


def put_cells(spark: SparkSession, root: str) -> DataFrame:
    """Store the cell writes, then return the current cells resolved on read."""
    table = join_path(new_work_dir(spark, "cells"), "writes")
    append_cells(read_table(spark, root, CELL_WRITES), table)
    return log.latest_cells(spark.read.parquet(table)).select(*["row_key", "family", "qualifier", "value", "seq"])


def scan_cell_rows(spark: SparkSession, root: str, row_key: str | None = None) -> DataFrame:
    """Current cells grouped per row key into a 'family:qualifier' map, in row-key byte order."""
    return log.scan_rows(log.latest_cells(read_table(spark, root, CELL_WRITES)), row_key)


def config_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every configuration path: the value of its largest-seq write."""
    return log.latest_values(read_table(spark, root, CONFIG_WRITES))


def config_value_at_seq(spark: SparkSession, root: str, seq: int | None = None) -> DataFrame:
    """Value of every configuration path as it stood after the write ``seq``, by default half the
    largest one; paths first written later are left out."""
    writes = read_table(spark, root, CONFIG_WRITES)
    if seq is None:
        seq = (writes.agg(F.max("seq")).first()[0] or 0) // 2
    return log.latest_values(writes.filter(F.col("seq") <= seq))


def config_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Writes that changed a path's value from its previous write, with that previous value."""
    return log.change_log(read_table(spark, root, CONFIG_WRITES).select("path", "seq", "value"))


def group_roster(spark: SparkSession, root: str) -> DataFrame:
    """Members of every live group; an empty live group gives one row with a null member."""
    return log.group_roster(read_table(spark, root, GROUP_OPS))


def list_groups(spark: SparkSession, root: str) -> DataFrame:
    """Live groups with their number of current members."""
    return log.list_groups(read_table(spark, root, GROUP_OPS))


def group_membership_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a member belonged to a group, with the log positions of its ends."""
    return log.membership_periods(read_table(spark, root, GROUP_OPS))
