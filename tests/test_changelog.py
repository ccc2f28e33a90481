"""Current state from write logs, and the ordered scans within a key, on made-up logs."""

import random

from obsflow.operators import changelog as log

OPS = "seq bigint, group_name string, member string, op string"


def roster(spark, events):
    return sorted(tuple(r) for r in log.group_roster(spark.createDataFrame(events, OPS)).collect())


def test_create_join_delete_create_leaves_an_empty_group(spark):
    events = [(1, "g", None, "create"), (2, "g", "m", "join"), (3, "g", None, "delete"), (4, "g", None, "create")]
    assert roster(spark, events) == [("g", None)]


def test_membership_rules(spark):
    events = [
        (1, "g", "early", "join"),            # before the group exists: ignored
        (2, "g", None, "create"),
        (3, "g", "a", "join"), (4, "g", "b", "join"), (5, "g", "b", "leave"),
        (6, "g", None, "create"),             # create of an existing group does nothing
        (7, "g", "a", "join"), (7, "g", "a", "join"),   # repeated join and a replayed row
        (8, "g", None, "join"),               # null member does nothing
        (9, "h", None, "delete"),             # delete of an absent group does nothing
        (10, "h", "x", "join"),               # join to an absent group does nothing
        (11, "k", None, "create"), (12, "k", "y", "join"), (13, "k", None, "delete"),
    ]
    assert roster(spark, events) == [("g", "a")]
    counts = sorted(tuple(r) for r in log.list_groups(spark.createDataFrame(events, OPS)).collect())
    assert counts == [("g", 1)]


def test_latest_values_keep_null_and_ignore_arrival_order(spark):
    writes = spark.createDataFrame([(3, "/p", None), (1, "/p", "a"), (2, "/p", "b"), (2, "/p", "b"), (5, "/q", "")],
                                   "seq bigint, path string, value string")
    got = sorted(tuple(r) for r in log.latest_values(writes).collect())
    assert got == [("/p", None, 3), ("/q", "", 5)]


def test_change_log_compares_nulls_as_equal(spark):
    writes = spark.createDataFrame(
        [(1, "/p", "a"), (2, "/p", "a"), (3, "/p", None), (4, "/p", None), (5, "/p", "a "), (5, "/p", "a "), (6, "/q", None)],
        "seq bigint, path string, value string",
    )
    got = sorted(tuple(r) for r in log.change_log(writes).collect())
    assert got == [("/p", 1, "a", None), ("/p", 3, None, "a"), ("/p", 5, "a ", None), ("/q", 6, None, None)]


def test_cells_resolve_latest_write_and_build_row_maps(spark):
    writes = spark.createDataFrame(
        [(1, "r", "info", "name", "A"), (2, "r", "info", "name", "B"), (3, "r ", "info", "name", "C"),
         (4, "r", "data", "airtemp", ""), (4, "r", "data", "airtemp", "")],
        "seq bigint, row_key string, family string, qualifier string, value string",
    )
    cells = log.latest_cells(writes)
    rows = log.scan_rows(cells).collect()
    assert [r["row_key"] for r in rows] == ["r", "r "]
    assert rows[0]["cells"] == {"data:airtemp": "", "info:name": "B"}
    assert [r["row_key"] for r in log.scan_rows(cells, "r ").collect()] == ["r "]


def test_reapplying_cell_writes_changes_nothing(spark, scratch):
    import os

    from obsflow.plans.changelog import append_cells

    writes = spark.createDataFrame(
        [(1, "r", "info", "name", "A"), (2, "r", "info", "name", "B"), (3, "s", "data", "airtemp", "")],
        "seq bigint, row_key string, family string, qualifier string, value string",
    )
    table = os.path.join(scratch, "cells")
    append_cells(writes, table)
    once = sorted(tuple(r) for r in log.latest_cells(spark.read.parquet(table)).collect())
    append_cells(writes, table)
    twice = sorted(tuple(r) for r in log.latest_cells(spark.read.parquet(table)).collect())
    assert once == twice == [("r", "info", "name", "B", 2), ("s", "data", "airtemp", "", 3)]
