"""Current state from write logs: sparse cells, configuration values and group membership.

Every log row carries a unique, increasing ``seq``; rows with equal ``seq`` are replays of
one write.  State is resolved with ``max_by(..., seq)`` and ``min``/``max`` of ``seq``, which
are partial aggregates, idempotent under replays and independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.sequential import previous_row, running_count
from obsflow.operators.stations import side_table

CELL = ["row_key", "family", "qualifier"]


def latest_cells(writes: DataFrame) -> DataFrame:
    """Current value of every cell ever written: the value of its largest-seq write."""
    return writes.groupBy(*CELL).agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def cell_rows(cells: DataFrame) -> DataFrame:
    """One row per row key with a map from 'family:qualifier' to the current value.

    The map holds one entry per current cell of the row, which is the row's own output, so
    grouping is over resolved cells, never over raw writes.
    """
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("cells"))


def scan_rows(cells: DataFrame, row_key: str | None = None) -> DataFrame:
    """All rows in ascending row-key byte order, or the one row with ``row_key``."""
    if row_key is not None:
        cells = cells.filter(F.col("row_key") == F.lit(row_key))
    return cell_rows(cells).orderBy("row_key")


def latest_values(writes: DataFrame, key: str = "path") -> DataFrame:
    """Current value per key: the value of its largest-seq write, null when that had none."""
    return writes.groupBy(key).agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def change_log(writes: DataFrame, key: str = "path") -> DataFrame:
    """Writes whose value differs from the previous write of the same key (null equals null);
    the first write of a key always counts."""
    prev = previous_row(writes, key, "seq", ["value"])
    changed = ~F.col("has_prev") | ~F.col("value").eqNullSafe(F.col("prev_value"))
    return prev.filter(changed).select(
        key, "seq", "value", F.when(F.col("has_prev"), F.col("prev_value")).alias("previous_value")
    )


def live_groups(ops: DataFrame) -> DataFrame:
    """Groups that exist now, with the seq of the create that started their current life.

    A group lives from its first create after its last delete; a group never deleted lives
    from its first create.  Later creates and deletes of absent groups change nothing.
    """
    last_delete = ops.groupBy("group_name").agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_last_delete")
    )
    creates = ops.filter(F.col("op") == "create").select("group_name", "seq")
    return (
        creates.join(last_delete, "group_name")
        .filter(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete")))
        .groupBy("group_name")
        .agg(F.min("seq").alias("started"))
    )


def current_members(ops: DataFrame, groups: DataFrame) -> DataFrame:
    """Members whose last join comes after their group's start and after their last leave.

    Each member's joins and leaves are first reduced to the last of either, so a busy group sends
    one row per member and task.
    """
    last = ops.filter(F.col("op").isin("join", "leave") & F.col("member").isNotNull()).groupBy("group_name", "member").agg(
        F.max(F.when(F.col("op") == "join", F.col("seq"))).alias("_join"),
        F.max(F.when(F.col("op") == "leave", F.col("seq"))).alias("_leave"))
    present = last.filter(F.col("_leave").isNull() | (F.col("_join") > F.col("_leave")))
    return present.join(groups, "group_name").filter(F.col("_join") > F.col("started")).select("group_name", "member")


def group_roster(ops: DataFrame) -> DataFrame:
    """One row per live group and member; an empty live group gives one row with null member."""
    groups = live_groups(ops)
    members = current_members(ops, groups)
    return groups.select("group_name").join(members, "group_name", "left").select("group_name", "member")


def list_groups(ops: DataFrame) -> DataFrame:
    """Live groups with their number of current members (0 for an empty group)."""
    groups = live_groups(ops)
    counts = current_members(ops, groups).groupBy("group_name").agg(F.count(F.lit(1)).alias("n_members"))
    return groups.select("group_name").join(counts, "group_name", "left").select(
        "group_name", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members")
    )


def membership_periods(ops: DataFrame) -> DataFrame:
    """(group_name, member, join_seq, leave_seq): every period in which a member belonged to a group.

    A period begins when someone who is not a member joins an existing group, and ends with the
    member's next leave or the group's next delete; ``leave_seq`` is null while it lasts.

    The number of deletes before an event tells which life of its group the event falls into, and
    the number of a member's leaves before it within that life tells which stay.  Both are counted
    by ordered scans that spread a busy group, or member, over many tasks.  A period is then the
    first join of a stay, found by a partial aggregate.
    """
    events = ops.select("seq", "group_name", F.coalesce("member", F.lit("")).alias("member"), "op",
                        (F.col("op").isin("join", "leave") & F.col("member").isNotNull()).alias("personal"),
                        (F.col("op") == "delete").cast("int").alias("_deletes")).distinct()
    in_lives = running_count(events, "group_name", [F.col("seq")], "_deletes", out="life").withColumn(
        "life", F.col("life") - F.col("_deletes"))
    lives = in_lives.where(~F.col("personal")).groupBy("group_name", "life").agg(
        F.min(F.when(F.col("op") == "create", F.col("seq"))).alias("created"),
        F.min(F.when(F.col("op") == "delete", F.col("seq"))).alias("deleted")).where("created IS NOT NULL")
    lives, _ = side_table(lives, row_bytes=256)
    # The length of the group's name keeps keys of different groups and members apart.
    stay_key = F.concat_ws(":", F.length("group_name"), "group_name", "life", "member")
    personal = in_lives.where("personal").join(lives, ["group_name", "life"]).where("seq > created").select(
        stay_key.alias("_key"), "group_name", "member", "seq", "op", F.coalesce("deleted", F.lit(-1)).alias("deleted"),
        (F.col("op") == "leave").cast("int").alias("_leaves"))
    stays = running_count(personal, "_key", [F.col("seq")], "_leaves", out="stay").withColumn("stay", F.col("stay") - F.col("_leaves"))
    found = stays.groupBy("_key", "group_name", "member", "stay", "deleted").agg(
        F.min(F.when(F.col("op") == "join", F.col("seq"))).alias("join_seq"),
        F.min(F.when(F.col("op") == "leave", F.col("seq"))).alias("left"))
    ended = F.coalesce("left", F.when(F.col("deleted") >= 0, F.col("deleted")))
    return found.where("join_seq IS NOT NULL").select("group_name", "member", "join_seq", ended.alias("leave_seq"))
