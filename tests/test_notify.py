"""Change events over made-up configuration writes that arrive in several deliveries."""

import datetime as dt

from obsflow.streaming import jobs, notify

BIG = 2**53


def deliver(spark, scratch, writes):
    """Land some writes, run the job once and return the events that it added."""
    folder = lambda name: f"{scratch}/{name}"
    rows = [(seq, path, value, dt.datetime(2024, 1, 1)) for seq, path, value in writes]
    before = set(events(spark, scratch)) if deliver.ran else set()
    spark.createDataFrame(rows, jobs.CONFIG_SCHEMA).write.mode("append").parquet(folder("landing"))
    jobs.run_streaming_job(spark, "notify-config", folder("landing"), folder("sink"), folder("checkpoint"))
    deliver.ran = True
    return sorted(set(events(spark, scratch)) - before)


def events(spark, scratch):
    return [tuple(r) for r in notify.read_events(spark, f"{scratch}/sink").select("path", "seq", "value", "known", "previous").collect()]


def test_only_real_changes_are_told(spark, scratch):
    deliver.ran = False
    assert deliver(spark, scratch, [(5, "/a", "x"), (3, "/a", "w"), (BIG + 1, "/big", "1"), (4, "/none", None), (None, "/bad", "x")]) == [
        ("/a", 5, "x", False, None), ("/big", BIG + 1, "1", False, None), ("/none", 4, None, False, None)]
    # An older write that comes late, a replay, a repeated value, and a path still without data.
    assert deliver(spark, scratch, [(4, "/a", "late"), (5, "/a", "x"), (7, "/a", "x"), (BIG, "/big", "0"), (6, "/none", None)]) == []
    # The repeated value has moved the state on, so a write between the two is late as well.
    assert deliver(spark, scratch, [(6, "/a", "between"), (BIG + 3, "/big", "2"), (BIG + 2, "/big", "3"), (8, "/none", "now")]) == [
        ("/big", BIG + 3, "2", True, "1"), ("/none", 8, "now", True, None)]
    assert deliver(spark, scratch, [(9, "/a", None), (10, "/none", "")]) == [("/a", 9, None, True, "x"), ("/none", 10, "", True, "now")]
    current = jobs.read_upserts(spark, f"{scratch}/sink", ["path"]).select("path", "value").collect()
    assert {r.path: r.value for r in current} == {"/a": None, "/big": "2", "/none": ""}
