"""Keyed tables: row keys, latest-N lookups, imports and key lookups, on made-up rows."""

import datetime as dt
import random
from obsflow.operators import keyed

READINGS = "station_id string, observed_ms bigint, temperature int"
REQUESTS = "request_id bigint, station_id string, as_of timestamp, limit_n int"


def test_readings_keep_highest_per_minute_and_skip_null_times(spark):
    df = spark.createDataFrame([("A", 60000, 5), ("A", 60000, 9), ("A", None, 50), ("B", 0, 1)], READINGS)
    got = sorted(tuple(r) for r in keyed.readings(df).collect())
    assert got == [("A", 60000, 9), ("B", 0, 1)]


def _ms(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def brute_force(table_rows, request_rows):
    out = []
    for rid, sid, as_of, n in request_rows:
        bound = None if as_of is None else (as_of - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)
        rows = sorted((r for r in table_rows if r[0] == sid and (bound is None or r[1] * 1000 <= bound)),
                      key=lambda r: -r[1])[:n]
        out += [(rid, sid, r[1], r[2], i + 1) for i, r in enumerate(rows)]
    return sorted(out)


def test_latest_before_edges(spark):
    table = [("010001-99999", 100, 1), ("010001-99999", 200, 2), ("010001-99999", 300, 3),
             ("010002-99999", 400, 4), ("010002-99999", -60000, 5)]
    requests = [(1, "010001-99999", None, 10), (2, "010001-99999", _ms(200), 10),
                (3, "010001-99999", _ms(199), 1), (4, "010001-99999 ", None, 5),
                (5, "010002-99999", _ms(0), 3), (6, "999999-99999", None, 3), (7, "010001-99999", None, 0)]
    got = keyed.latest_before(spark.createDataFrame(table, READINGS), spark.createDataFrame(requests, REQUESTS))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(table, requests)


def test_latest_before_hot_station_many_partitions(spark):
    rng = random.Random(7)
    table = {}
    for _ in range(3000):
        sid = "HOT" if rng.random() < 0.6 else f"S{rng.randint(0, 30):02d}"
        table[(sid, rng.randint(-10**6, 10**6) * 60000)] = rng.randint(-300, 300)
    table_rows = [(s, t, v) for (s, t), v in table.items()]
    request_rows = []
    for rid in range(200):
        sid = "HOT" if rid % 3 == 0 else f"S{rng.randint(0, 32):02d}"
        as_of = None if rid % 7 == 0 else _ms(rng.randint(-10**6, 10**6) * 60000 + rng.randint(0, 59999))
        request_rows.append((rid, sid, as_of, rng.randint(1, 40)))
    tdf = spark.createDataFrame(table_rows, READINGS).repartition(5)
    rdf = spark.createDataFrame(request_rows, REQUESTS)
    want = brute_force(table_rows, request_rows)
    for n in (2, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            got = sorted(tuple(r) for r in keyed.latest_before(tdf, rdf).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == want


def test_latest_per_station_and_range_scan(spark):
    rows = [("A", 100, 1), ("A", 300, 3), ("A", 200, 2), ("B", -5, 7)]
    df = spark.createDataFrame(rows, READINGS)
    assert sorted(tuple(r) for r in keyed.latest_per_station(df).collect()) == [("A", 300, 3), ("B", -5, 7)]
    scan = keyed.range_scan(df, "A", 100, 300).collect()
    assert [r["observed_ms"] for r in scan] == [200, 100]
    assert [r["observed_ms"] for r in keyed.range_scan(df, "A").collect()] == [300, 200, 100]


def test_clustered_layout_groups_station_newest_first(spark):
    rows = [(s, t, 1) for s in ("A", "B") for t in range(-50, 50)]
    parts = keyed.clustered(spark.createDataFrame(rows, READINGS), 4).rdd.glom().collect()
    flat = [(r["station_id"], r["observed_ms"]) for p in parts for r in p]
    assert flat == sorted(flat, key=lambda x: (x[0], -x[1]))


def test_import_is_idempotent_and_keeps_unlisted_rows(spark):
    deduped = spark.createDataFrame([("A", "NEW A"), ("C", "   ")], "station_id string, station_name string")
    existing = spark.createDataFrame(
        [("A", "OLD A", "x", None), ("B", "KEPT", None, "d")], "station_id string, name string, location string, description string"
    )
    once = keyed.import_stations(deduped, existing)
    twice = keyed.import_stations(deduped, once)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert rows == [("A", "NEW A", "(unknown)", "(unknown)"), ("B", "KEPT", None, "d"), ("C", "   ", "(unknown)", "(unknown)")]
    changes = dict(tuple(r) for r in keyed.import_changes(deduped, existing).collect())
    assert changes == {"A": "update", "B": "keep", "C": "insert"}
    again = dict(tuple(r) for r in keyed.import_changes(deduped, once).collect())
    assert again == {"A": "unchanged", "B": "keep", "C": "unchanged"}


def test_get_stations_reports_absent_rows_and_cells(spark):
    table = spark.createDataFrame([("A", "NAME", None, "desc")], "station_id string, name string, location string, description string")
    requests = spark.createDataFrame([(1, "A"), (2, "A "), (3, "Z")], "request_id bigint, station_id string")
    got = sorted(tuple(r) for r in keyed.get_stations(table, requests).collect())
    assert got == [(1, "A", "NAME", "", "desc", True), (2, "A ", "", "", "", False), (3, "Z", "", "", "", False)]


def test_latest_observations_of_one_station(spark):
    rows = [("010001-99999", t, t) for t in (-5, -1, 0, 7)] + [("010002-99999", 100, 1)]
    df = spark.createDataFrame(rows, READINGS)
    got = [r["observed_ms"] for r in keyed.latest_observations(df, "010001-99999", 0, 10).collect()]
    assert got == [0, -1, -5]
    got = [r["observed_ms"] for r in keyed.latest_observations(df, "010001-99999", None, 2).collect()]
    assert got == [7, 0]


def test_stored_table_scan_pushes_station_filter(spark, scratch):
    import os

    rows = [(s, t, 1) for s in ("A", "B", "C") for t in range(100)]
    folder = os.path.join(scratch, "readings")
    keyed.clustered(spark.createDataFrame(rows, READINGS), 3).write.parquet(folder)
    scan = keyed.latest_observations(spark.read.parquet(folder), "B", 50, 5)
    plan = spark._jvm.PythonSQLUtils.explainString(scan._jdf.queryExecution(), "formatted")
    assert "EqualTo(station_id,B)" in plan and "LessThanOrEqual(observed_ms,50)" in plan
    assert [r["observed_ms"] for r in scan.collect()] == [50, 49, 48, 47, 46]
