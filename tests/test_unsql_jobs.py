"""Jobs whose results SQL cannot state, checked against brute force or exact round trips
over the regular tables and their odd copy."""

import os
import struct

import pytest
from pyspark.sql import functions as F
from obsflow.plans import changelog, keyed, observations, sorting
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    """The regular tables and their small copy with nulls, repeated rows and repeated keys."""
    return data_dir(request.param)


def visible_drops(spark, root):
    rows = spark.read.parquet(os.path.join(root, "file_drops.parquet")).collect()
    return {r["path"]: bytes(r["content"]) for r in rows
            if not os.path.basename(r["path"]).startswith(("_", "."))}


def test_reading_table_keys_and_layout(spark, root):
    table = keyed.build_observation_table(spark, root)
    rows = table.collect()
    for r in rows:
        want = r["station_id"].encode() + struct.pack(">q", r["observed_ms"] ^ ((1 << 63) - 1))
        assert bytes(r["row_key"]) == want
    assert len(rows) == len({(r["station_id"], r["observed_ms"]) for r in rows})
    per_file = table.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.collect_list(F.struct("station_id", "observed_ms")).alias("rows")).collect()
    for f in per_file:
        keys = [(x["station_id"], -x["observed_ms"]) for x in f["rows"]]
        assert keys == sorted(keys)


def test_cell_rows_equal_brute_force(spark, root):
    writes = spark.read.parquet(os.path.join(root, "cell_writes.parquet")).collect()
    latest = {}
    for w in writes:
        cell = (w["row_key"], w["family"], w["qualifier"])
        if cell not in latest or w["seq"] > latest[cell][0]:
            latest[cell] = (w["seq"], w["value"])
    want = {}
    for (row, fam, qual), (_, value) in latest.items():
        want.setdefault(row, {})[f"{fam}:{qual}"] = value
    got = changelog.scan_cell_rows(spark, root).collect()
    assert [r["row_key"] for r in got] == sorted(want, key=lambda k: k.encode())
    assert {r["row_key"]: dict(r["cells"]) for r in got} == want
    one = changelog.scan_cell_rows(spark, root, row_key=got[0]["row_key"]).collect()
    assert [r["row_key"] for r in one] == [got[0]["row_key"]]


def test_container_export_reads_back_every_record(spark, root):
    out = sorting.container_file_export(spark, root)
    counts = {r["kind"]: r["count"] for r in out.groupBy("kind").count().collect()}
    assert counts["sorted_lines"] == observations.sort_data_preprocess_rows(spark, root).count()
    assert counts["files"] == spark.read.parquet(os.path.join(root, "file_drops.parquet")).count()


@pytest.mark.parametrize("n", [4, 10])
def test_split_points_job_writes_ordered_boundaries(spark, n, root):
    got = sorting.temperature_split_points(spark, root, n).orderBy("split_no").collect()
    assert [r["split_no"] for r in got] == list(range(1, n))
    temps = [r["temperature"] for r in got]
    assert temps == sorted(temps)
