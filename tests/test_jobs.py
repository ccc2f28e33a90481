"""Job-level behaviour: outputs, counters of finished runs, invariants across jobs."""

import os

import pytest
from pyspark.sql import functions as F

from obsflow import cli
from obsflow.operators import ordering
from obsflow.plans import keyed, observations, sorting, stations
from tests.conftest import data_dir
from tests.helpers import OBS_SCHEMA, T1, T2, T3


def test_cli_usage_on_wrong_argument_count(capsys):
    assert cli.main([]) != 0
    assert cli.main(["max-temperature", "only-one"]) != 0
    assert "usage" in capsys.readouterr().err


def test_yearly_job_writes_sorted_lines_and_counters(spark, scratch):
    root = data_dir("sf0.01")
    out = os.path.join(scratch, "out")
    counters = observations.run_max_temperature_by_year(spark, root, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    years = [int(x.split("\t")[0]) for x in lines]
    assert years == sorted(years) and all(len(x.split("\t")) == 2 for x in lines)
    assert counters == observations.record_counters(spark, root).first().asDict()
    with pytest.raises(FileExistsError):
        observations.run_max_temperature_by_year(spark, root, out)
    pct = observations.missing_temperature_percentage(spark, root).first()
    from obsflow.operators.aggregates import missing_percentage
    assert missing_percentage(observations.read_run_counters(spark, out)).first() == pct


def test_counters_of_unknown_or_unfinished_runs_are_rejected(spark, scratch):
    with pytest.raises(LookupError):
        observations.read_run_counters(spark, os.path.join(scratch, "never-ran"))
    os.makedirs(os.path.join(scratch, "half"))
    with pytest.raises(RuntimeError):
        observations.read_run_counters(spark, os.path.join(scratch, "half"))


def test_hottest_per_year_equals_yearly_maximum(spark):
    root = data_dir("sf0.01")
    a = sorted(tuple(r) for r in observations.max_temperature_by_year(spark, root).collect())
    valid = observations.parsed_lines(spark, root, ["year", "temperature", "status"], dedupe=False)
    top = ordering.top_per_key(valid.filter(F.col("status") == "valid").select("year", "temperature"))
    assert sorted(tuple(r) for r in top.collect()) == a


def test_status_counts_sum_to_total(spark):
    root = data_dir("odd")
    total = observations.record_counters(spark, root).first()["total"]
    per_year = observations.yearly_status_counts(spark, root).agg(F.sum("n")).first()[0]
    per_file = observations.file_quality_summary(spark, root).agg(F.sum("total")).first()[0]
    hist = observations.quality_histogram(spark, root).agg(F.sum("n")).first()[0]
    assert total == per_year == per_file == hist


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("odd")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append((
                sorted(tuple(r) for r in keyed.latest_station_observations(spark, root).collect()),
                sorted(tuple(r) for r in sorting.top_hottest_readings(spark, root).collect()),
            ))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_ingest_twice_gives_the_same_tables(spark, scratch):
    root = data_dir("odd")
    tables = []
    for run in ("a", "b"):
        observations.ingest(spark, root, os.path.join(scratch, run, "typed"), os.path.join(scratch, run, "bad"))
        typed = spark.read.parquet(os.path.join(scratch, run, "typed"))
        bad = spark.read.parquet(os.path.join(scratch, run, "bad"))
        tables.append((sorted(tuple(r) for r in typed.collect()), sorted(tuple(r) for r in bad.collect())))
        visible = [n for n in os.listdir(os.path.join(scratch, run, "typed")) if not n.startswith(("_", "."))]
        assert visible and all(n.startswith("year=") for n in visible)
    assert tables[0] == tables[1]


def test_cli_lists_and_runs_jobs(spark, scratch, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "station_quality_summary\t" in listed and "latest_station_observations\t" in listed
    assert cli.main(["run", "no_such_job", "x", "y"]) != 0
    out = os.path.join(scratch, "summary")
    assert cli.main(["run", "station_quality_summary", data_dir("sf0.01"), out]) == 0
    from obsflow.plans import stations
    want = sorted(tuple(r) for r in stations.station_quality_summary(spark, data_dir("sf0.01")).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == want


def test_suspect_lines_logged_in_the_same_pass(spark, scratch):
    root = data_dir("odd")
    out, log_dir = os.path.join(scratch, "out"), os.path.join(scratch, "suspect")
    counters = observations.run_max_temperature_by_year(spark, root, out, log_dir)
    logged = spark.read.parquet(log_dir)
    assert logged.count() == counters["over_100"]
    flagged = observations.flag_suspect(spark, root).filter("is_suspect")
    assert sorted((r["path"], r["line_no"]) for r in logged.collect()) == \
        sorted((r["path"], r["line_no"]) for r in flagged.collect())


def test_cli_streams_a_landing_folder(spark, scratch):
    from obsflow.streaming.jobs import read_upserts

    landing = os.path.join(scratch, "landing")
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "config_writes.parquet"))
    src.coalesce(1).write.parquet(landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    assert cli.main(["stream", "nope", landing, sink, ckpt]) != 0
    assert cli.main(["stream", "watch-config", landing, sink, ckpt]) == 0
    from obsflow.plans import changelog
    want = sorted(tuple(r) for r in changelog.config_latest_values(spark, data_dir("sf0.001")).collect())
    got = sorted(tuple(r) for r in read_upserts(spark, sink, ["path"]).select("path", "value", "seq").collect())
    assert got == want


def test_cli_reads_a_folder_of_text_files(spark, scratch):
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    spark.createDataFrame([(T1,), (T2,), (T3,), (T1,)], "value string").repartition(2).write.text(source)
    assert cli.main(["max-temperature", source, out]) == 0
    assert [r[0] for r in spark.read.text(out).collect()] == ["1950\t-11"]
    assert tuple(observations.read_run_counters(spark, out).select("total", "missing", "malformed").first()) == (4, 1, 1)


@pytest.mark.parametrize("sort", [sorting.sort_by_temperature_hash, sorting.sort_by_temperature_total_order])
def test_sorts_of_null_repeated_and_no_lines(spark, scratch, sort):
    other = T1.replace("-0011", "+0250")
    rows = [("f", 1, T1), ("f", 1, T1), ("f", 2, T1), (None, None, T1), (None, None, T1), ("f", 3, None), ("f", 4, ""), ("f", 5, other)]
    for name, lines in (("odd", rows), ("empty", [])):
        folder = os.path.join(scratch, name)
        table = spark.createDataFrame([(*r, None) for r in lines], OBS_SCHEMA)
        table.write.parquet(os.path.join(folder, "obs_raw.parquet"))
        want = [(-11, T1)] * 3 + [(250, other)] if lines else []
        assert sorted(tuple(r) for r in sort(spark, folder).collect()) == want


def test_lookups_read_a_stored_table(spark, scratch):
    root, stored = data_dir("odd"), os.path.join(scratch, "readings")
    keyed.write_observation_table(spark, root, stored)
    for job in (keyed.latest_station_observations, keyed.station_observations_in_range):
        want = sorted(tuple(r) for r in job(spark, root).collect())
        assert sorted(tuple(r) for r in job(spark, root, stored=stored).collect()) == want


def test_stream_goes_on_with_a_compacted_log(spark, scratch):
    from obsflow.plans import changelog
    from obsflow.streaming.jobs import STREAMING_JOBS, compact_upserts, read_upserts, roster_from_state, run_streaming_job

    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "group_ops.parquet"))
    landing, checkpoint, first, second = (os.path.join(scratch, d) for d in ("landing", "checkpoint", "first", "second"))
    key = STREAMING_JOBS["group-state"][1]
    early = F.xxhash64("seq") % 2 == 0
    table.where(early).repartition(3).write.parquet(landing)
    run_streaming_job(spark, "group-state", landing, first, checkpoint)
    compact_upserts(spark, first, second, key)
    table.where(~early).repartition(3).write.mode("append").parquet(landing)
    run_streaming_job(spark, "group-state", landing, second, checkpoint)
    got = roster_from_state(read_upserts(spark, second, key)).collect()
    want = changelog.group_roster(spark, data_dir("sf0.01")).select("group_name", "member").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and got


def test_views_answer_sql_like_the_jobs(spark):
    from obsflow.plans.views import register_views

    root = data_dir("sf0.01")
    assert register_views(spark, root) == ["observations", "stations", "readings"]
    got = spark.sql("SELECT year, max(temperature) AS max_temperature FROM observations "
                    "WHERE status = 'valid' GROUP BY year")
    want = observations.max_temperature_by_year(spark, root)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    newest = spark.sql("SELECT station_id, max(observed_ms) AS t FROM readings GROUP BY station_id")
    latest = keyed.latest_observation_per_station(spark, root)
    assert sorted(tuple(r) for r in newest.collect()) == sorted((r[0], r[1]) for r in latest.collect())


def test_shuffle_partitions_scale_with_input():
    from obsflow.session import shuffle_partitions_for

    assert shuffle_partitions_for(1_000) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409_600


def test_jobs_on_lines_that_are_all_malformed(spark, scratch):
    import datetime as dt

    # Made-up landing table whose only lines are malformed.
    root = os.path.join(scratch, "tables")
    spark.createDataFrame(
        [("f", 0, "short", dt.datetime(2024, 1, 1)), ("f", 1, "", dt.datetime(2024, 1, 1))],
        "path string, line_no bigint, line string, received_at timestamp",
    ).write.parquet(os.path.join(root, "obs_raw.parquet"))
    assert observations.ingest_observations(spark, root).count() == 0
    assert observations.quarantine_malformed_lines_job(spark, root).count() == 2
    assert observations.max_temperature_by_year_job(spark, root).count() == 0
    assert tuple(observations.record_counters(spark, root).first()) == (2, 0, 2, 0)
    assert observations.missing_temperature_percentage_job(spark, root).first()["pct"] == 0.0


def test_every_job_runs_on_empty_tables(spark, scratch):
    tables = os.path.join(scratch, "empty")
    for name in ("obs_raw", "station_raw", "station_store", "station_requests", "hot_requests", "file_drops", "cell_writes",
                 "config_writes", "group_ops"):
        src = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        src.limit(0).coalesce(1).write.parquet(os.path.join(tables, f"{name}.parquet"))
    counts = {}
    for name, job in sorted(cli.jobs().items()):
        counts[name] = job(spark, tables).count()
    assert counts["record_counters"] == 1 and counts["missing_temperature_percentage"] == 1
    assert all(n == 0 for k, n in counts.items() if k not in ("record_counters", "missing_temperature_percentage",
                                                             "missing_temperature_percentage_job"))
