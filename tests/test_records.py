"""Parsing and validation of observation lines, on made-up lines."""

from pyspark.sql import functions as F

from obsflow.operators import aggregates as agg
from obsflow.operators import records as rec
from tests.helpers import T1, T2, T3, obs_frame, obs_line


def parse(spark, lines):
    return {r["line_no"]: r for r in rec.parse_observations(obs_frame(spark, lines)).collect()}


def test_sample_record_vectors(spark):
    rows = parse(spark, [T1, T2, T3])
    assert (rows[0]["year"], rows[0]["temperature"], rows[0]["status"]) == (1950, -11, "valid")
    assert rows[0]["station_id"] == "011990-99999"
    assert rows[1]["status"] == "missing" and rows[1]["temperature"] is None
    assert rows[2]["status"] == "malformed" and rows[2]["temperature"] is None
    lenient = {r["line_no"]: (r["year"], r["temperature"])
               for r in rec.parse_lenient_readings(obs_frame(spark, [T1, T2, T3])).collect()}
    assert lenient == {0: (1950, -11), 2: (1957, 1957)}


def test_malformed_after_valid_has_no_borrowed_reading(spark):
    assert parse(spark, [T1, T3])[1]["temperature"] is None
    assert parse(spark, [T3])[0]["status"] == "malformed"


def test_dirty_lines_are_malformed_without_failing(spark):
    lines = ["", obs_line()[:92], obs_line(reading="+0A11"), obs_line(reading="+ 011"),
             obs_line(stamp="19X0" + "05151800"), obs_line(reading="00011")]
    rows = parse(spark, lines)
    assert [rows[i]["status"] for i in range(len(lines))] == ["malformed"] * len(lines)
    assert rows[0]["station_id"] is None and rows[0]["quality"] is None and rows[0]["year"] is None
    assert rows[4]["year"] is None


def test_validity_rules(spark):
    lines = [obs_line(reading="-9999", quality="1"), obs_line(reading="+9999", quality="2"),
             obs_line(reading="+0100", quality="2"), obs_line(reading="+1001", quality="9")]
    rows = parse(spark, lines)
    assert [rows[i]["status"] for i in range(4)] == ["valid", "missing", "bad_quality", "valid"]
    assert rows[0]["temperature"] == -9999


def test_unsigned_9999_dropped_by_lenient_kept_by_raw(spark):
    df = obs_frame(spark, [obs_line(reading="09999", quality="1")])
    assert rec.parse_lenient_readings(df).count() == 0
    assert [r["temperature"] for r in rec.parse_raw_readings(df).collect()] == [9999]


def test_suspect_threshold_is_strict(spark):
    df = obs_frame(spark, [obs_line(reading="+1000"), obs_line(reading="+1001")])
    flagged = rec.flag_suspect(rec.filter_valid(rec.parse_observations(df)))
    assert sorted((r["temperature"], r["is_suspect"]) for r in flagged.collect()) == [(1000, False), (1001, True)]
    maxima = agg.max_by_year(rec.filter_valid(rec.parse_observations(df))).collect()
    assert [(r["year"], r["max_temperature"]) for r in maxima] == [(1950, 1001)]


def test_reducer_vector(spark):
    df = spark.createDataFrame([(1950, 10), (1950, 5)], "year int, temperature int")
    assert [tuple(r) for r in agg.max_by_year(df).collect()] == [(1950, 10)]


def test_observed_ms_is_utc_and_rejects_impossible_dates(spark):
    rows = parse(spark, [obs_line(stamp="195005151800"), obs_line(stamp="195013151800"),
                         obs_line(stamp="195005001800"), obs_line(stamp="196912312359")])
    assert rows[0]["observed_ms"] == -619509600000
    assert rows[1]["observed_ms"] is None and rows[2]["observed_ms"] is None
    assert rows[3]["observed_ms"] == -60000
    assert rows[1]["status"] == "valid"


def test_final_carriage_return_dropped_once(spark):
    from obsflow.functions.observation import drop_final_cr

    df = spark.createDataFrame([("ab\r",), ("ab\r\r",), ("ab",)], "line string")
    got = [r[0] for r in df.select(drop_final_cr("line")).collect()]
    assert got == ["ab", "ab\r", "ab"]


def test_status_counts_reconcile_with_histogram(spark):
    lines = [T1, T2, T3, "", obs_line(quality="A"), obs_line(quality="7")]
    df = obs_frame(spark, lines)
    parsed = rec.parse_observations(df)
    counts = {r["status"]: r["count"] for r in parsed.groupBy("status").count().collect()}
    hist = agg.quality_histogram(df).agg(F.sum("n")).first()[0]
    assert sum(counts.values()) == hist == len(lines)
    totals = agg.record_counters(parsed).first()
    assert (totals["total"], totals["missing"], totals["malformed"]) == (6, 1, 2)


def test_malformed_reasons_in_order(spark):
    lines = ["short", obs_line(stamp="19X0" + "05151800", reading="+0A11"),
             obs_line(reading="00011"), obs_line(reading="+0A11")]
    got = {r["line_no"]: r["reason"] for r in rec.malformed_lines(obs_frame(spark, lines)).collect()}
    assert got == {0: "short", 1: "year", 2: "sign", 3: "reading"}
