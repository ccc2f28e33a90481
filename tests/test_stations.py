"""Station list parsing, deduplication and name lookups, on made-up station lines."""

from pyspark.sql import functions as F

from obsflow.operators import stations as ops
from tests.helpers import station_line

SCHEMA = "path string, line_no bigint, line string"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_skips_headers_short_lines_and_non_integer_ids(spark):
    rows = [("a", 0, "Station list"), ("a", 1, "USAF   WBAN  STATION NAME".ljust(50)),
            ("a", 2, station_line("010001", "99999", "SHORT")[:41]),
            ("a", 3, station_line("A00001", "99999", "LETTER")),
            ("a", 4, station_line(" 12345", "99999", "SPACE")),
            ("a", 5, station_line("+12345", "99999", "PLUS"))]
    got = [(r["station_id"], r["station_name"]) for r in ops.parse_stations(lines(spark, rows)).collect()]
    assert got == [("+12345-99999", "PLUS".ljust(29))]


def test_last_listed_line_wins_even_when_blank(spark):
    rows = [("meta/a.txt", 3, station_line("010001", "99999", "FIRST NAME")),
            ("meta/a.txt", 9, station_line("010001", "99999", "")),
            ("meta/b.txt", 1, station_line("010002", "99999", "OTHER")),
            ("meta/a.txt", 5, station_line("010002", "99999", "EARLIER FILE"))]
    deduped = ops.dedupe_stations(ops.parse_stations(lines(spark, rows)))
    got = {r["station_id"]: r["station_name"] for r in deduped.collect()}
    assert got == {"010001-99999": " " * 29, "010002-99999": "OTHER".ljust(29)}
    obs = spark.createDataFrame([("010001-99999",), ("010002-99999",), ("999999-99999",)], "station_id string")
    named = {r["station_id"]: r["station_name"] for r in ops.lookup_station_names(obs, deduped).collect()}
    assert named == {"010001-99999": "010001-99999", "010002-99999": "OTHER".ljust(29),
                     "999999-99999": "999999-99999"}


def test_tab_only_name_falls_back_to_id(spark):
    deduped = spark.createDataFrame([("010001-99999", "\t  ")], "station_id string, station_name string")
    obs = spark.createDataFrame([("010001-99999",)], "station_id string")
    assert ops.lookup_station_names(obs, deduped).first()["station_name"] == "010001-99999"


def test_join_is_inner_on_listed_ids(spark):
    deduped = spark.createDataFrame([("A", "NAME A"), ("B", "NAME B")], "station_id string, station_name string")
    obs = spark.createDataFrame([("A", "l1"), ("A", "l2"), ("C", "l3")], "station_id string, line string")
    got = sorted(tuple(r) for r in ops.join_station_names(obs, deduped).select("station_id", "line").collect())
    assert got == [("A", "l1"), ("A", "l2")]


def test_side_table_broadcasts_only_within_bound(spark):
    small = spark.range(10).select(F.col("id").cast("string").alias("station_id"))
    _, shipped = ops.side_table(small)
    assert shipped
    _, shipped = ops.side_table(small, limit_bytes=100)
    assert not shipped


def test_usaf_field_ending_in_a_line_break_is_not_an_integer(spark):
    rows = [("a", 0, "12345\r 99999 " + "X" * 40), ("a", 1, "12345\n 99999 " + "Y" * 40)]
    assert ops.parse_stations(lines(spark, rows)).count() == 0


def test_stations_sharing_a_name_stay_separate(spark):
    deduped = spark.createDataFrame([("A", "SAME NAME"), ("B", "SAME NAME"), ("C", "  ")],
                                    "station_id string, station_name string")
    valid = spark.createDataFrame([("A", 10), ("A", 30), ("B", -5), ("C", 7), ("D", 1)],
                                  "station_id string, temperature int")
    got = sorted(tuple(r) for r in ops.max_by_station(valid, deduped).collect())
    assert got == [("A", "SAME NAME", 30), ("B", "SAME NAME", -5), ("C", "C", 7), ("D", "D", 1)]
