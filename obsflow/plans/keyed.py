"""Jobs over keyed tables: station import and lookup, and the time-series reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.operators import keyed, reading_store
from obsflow.plans.files import materialise_drops
from obsflow.plans.stations import dedupe_stations
from obsflow.session import join_path, new_work_dir
from obsflow.sources.files import scan_lines
from obsflow.sources.tables import HOT_REQUESTS, STATION_REQUESTS, STATION_STORE, observation_lines, read_table


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station, time and reading of every valid line (replays included; maxima ignore them)."""
    return readings_of_lines(observation_lines(spark, root))


def readings_of_lines(lines: DataFrame) -> DataFrame:
    """Station, time and reading of the valid ones of any observation lines."""
    return lines.filter(obs.status("line") == obs.VALID).select(
        obs.station_id("line").alias("station_id"), obs.observed_ms("line").alias("observed_ms"),
        obs.temperature("line").alias("temperature"),
    )


def reading_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (station, minute) with its highest valid reading."""
    return keyed.readings(valid_readings(spark, root))


def write_observation_table(spark: SparkSession, root: str, folder: str) -> None:
    """Write the reading table clustered by row key: station, then newest first."""
    keyed.build_observation_table(valid_readings(spark, root)).write.mode("errorifexists").parquet(folder)


def build_observation_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the keyed reading table (one row per station and minute, newest first) and read it."""
    folder = join_path(new_work_dir(spark, "readings"), "observations")
    write_observation_table(spark, root, folder)
    return spark.read.parquet(folder)


def build_reading_store(spark: SparkSession, root: str) -> str:
    """Build the stored reading table that takes new files and answers by rank; returns its folder."""
    folder = join_path(new_work_dir(spark, "reading-store"), "table")
    reading_store.write_store(valid_readings(spark, root), folder)
    return folder


def load_files(spark: SparkSession, files: str, stored: str) -> list[int]:
    """Add the readings in a folder of .txt observation files to the stored table; returns the
    numbers of the ranges that had to be rewritten.  Loading the same files again changes nothing."""
    return reading_store.add_readings(spark, stored, readings_of_lines(scan_lines(spark, files)))


def add_files_to_observation_table(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Load the dropped files into the stored reading table, so that lookups see old and new
    readings together.

    ``stored`` is the folder of a table that :func:`build_reading_store` built; without it the
    table is built first.  The lines that the table was built from are not read again.
    """
    stored = stored or build_reading_store(spark, root)
    load_files(spark, materialise_drops(spark, root), stored)
    return reading_store.read_store(spark, stored).select("station_id", "observed_ms", "temperature")


def station_requests_hot_path(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The newest readings in the time window of each request, where most requests name one busy
    station, looked up by rank in the stored reading table (built first if not given)."""
    stored = stored or build_reading_store(spark, root)
    return reading_store.newest_in_windows(spark, stored, read_table(spark, root, HOT_REQUESTS))


def latest_observation_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid reading of every station."""
    return keyed.latest_per_station(reading_rows(spark, root))


def daily_station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number, lowest, highest and mean of every station's readings on each UTC day, in tenths of
    a degree; the highest of several readings of one minute counts."""
    day = F.date_from_unix_date(F.floor(F.col("observed_ms") / 86_400_000).cast("int"))
    return reading_rows(spark, root).groupBy("station_id", day.alias("day")).agg(
        F.count("*").alias("n_readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("mean_temperature"))


def busiest_station(table: DataFrame) -> str | None:
    """The station with the most readings (smallest id on ties), as a one-row aggregate."""
    row = table.groupBy("station_id").count().orderBy(F.desc("count"), "station_id").limit(1).collect()
    return row[0]["station_id"] if row else None


def station_observations_in_range(spark: SparkSession, root: str, station: str | None = None,
                                  start_ms: int | None = None, end_ms: int | None = None,
                                  stored: str | None = None) -> DataFrame:
    """Readings of one station with start <= observed_ms < end, newest first, read by key
    range from a stored table (the busiest station when none is given).

    ``stored`` is the folder of a table that :func:`write_observation_table` wrote; without it
    the table is built first.
    """
    table = spark.read.parquet(stored) if stored else build_observation_table(spark, root)
    station = station if station is not None else busiest_station(table)
    return keyed.range_scan(table, station, start_ms, end_ms)


def latest_station_observations(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """For each lookup request, the newest readings of its station at or before its bound, from
    the stored reading table in the folder ``stored`` if given, else from the lines."""
    table = spark.read.parquet(stored) if stored else reading_rows(spark, root)
    requests = read_table(spark, root, STATION_REQUESTS)
    return keyed.latest_before(table, requests)


def import_stations(spark: SparkSession, root: str) -> DataFrame:
    """Merge the station list into the stored table and write the result to a new location."""
    existing = read_table(spark, root, STATION_STORE)
    merged = keyed.import_stations(dedupe_stations(spark, root), existing)
    folder = join_path(new_work_dir(spark, "stations"), "table")
    merged.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def import_stations_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a station import would do to each id: insert, update, keep or leave unchanged."""
    return keyed.import_changes(dedupe_stations(spark, root), read_table(spark, root, STATION_STORE))


def query_stations(spark: SparkSession, root: str) -> DataFrame:
    """Batch lookup of stored station rows by exact id; absent cells read as ''."""
    table = read_table(spark, root, STATION_STORE)
    requests = read_table(spark, root, STATION_REQUESTS).select("request_id", "station_id")
    return keyed.get_stations(table, requests)
