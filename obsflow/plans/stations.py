"""Jobs over the station list and joins of observation lines to station names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.operators import aggregates as agg
from obsflow.operators import records as rec
from obsflow.operators import stations as ops
from obsflow.session import join_path, new_work_dir, written
from obsflow.sources.tables import observation_lines, station_lines
from obsflow.sources.text import write_tsv


def parse_stations(spark: SparkSession, root: str) -> DataFrame:
    """Counted station list lines as id and padded name."""
    return ops.parse_stations(station_lines(spark, root))


def dedupe_stations(spark: SparkSession, root: str) -> DataFrame:
    """One name per station id, the last listed line winning."""
    return ops.dedupe_stations(parse_stations(spark, root))


def station_list_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed on several lines, with their number of names and the winning name."""
    return ops.station_list_conflicts(parse_stations(spark, root))


def _observation_station_lines(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Distinct lines of at least 15 characters with their station id."""
    lines = rec.station_lines_of(observation_lines(spark, root))
    return rec.distinct_lines(lines.select(*dict.fromkeys(rec.KEY + columns)))


def lookup_station_names(spark: SparkSession, root: str) -> DataFrame:
    """Every observation line with the shown station name, from a broadcast station table."""
    lines = _observation_station_lines(spark, root, ["station_id"])
    return ops.lookup_station_names(lines, dedupe_stations(spark, root)) \
        .select("path", "line_no", "station_id", "station_name")


def join_records_with_station_names(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of every line to its listed station name; lines of unlisted stations drop."""
    lines = _observation_station_lines(spark, root, ["station_id", "line"])
    # Shipping the counted station table up front keeps the lines from a second shuffle by
    # station id; beyond the bound the join shuffles and adaptive execution splits a hot id.
    stations, _ = ops.side_table(dedupe_stations(spark, root))
    joined = ops.join_station_names(lines, stations)
    return joined.select("path", "line_no", "station_id", "station_name", "line")


def union_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Station names (tag '0') and observation lines (tag '1') keyed by station id."""
    lines = _observation_station_lines(spark, root, ["station_id", "line"])
    return ops.union_tagged(parse_stations(spark, root), lines)


def max_temperature_by_station_name(spark: SparkSession, root: str) -> DataFrame:
    """Maximum valid reading per station id, then the name from the shipped station list.

    The aggregate runs first, so the lookup touches one row per station, not per line.
    """
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = lines.select(obs.station_id("line").alias("station_id"), obs.temperature("line").alias("temperature"))
    return ops.max_by_station(valid, dedupe_stations(spark, root))


def hottest_station_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Stations holding each year's valid maximum, with shown names; ties give several rows."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = lines.select(
        obs.station_id("line").alias("station_id"), obs.year("line").alias("year"),
        obs.temperature("line").alias("temperature"),
    )
    per_station = valid.groupBy("station_id", "year").agg(F.max("temperature").alias("max_temperature"))
    hottest = agg.stations_at_year_maximum(per_station)
    return ops.lookup_station_names(hottest, dedupe_stations(spark, root)) \
        .select("year", "station_id", "station_name", "temperature")


def station_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per station with the shown station name."""
    lines = rec.station_lines_of(observation_lines(spark, root))
    parsed = rec.distinct_lines(lines.select("path", "line_no", "station_id", obs.status("line").alias("status")))
    counts = agg.status_counts(parsed, ["station_id"])
    return ops.lookup_station_names(counts, dedupe_stations(spark, root)).select(
        "station_id", "station_name", "total", "valid", "missing", "malformed", "bad_quality"
    )


def stations_without_observations(spark: SparkSession, root: str) -> DataFrame:
    """Listed stations no line names; the observed ids are a distinct set, so no dedupe."""
    observed = rec.station_lines_of(observation_lines(spark, root)).select("station_id").distinct()
    return ops.stations_without_observations(dedupe_stations(spark, root), observed)


def unknown_station_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observed station ids missing from the station list, with line counts."""
    lines = rec.station_lines_of(observation_lines(spark, root))
    parsed = rec.distinct_lines(lines.select("path", "line_no", "station_id", obs.status("line").alias("status")))
    counts = parsed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("status") == obs.VALID).alias("n_valid")
    )
    return ops.unlisted(counts, dedupe_stations(spark, root))


def suspect_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings above 100.0 degrees with station names, for review."""
    lines = observation_lines(spark, root).filter(
        (obs.status("line") == obs.VALID) & (obs.temperature("line") > obs.SUSPECT_THRESHOLD)
    )
    suspect = rec.distinct_lines(rec.parse_observations(lines).select(
        "path", "line_no", "station_id", "observed_ms", "temperature"))
    return ops.lookup_station_names(suspect, dedupe_stations(spark, root)).select(
        "path", "line_no", "station_id", "station_name", "observed_ms", "temperature"
    )


def join_records_with_station_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The join written as 'station_id<TAB>station_name<TAB>line' text, returned as rows.  Fields
    may hold tabs themselves, so the rows come from a stored copy of the join and not from the text."""
    joined = written(join_records_with_station_names(spark, root), "joined-lines")
    out = join_path(new_work_dir(spark, "join"), "out")
    write_tsv(joined, out, ["station_id", "station_name", "line"])
    return joined
