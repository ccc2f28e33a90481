"""Station list parsing, deduplication and joins of observations to station names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import station as st

# Upper bound of one deduplicated station row in memory: a 12-character id and a 29-character
# name, at most 4 bytes per character, plus row overhead.
STATION_ROW_BYTES = 256
# Largest station table shipped whole to every task.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def parse_stations(lines: DataFrame) -> DataFrame:
    """path, line_no, station_id, station_name for every counted station line."""
    return lines.filter(st.is_station_line("line")).select(
        "path", "line_no", st.station_id("line").alias("station_id"), st.station_name("line").alias("station_name")
    )


def dedupe_stations(parsed: DataFrame) -> DataFrame:
    """One row per station id; the last line in (path, line_no) order wins, blank or not.

    ``max_by`` over an explicit order key is a partial aggregate, so ids listed many times
    cost nothing extra, and the result does not depend on row arrival order.
    """
    return parsed.groupBy("station_id").agg(
        F.max_by("station_name", F.struct("path", "line_no")).alias("station_name")
    )


def station_positions(lines: DataFrame) -> DataFrame:
    """station_id, latitude, longitude of every station whose last counted line has a position."""
    placed = lines.filter(st.is_station_line("line")).select(
        "path", "line_no", st.station_id("line").alias("station_id"),
        F.struct(st.latitude("line").alias("latitude"), st.longitude("line").alias("longitude")).alias("position"))
    last = placed.groupBy("station_id").agg(F.max_by("position", F.struct("path", "line_no")).alias("position"))
    return last.select("station_id", "position.*").where("latitude IS NOT NULL AND longitude IS NOT NULL")


def station_list_conflicts(parsed: DataFrame) -> DataFrame:
    """Ids on two or more counted lines, with their number of distinct names and the winner."""
    return (
        parsed.distinct()
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("station_name").alias("n_names"),
            F.max_by("station_name", F.struct("path", "line_no")).alias("final_name"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def side_table(stations: DataFrame, row_bytes: int = STATION_ROW_BYTES,
               limit_bytes: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Persist a small dimension table and broadcast it when its size bound fits.

    The bound is the row count times a fixed per-row width, so it holds however the table
    was produced.  Beyond the limit the table is returned as is and the join shuffles.
    """
    cached = stations.persist()
    n = cached.count()
    if n * row_bytes <= limit_bytes:
        return F.broadcast(cached), True
    cached.unpersist()
    return stations, False


def lookup_station_names(df: DataFrame, stations: DataFrame, shipped: bool = False) -> DataFrame:
    """Adds ``station_name``: the listed name when it has a visible character, else the id.

    ``stations`` is one row per id.  When ``shipped`` is false the table is sized first and
    broadcast only if small; unlisted ids fall back to the id.
    """
    side = stations if shipped else side_table(stations)[0]
    side = side.select("station_id", F.col("station_name").alias("_listed_name"))
    return (
        df.join(side, "station_id", "left")
        .withColumn("station_name", st.shown_name("_listed_name", "station_id"))
        .drop("_listed_name")
    )


def max_by_station(valid: DataFrame, stations: DataFrame) -> DataFrame:
    """Maximum valid reading per station id, then its shown name from the shipped station
    table.  Aggregating first means the lookup touches one row per station, and stations
    sharing a name stay separate rows."""
    maxima = valid.groupBy("station_id").agg(F.max("temperature").alias("max_temperature"))
    return lookup_station_names(maxima, stations).select("station_id", "station_name", "max_temperature")


def join_station_names(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner equi-join of observation lines to deduplicated stations; names stay padded."""
    return lines.join(stations, "station_id", "inner")


def union_tagged(parsed_stations: DataFrame, obs_lines: DataFrame) -> DataFrame:
    """Bag union: tag '0' carries a station name, tag '1' an observation line."""
    left = parsed_stations.select("station_id", F.lit("0").alias("tag"), F.col("station_name").alias("payload"))
    right = obs_lines.select("station_id", F.lit("1").alias("tag"), F.col("line").alias("payload"))
    return left.unionByName(right)


def stations_without_observations(stations: DataFrame, observed_ids: DataFrame) -> DataFrame:
    """Listed stations whose id no observation carries."""
    return stations.join(observed_ids.select("station_id"), "station_id", "left_anti")


def unlisted(observed: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose station id is absent from the station table."""
    return observed.join(stations.select("station_id"), "station_id", "left_anti")
