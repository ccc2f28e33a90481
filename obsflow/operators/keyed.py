"""Keyed tables: the station table and the time-series reading table.

The reading table has one row per (station_id, observed_ms) and is stored sorted by its
binary ``row_key`` (station, then newest first), range-partitioned so a busy station spans
many files.  Parquet min/max statistics on the sorted ``station_id`` column let a key-range
read skip the files and row groups of other stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import keys
from obsflow.operators.sequential import running_count
from obsflow.operators.stations import side_table

UNKNOWN = "(unknown)"


def readings(valid_timed: DataFrame) -> DataFrame:
    """One row per (station_id, observed_ms) with the highest reading; null times dropped.

    The maximum is unchanged by replayed lines, so no dedupe is needed first.
    """
    return (
        valid_timed.filter(F.col("observed_ms").isNotNull())
        .groupBy("station_id", "observed_ms")
        .agg(F.max("temperature").alias("temperature"))
    )


def with_row_key(reading_rows: DataFrame) -> DataFrame:
    """Reading rows with their binary row key."""
    return reading_rows.select(
        keys.observation_row_key("station_id", "observed_ms").alias("row_key"),
        "station_id", "observed_ms", "temperature",
    )


def clustered(reading_rows: DataFrame, n: int | None = None) -> DataFrame:
    """Range-partitioned and sorted by row key, ready to be written as the reading table."""
    keyed = with_row_key(reading_rows)
    ranged = keyed.repartitionByRange(n, "row_key") if n else keyed.repartitionByRange("row_key")
    return ranged.sortWithinPartitions("row_key")


def build_observation_table(valid_timed: DataFrame, n: int | None = None) -> DataFrame:
    """The reading table laid out for writing: one row per station and minute with the
    highest reading, keyed, range-partitioned and sorted by row key."""
    return clustered(readings(valid_timed), n)


def latest_per_station(reading_rows: DataFrame) -> DataFrame:
    """The newest reading of every station, as a partial aggregate (no window, no hot task).

    Time and reading are packed into one ordered bigint, so the maximum runs as a hash
    aggregate; a struct maximum would need a sort-based one.
    """
    packed = keys.time_and_reading("observed_ms", "temperature")
    newest = reading_rows.groupBy("station_id").agg(F.max(packed).alias("_p"))
    return newest.select(
        "station_id", keys.packed_time("_p").alias("observed_ms"), keys.packed_reading("_p").alias("temperature")
    )


def range_scan(table: DataFrame, station: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Rows of one station with start <= observed_ms < end, newest first."""
    cond = F.col("station_id") == F.lit(station)
    if start_ms is not None:
        cond = cond & (F.col("observed_ms") >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (F.col("observed_ms") < F.lit(end_ms))
    return table.filter(cond).select("station_id", "observed_ms", "temperature").orderBy(F.col("observed_ms").desc())


def latest_observations(table: DataFrame, station: str, max_ms: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` newest readings of one station at or before ``max_ms`` (inclusive), newest
    first.  The station filter reaches the Parquet scan of a stored table, and Spark plans the
    ordered limit as a per-task top-n before a single small merge."""
    cond = F.col("station_id") == F.lit(station)
    if max_ms is not None:
        cond = cond & (F.col("observed_ms") <= F.lit(max_ms))
    return (
        table.filter(cond).select("station_id", "observed_ms", "temperature")
        .orderBy(F.col("observed_ms").desc()).limit(n)
    )


def latest_before(table: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request (request_id, station_id, as_of, limit_n), the ``limit_n`` newest rows of
    its station at or before ``as_of`` (inclusive; null means no bound), ranked from 1.

    Readings and requests are merged into one stream ordered by station, then time descending,
    a request placed before readings of its own time.  A running count of readings gives each
    reading its rank within the station and each request the number of readings newer than
    its bound, r0.  The answer is the readings ranked r0 + 1 .. r0 + limit_n: an equi-join on
    (station, rank) whose size is the answer itself, so a busy station asked many times is
    never paired row by row with its requests.
    """
    bound_ms = F.when(F.col("as_of").isNull(), F.lit(keys.MAX_LONG)).otherwise(
        F.floor(F.unix_micros("as_of") / 1000).cast("bigint")
    )
    # Readings of stations that nobody asks for leave before the sort.
    asked, _ = side_table(requests.select("station_id").distinct(), row_bytes=96)
    events = table.join(asked, "station_id", "left_semi").select(
        "station_id", F.col("observed_ms").alias("_t"), F.lit(1).alias("_kind"),
        # Zeros where a row has no value: a null would turn the scanned column into inexact fractions.
        F.lit(0).cast("bigint").alias("request_id"), F.lit(0).alias("limit_n"), "temperature",
    ).unionByName(
        requests.select(
            "station_id", bound_ms.alias("_t"), F.lit(0).alias("_kind"), "request_id",
            F.coalesce(F.col("limit_n").cast("int"), F.lit(0)).alias("limit_n"), F.lit(0).alias("temperature"),
        )
    )
    counted = running_count(
        events, "station_id", [F.col("_t").desc(), F.col("_kind").asc(), F.col("request_id").asc()],
        flag="_kind", out="_seen",
    )
    ranked = counted.filter(F.col("_kind") == 1).select(
        "station_id", F.col("_t").alias("observed_ms"), "temperature", F.col("_seen").alias("_rank")
    )
    wanted = counted.filter((F.col("_kind") == 0) & (F.col("limit_n") > 0)).select(
        "request_id", "station_id",
        F.explode(F.sequence(F.lit(1), F.col("limit_n"))).alias("rank"),
        F.col("_seen").alias("_newer"),
    ).withColumn("_rank", F.col("_newer") + F.col("rank"))
    # The wanted ranks number sum(limit_n); ship them to the readings when that fits, so the
    # reading table is not shuffled again for the join.
    wanted, _ = side_table(wanted, row_bytes=96)
    return wanted.join(ranked, ["station_id", "_rank"]).select(
        "request_id", "station_id", "observed_ms", "temperature", F.col("rank").cast("int")
    )


def station_rows(deduped: DataFrame) -> DataFrame:
    """Imported station rows: the listed name with unknown location and description."""
    return deduped.select(
        "station_id", F.col("station_name").alias("name"),
        F.lit(UNKNOWN).alias("location"), F.lit(UNKNOWN).alias("description"),
    )


def import_stations(deduped: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Upsert: listed ids take the imported row; ids only in ``existing`` keep theirs."""
    new = station_rows(deduped)
    if existing is None:
        return new
    kept = existing.select("station_id", "name", "location", "description").join(
        new.select("station_id"), "station_id", "left_anti"
    )
    return kept.unionByName(new)


def import_changes(deduped: DataFrame, existing: DataFrame) -> DataFrame:
    """insert, keep, unchanged or update per id, comparing name, location and description."""
    new = station_rows(deduped).select(
        "station_id", F.col("name").alias("n_name"), F.col("location").alias("n_loc"),
        F.col("description").alias("n_desc"), F.lit(True).alias("_new"),
    )
    old = existing.select(
        "station_id", F.col("name").alias("o_name"), F.col("location").alias("o_loc"),
        F.col("description").alias("o_desc"), F.lit(True).alias("_old"),
    )
    both = new.join(old, "station_id", "full_outer")
    same = (
        (F.col("n_name") == F.col("o_name")) & (F.col("n_loc") == F.col("o_loc")) & (F.col("n_desc") == F.col("o_desc"))
    )
    action = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("keep"))
        .when(F.coalesce(same, F.lit(False)), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return both.select("station_id", action.alias("action"))


def get_stations(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Lookup by exact key; absent rows and absent cells read as '' and ``found`` tells which."""
    side = table.select(
        "station_id", F.col("name").alias("_name"), F.col("location").alias("_loc"),
        F.col("description").alias("_desc"), F.lit(True).alias("_found"),
    )
    joined = requests.join(side, "station_id", "left")
    return joined.select(
        "request_id", "station_id",
        F.coalesce("_name", F.lit("")).alias("name"),
        F.coalesce("_loc", F.lit("")).alias("location"),
        F.coalesce("_desc", F.lit("")).alias("description"),
        F.coalesce("_found", F.lit(False)).alias("found"),
    )
