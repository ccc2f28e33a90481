"""Record parsing and validation over observation lines.

Input frames carry at least ``line``; ``path`` and ``line_no`` pass through when present.
All operators are narrow (no shuffle) except :func:`distinct_lines` and :func:`without_replays`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.operators.stations import side_table

KEY = ["path", "line_no"]

# The typed table that ingestion writes, partitioned by year.  Read it back with this schema:
# an input with no well-formed line leaves no partition folder to infer one from.
TYPED_SCHEMA = ("path string, line_no bigint, station_id string, year int, observed_ms bigint, "
                "temperature int, quality string, status string, received_at timestamp")
TYPED_COLUMNS = ["path", "line_no", "station_id", "year", "observed_ms", "temperature", "quality", "status",
                 "received_at"]


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (path, line_no): drops replayed deliveries of a line.

    Replays are identical copies of a delivered row, and every other column here is derived
    from the line, so a distinct over the key and those columns keeps exactly one row per
    line.  It plans as a hash aggregate keyed on all columns; ``dropDuplicates`` would keep
    string columns through ``first()``, which forces a sort on both sides of the shuffle.
    Call it after projecting the narrow columns a job needs; jobs whose result does not
    change under duplicates (maxima, distinct sets) skip it.
    """
    missing = [c for c in KEY if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key, missing {missing}")
    return df.distinct()


def _passthrough(df: DataFrame, extra: list[str]) -> list[str]:
    return [c for c in extra if c in df.columns]


def without_replays(lines: DataFrame) -> DataFrame:
    """Lines with their replays dropped, where few lines are replayed.

    The keys of replayed lines are found from the narrow key columns alone, and only these lines are
    shuffled as a whole; all others stay where they are.
    """
    replayed, _ = side_table(lines.groupBy(*KEY).count().where("count > 1").select(*KEY), row_bytes=512)
    return lines.join(replayed, KEY, "left_anti").unionByName(lines.join(replayed, KEY, "left_semi").distinct())


def parse_observations(lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Typed table, one row per line: station_id, year, observed_ms, temperature, quality,
    status and the line itself.  Unreadable fields are null; parsing never fails.  The line
    key and the ``carry`` columns pass through unchanged."""
    return lines.select(
        *_passthrough(lines, KEY + (carry or [])),
        obs.station_id("line").alias("station_id"),
        obs.year("line").alias("year"),
        obs.observed_ms("line").alias("observed_ms"),
        obs.temperature("line").alias("temperature"),
        obs.quality("line").alias("quality"),
        obs.status("line").alias("status"),
        "line",
    )


def classify_records(lines: DataFrame) -> DataFrame:
    """path, line_no, status for every line."""
    return lines.select(*_passthrough(lines, KEY), obs.status("line").alias("status"))


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Valid readings only.  There is no range check: -9999 and readings above +1000 stay."""
    return parsed.filter(F.col("status") == obs.VALID)


def flag_suspect(valid: DataFrame, threshold: int = obs.SUSPECT_THRESHOLD) -> DataFrame:
    """Adds ``is_suspect`` = temperature strictly above ``threshold``; every row is kept."""
    return valid.withColumn("is_suspect", F.col("temperature") > F.lit(threshold))


def parse_lenient_readings(lines: DataFrame) -> DataFrame:
    """year and temperature of lines whose reading may lack its sign; drops 9999 and
    unaccepted quality codes.  '01957' is the reading 1957."""
    return lines.filter(obs.lenient_usable("line")).select(
        *_passthrough(lines, KEY),
        obs.year("line").alias("year"),
        obs.signed_reading("line").alias("temperature"),
    )


def parse_raw_readings(lines: DataFrame) -> DataFrame:
    """year and temperature of every readable line, with no missing-value or quality check."""
    return lines.filter(obs.raw_usable("line")).select(
        *_passthrough(lines, KEY),
        obs.year("line").alias("year"),
        obs.signed_reading("line").alias("temperature"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with the first failing check as ``reason``."""
    return (
        lines.select(*_passthrough(lines, KEY), "line", obs.malformed_reason("line").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def key_by_temperature(lines: DataFrame) -> DataFrame:
    """Map-only cleaning pass: (temperature, line) for every valid line; the line key passes
    through when present."""
    return (
        lines.filter(obs.status("line") == obs.VALID)
        .select(*_passthrough(lines, KEY), obs.temperature("line").alias("temperature"), "line")
    )


def station_lines_of(lines: DataFrame) -> DataFrame:
    """Lines with at least 15 characters, tagged with their station id whatever their status."""
    return lines.filter(F.length("line") >= 15).withColumn("station_id", obs.station_id("line"))
