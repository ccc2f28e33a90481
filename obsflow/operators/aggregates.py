"""Maxima, counters and quality reports over parsed observations.

Every aggregate here is decomposable (max, min, count, sum, max_by), so Spark runs a partial
aggregate before the shuffle and a station or year holding a large share of the rows costs
one partial row per task, not a hot reducer.  Maxima and distinct sets are unchanged by
replayed lines, so those jobs skip the replay dedupe; counts take distinct lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import observation as obs


def max_by_year(readings: DataFrame, key: str = "year", value: str = "temperature") -> DataFrame:
    """Largest reading per year; a year with no readings gives no row."""
    return readings.groupBy(key).agg(F.max(value).alias("max_temperature"))


def yearly_summary(parsed: DataFrame) -> DataFrame:
    """Per year (null for unreadable years): the valid maximum and the record counters.

    One aggregate gives both the yearly maxima and the job-wide counters, so they come from
    the same pass over the lines and are exact when tasks re-run.  The result has at most one
    row per distinct year.
    """
    valid = F.col("status") == obs.VALID
    return parsed.groupBy("year").agg(
        F.max(F.when(valid, F.col("temperature"))).alias("max_temperature"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == obs.MISSING).alias("missing"),
        F.count_if(F.col("status") == obs.MALFORMED).alias("malformed"),
        F.count_if(valid & (F.col("temperature") > obs.SUSPECT_THRESHOLD)).alias("over_100"),
    )


def counters_from_summary(summary: DataFrame) -> DataFrame:
    """Job-wide counters as sums of the per-year summary (zero for empty input)."""
    return summary.agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.sum("malformed").cast("bigint").alias("malformed"),
        F.sum("over_100").cast("bigint").alias("over_100"),
    ).select(
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("malformed", F.lit(0)).alias("malformed"),
        F.coalesce("over_100", F.lit(0)).alias("over_100"),
    )


def maxima_from_summary(summary: DataFrame) -> DataFrame:
    """Years with a valid reading and their maxima, from the per-year summary."""
    return summary.filter(F.col("max_temperature").isNotNull()).select("year", "max_temperature")


def record_counters(parsed: DataFrame) -> DataFrame:
    """One row: total, missing, malformed and over_100 (valid readings above +1000)."""
    return counters_from_summary(yearly_summary(parsed))


def missing_percentage(counters: DataFrame) -> DataFrame:
    """missing, total and pct = 100 * missing / total (null when there are no records)."""
    return counters.select(
        "missing",
        "total",
        F.try_divide(F.col("missing") * F.lit(100.0), F.col("total")).alias("pct"),
    )


def format_percentage(pct: str = "pct"):
    """pct printed with two decimals and a percent sign, as in '4.31%'."""
    return F.format_string("%.2f%%", F.col(pct))


def quality_histogram(lines: DataFrame) -> DataFrame:
    """Number of lines per quality code; lines too short to hold one count under ''."""
    return lines.groupBy(F.coalesce(obs.quality("line"), F.lit("")).alias("quality")).agg(F.count(F.lit(1)).alias("n"))


def yearly_status_counts(parsed: DataFrame) -> DataFrame:
    """Lines per (year, status)."""
    return parsed.groupBy("year", "status").agg(F.count(F.lit(1)).alias("n"))


def status_counts(parsed: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """Per key: total lines and one count per status."""
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == obs.VALID).alias("valid"),
        F.count_if(F.col("status") == obs.MISSING).alias("missing"),
        F.count_if(F.col("status") == obs.MALFORMED).alias("malformed"),
        F.count_if(F.col("status") == obs.BAD_QUALITY).alias("bad_quality"),
        *(extra or []),
    )


def missing_percentage_by_station(parsed: DataFrame) -> DataFrame:
    """Missing and total lines per station id and their percentage."""
    return (
        parsed.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count_if(F.col("status") == obs.MISSING).alias("missing"), F.count(F.lit(1)).alias("total"))
        .withColumn("pct", F.col("missing") * F.lit(100.0) / F.col("total"))
    )


def max_by_station_year(valid: DataFrame) -> DataFrame:
    """Maximum valid reading and valid line count per (station, year)."""
    return valid.groupBy("station_id", "year").agg(
        F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n_valid")
    )


def station_year_coverage(valid: DataFrame) -> DataFrame:
    """First and last year with a valid reading and the number of such years, per station.

    Two small aggregates instead of a distinct count: (station, year) pairs first, then
    per-station figures; both have partial aggregation, so a busy station is no hot spot.
    """
    years = valid.select("station_id", "year").distinct()
    return years.groupBy("station_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    )


def stations_at_year_maximum(station_year_max: DataFrame) -> DataFrame:
    """Stations whose maximum in a year equals that year's maximum; ties give several rows."""
    year_max = station_year_max.groupBy("year").agg(F.max("max_temperature").alias("temperature"))
    return station_year_max.join(year_max, "year").filter(
        F.col("max_temperature") == F.col("temperature")
    ).select("year", "station_id", "temperature")


def duplicate_readings(valid_timed: DataFrame) -> DataFrame:
    """Stations with two or more valid lines for one minute."""
    return (
        valid_timed.groupBy("station_id", "observed_ms")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .filter(F.col("n_lines") >= 2)
    )
