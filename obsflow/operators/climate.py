"""Climate reports over the reading table: monthly means, normals and implausible readings.

All take readings (station_id, observed_ms, temperature), one for each station and time, in tenths
of a degree.  Medians are exact: Spark counts the distinct temperatures of a group, of which there
are at most some twenty thousand however many readings it has, and combines the counts before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import keys
from obsflow.operators.nearby import nearest
from obsflow.operators.stations import side_table
from obsflow.session import written

# Lowest and highest reading that any station can report.
POSSIBLE = (-900, 600)
NORMAL_YEARS = (1991, 2020)


def utc_day(ms: str = "observed_ms") -> Column:
    """The UTC calendar day of a time in epoch milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(ms) / 86_400_000).cast("int"))


def monthly_anomalies(readings: DataFrame, normal_years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """(station_id, year, month, mean_temperature, normal, anomaly) for every month with readings.

    ``normal`` is the average of the station's means of that calendar month over ``normal_years``,
    each year weighing the same.  It and the anomaly are null where no such year has readings.
    """
    day = readings.withColumn("day", utc_day())
    means = day.groupBy("station_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.avg("temperature").alias("mean_temperature"))
    # A station has at most as many means of a calendar month as its record has years.
    normals = means.where(F.col("year").between(*normal_years)).groupBy("station_id", "month").agg(
        F.avg("mean_temperature").alias("normal"))
    return means.join(normals, ["station_id", "month"], "left").select(
        "station_id", "year", "month", "mean_temperature", "normal", (F.col("mean_temperature") - F.col("normal")).alias("anomaly"))


def _placed(readings: DataFrame) -> DataFrame:
    """Readings with their calendar month and whether any station can report them."""
    return readings.withColumns({"month": F.month(utc_day()), "possible": F.col("temperature").between(*POSSIBLE)})


def _unusual_temperatures(placed: DataFrame, spreads: float, least_readings: int) -> DataFrame:
    """(station_id, month, temperature, month_median) of the possible temperatures that do not fit
    the season.  They are few, so readings then meet a small table."""
    group = ["station_id", "month"]
    possible = placed.where("possible").groupBy(*group, "temperature").agg(F.count("*").alias("n"))
    # From here on there is one row for each temperature of a group, not for each reading.
    middle = lambda values, name: F.expr(f"percentile({values}, 0.5D, n)").alias(name)
    medians = possible.groupBy(*group).agg(middle("temperature", "month_median"), F.sum("n").alias("n_readings"))
    spread = possible.join(medians, group).groupBy(*group, "month_median", "n_readings").agg(
        middle("abs(temperature - month_median)", "spread")).where((F.col("n_readings") >= least_readings) & (F.col("spread") > 0))
    distance = F.abs(F.col("temperature") - F.col("month_median"))
    return possible.select(*group, "temperature").join(spread, group).where(distance > spreads * F.col("spread")).select(
        *group, "temperature", "month_median")


def implausible_readings(readings: DataFrame, spreads: float = 7.5, least_readings: int = 30) -> DataFrame:
    """(station_id, observed_ms, temperature, reason, month_median) of readings that cannot be right.

    ``range``: outside ``POSSIBLE``.  ``season``: further from the median of the station's calendar
    month than ``spreads`` times the median distance from it, in months with ``least_readings``
    readings or more that do not all lie at the median.
    """
    placed = _placed(readings)
    unusual = _unusual_temperatures(placed, spreads, least_readings)
    seasonal = placed.where("possible").join(unusual, ["station_id", "month", "temperature"]).withColumn("reason", F.lit("season"))
    outside = placed.where("NOT possible").withColumns({"reason": F.lit("range"), "month_median": F.lit(None).cast("double")})
    columns = ["station_id", "observed_ms", "temperature", "reason", "month_median"]
    return outside.select(*columns).unionByName(seasonal.select(*columns))


def plausible_readings(readings: DataFrame, spreads: float = 7.5, least_readings: int = 30) -> DataFrame:
    """The readings that :func:`implausible_readings` does not list."""
    placed = _placed(readings)
    unusual = _unusual_temperatures(placed, spreads, least_readings)
    return placed.where("possible").join(unusual, ["station_id", "month", "temperature"], "left_anti").select(
        "station_id", "observed_ms", "temperature")


def monthly_climate(readings: DataFrame) -> DataFrame:
    """(station_id, month, climate): the mean of a station's readings in each calendar month, all
    years together."""
    return readings.groupBy("station_id", F.month(utc_day()).alias("month")).agg(F.avg("temperature").alias("climate"))


def compare_with_neighbours(climates: DataFrame, positions: DataFrame, n: int = 5) -> DataFrame:
    """(station_id, month, climate, n_neighbours, neighbour_climate, difference): each climate beside
    the average of the ``n`` nearest other stations that have one for the same month.

    A large difference points to wrong coordinates or a biased sensor.  Stations without a position
    are left out, and a station without neighbours has null in the last two columns.
    """
    placed = written(climates.join(side_table(positions)[0], "station_id"), "climates")
    pairs = nearest(placed.select(F.col("month").alias("part"), F.col("station_id").alias("id"), "latitude", "longitude"), n)
    other = placed.select(F.col("month").alias("part"), F.col("station_id").alias("neighbour"), F.col("climate").alias("other"))
    around = pairs.join(other, ["part", "neighbour"]).groupBy(F.col("part").alias("month"), F.col("id").alias("station_id")).agg(
        F.count("*").alias("n"), F.avg("other").alias("neighbour_climate"))
    return placed.join(around, ["station_id", "month"], "left").select(
        "station_id", "month", "climate", F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"), "neighbour_climate",
        (F.col("climate") - F.col("neighbour_climate")).alias("difference"))


def newest_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """(station_id, rank, line): each station's ``n`` newest readings, newest first, as text of the
    UTC date and minute and the temperature, with a TAB between."""
    newest = Window.partitionBy("station_id").orderBy(F.col("observed_ms").desc())
    ranked = readings.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)
    minutes = F.floor(F.col("observed_ms") / 60_000)
    clock = F.format_string("%02d:%02d", F.pmod(F.floor(minutes / 60), F.lit(24)), F.pmod(minutes, F.lit(60)))
    return ranked.select("station_id", "rank", F.concat(F.date_format(utc_day(), "yyyy-MM-dd"), F.lit(" "), clock, F.lit("\t"),
                                                        F.col("temperature").cast("string")).alias("line"))


def station_directory(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """One row for every station of either table: master data ('' where absent), number of readings,
    times of the first and last, and the last temperature."""
    newest = F.max(keys.time_and_reading("observed_ms", "temperature"))
    summary = readings.groupBy("station_id").agg(
        F.count("*").alias("n"), F.min("observed_ms").alias("first_observed_ms"), newest.alias("newest"))
    known = stations.select("station_id", "name", "location", "description", F.lit(True).alias("known"))
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return known.join(summary, "station_id", "full_outer").select(
        "station_id", text("name"), text("location"), text("description"), F.coalesce("known", F.lit(False)).alias("registered"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_readings"), "first_observed_ms",
        keys.packed_time("newest").alias("last_observed_ms"), keys.packed_reading("newest").alias("last_temperature"))
