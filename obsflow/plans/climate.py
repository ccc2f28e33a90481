"""Jobs for climate reports: the reading table seen by month, season and station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import climate, quantiles, series
from obsflow.operators.stations import station_positions
from obsflow.plans.keyed import import_stations, reading_rows
from obsflow.session import join_path, new_work_dir, written
from obsflow.sources.tables import station_lines
from obsflow.sources.text import write_tsv


def monthly_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How far each station's monthly mean lies from its 1991-2020 normal for that calendar month."""
    return climate.monthly_anomalies(reading_rows(spark, root))


def implausible_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings that cannot be right for their station and season."""
    return climate.implausible_readings(reading_rows(spark, root))


def latest_readings_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Write each station's newest readings as text, newest first, with date and minute."""
    newest = climate.newest_readings(reading_rows(spark, root), n)
    folder = join_path(new_work_dir(spark, "latest-readings"), "report")
    write_tsv(newest.repartitionByRange("station_id", "rank").sortWithinPartitions("station_id", "rank"), folder, ["station_id", "line"])
    return newest


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """One overview row for each station: master data, number of readings and the newest one."""
    return climate.station_directory(import_stations(spark, root), reading_rows(spark, root))


def station_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Usual and extreme temperatures of every station, from stored summaries of its days."""
    folder = join_path(new_work_dir(spark, "daily-sketches"), "days")
    quantiles.daily_sketches(reading_rows(spark, root)).write.parquet(folder)
    return quantiles.quantiles_of_days(spark, folder)


def _plausible_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without those that cannot be right.  The lines are parsed once: finding what is
    unusual reads the readings twice, and they are far smaller than the lines."""
    return climate.plausible_readings(written(reading_rows(spark, root), "readings"))


def _plausible_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly anomalies of the plausible readings; months without a normal are left out."""
    readings = written(_plausible_readings(spark, root), "plausible-readings")
    return climate.monthly_anomalies(readings).where("anomaly IS NOT NULL").select("station_id", "year", "month", "anomaly")


def station_temperature_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each station has warmed or cooled over its record, with the trend's uncertainty."""
    return series.station_trends(_plausible_anomalies(spark, root))


def station_series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The most likely sudden jump in each station's series, as a moved station or new sensor leaves it."""
    return series.series_breaks(_plausible_anomalies(spark, root))


def global_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    """The worldwide temperature anomaly of every month, averaged over cells by area."""
    return series.global_index(_plausible_anomalies(spark, root), station_positions(station_lines(spark, root)))


def neighbour_climate_check(spark: SparkSession, root: str) -> DataFrame:
    """Each station's usual temperature per calendar month beside that of its nearest stations."""
    climates = climate.monthly_climate(_plausible_readings(spark, root))
    return climate.compare_with_neighbours(climates, station_positions(station_lines(spark, root)))
