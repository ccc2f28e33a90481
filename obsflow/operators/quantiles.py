"""Temperature quantiles of stations from daily summaries that merge.

A summary is a KLL sketch of one station's readings on one UTC day.  Sketches of any days merge into
one for the whole record, so quantiles need only the stored summaries.  When late readings arrive,
only their own days are summarised again, from the reading table, as a late reading may replace one
that was already counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.climate import utc_day

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Size of the sketches: with 1,000 a rank is off by about 0.3% of the readings, up to 1,000 by none.
SKETCH_SIZE = 1000
SCHEMA = "station_id string, day date, version int, n_readings bigint, sketch binary"


def daily_sketches(readings: DataFrame, version: int = 0) -> DataFrame:
    """One summary for each station and UTC day of readings (station_id, observed_ms, temperature)."""
    return readings.groupBy("station_id", utc_day().alias("day")).agg(
        F.lit(version).alias("version"), F.count("*").alias("n_readings"),
        F.kll_sketch_agg_bigint(F.col("temperature").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def refresh_days(spark: SparkSession, folder: str, readings: DataFrame, late: DataFrame) -> None:
    """Summarise the days of the readings in ``late`` again and add these summaries to ``folder``.

    ``readings`` is the reading table with the late readings in it.
    """
    version = spark.read.schema(SCHEMA).parquet(folder).agg(F.max("version")).first()[0]
    days = late.select("station_id", utc_day().alias("_day")).distinct()
    touched = readings.withColumn("_day", utc_day()).join(days, ["station_id", "_day"], "left_semi").drop("_day")
    daily_sketches(touched, 0 if version is None else version + 1).write.mode("append").parquet(folder)


def quantiles_of_days(spark: SparkSession, folder: str) -> DataFrame:
    """(station_id, n_readings, p05 ... p95) from the newest summary of every station and day."""
    stored = spark.read.schema(SCHEMA).parquet(folder)
    newest = stored.groupBy("station_id", "day").agg(F.max("version").alias("version"))
    current = stored.join(newest, ["station_id", "day", "version"])
    # Years first, so that the days of a long record are merged in many tasks.
    years = current.groupBy("station_id", F.year("day").alias("year")).agg(
        F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    whole = years.groupBy("station_id").agg(
        F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return whole.select("station_id", "n_readings", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in QUANTILES.items()])
