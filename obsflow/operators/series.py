"""Long-term changes in monthly anomalies: trends, sudden jumps and the worldwide average.

All take anomalies (station_id, year, month, anomaly) in tenths of a degree, one for each station and
month.  A station has at most twelve a year however many readings it took, so the windows over one
station stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.stations import side_table

# Trends smaller than this are rounding errors of the sums.
SMALLEST_TREND = 1e-6
CELL_DEGREES = 5


def station_trends(anomalies: DataFrame) -> DataFrame:
    """(station_id, n_months, first_year, last_year, trend, trend_error): the least-squares line
    through each station's anomalies, in tenths of a degree per decade.

    ``trend_error`` is the standard error of the slope.  A trend needs two months and an error
    three; they are null with fewer.
    """
    station = Window.partitionBy("station_id")
    time = F.col("year") + (F.col("month") - 1) / F.lit(12.0)
    # Distances from the means first, then distances from the line: sums of squares of the plain
    # values would lose the small differences that the error is made of.
    centred = anomalies.select("station_id", "year", (time - F.avg(time).over(station)).alias("x"),
                               (F.col("anomaly") - F.avg("anomaly").over(station)).alias("y"))
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")).over(station), F.sum(F.col("x") * F.col("x")).over(station))
    fitted = centred.withColumn("slope", slope).withColumn("rest", F.col("y") - F.col("slope") * F.col("x"))
    sums = fitted.groupBy("station_id").agg(
        F.count("*").alias("n_months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.first("slope").alias("slope"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("rest") * F.col("rest")).alias("rests"))
    error = F.when(F.col("n_months") > 2, F.sqrt(F.try_divide(F.col("rests"), (F.col("n_months") - 2) * F.col("xx"))))
    per_decade = lambda c: F.when(F.abs(c * 10) < SMALLEST_TREND, 0.0).otherwise(c * 10)
    return sums.select("station_id", "n_months", "first_year", "last_year", per_decade(F.col("slope")).alias("trend"),
                       per_decade(error).alias("trend_error"))


def series_breaks(anomalies: DataFrame, least_months: int = 10, least_deviation: float = 0.001) -> DataFrame:
    """(station_id, n_months, statistic, break_year, break_month, shift): the most likely sudden jump
    in each station's series, by the standard normal homogeneity test.

    ``statistic`` compares the means before and after the break, in standard deviations; the break
    is the first month after the jump and ``shift`` its size.  The earliest of equally likely breaks
    counts.  Short and constant series have no row.
    """
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    standard = anomalies.select(
        "station_id", "year", "month", F.count("*").over(station).alias("n"), F.avg("anomaly").over(station).alias("mean"),
        F.stddev_samp("anomaly").over(station).alias("deviation"), "anomaly",
    ).where((F.col("n") >= least_months) & (F.col("deviation") > least_deviation)).withColumn(
        "value", (F.col("anomaly") - F.col("mean")) / F.col("deviation"))
    # Each month but the first is a possible start of the part after the break.
    cuts = standard.select("station_id", "year", "month", "n", "deviation", F.count("*").over(so_far).alias("k"),
                           F.sum("value").over(so_far).alias("sum"), F.sum("value").over(station).alias("total")).where("k > 0")
    cuts = cuts.withColumns({"before": F.col("sum") / F.col("k"), "after": (F.col("total") - F.col("sum")) / (F.col("n") - F.col("k"))})
    scored = cuts.withColumn("statistic", F.col("k") * F.col("before") ** 2 + (F.col("n") - F.col("k")) * F.col("after") ** 2)
    likely = scored.withColumn("highest", F.max("statistic").over(station)).where("statistic >= highest - 1e-9")
    first = likely.groupBy("station_id").agg(F.min_by(F.struct(
        F.col("n").alias("n_months"), "statistic", F.col("year").alias("break_year"), F.col("month").alias("break_month"),
        ((F.col("after") - F.col("before")) * F.col("deviation")).alias("shift")), "k").alias("cut"))
    return first.select("station_id", "cut.*")


def global_index(anomalies: DataFrame, positions: DataFrame, cell_degrees: int = CELL_DEGREES) -> DataFrame:
    """(year, month, n_stations, n_cells, anomaly): the worldwide anomaly of every month.

    Stations are averaged in cells of ``cell_degrees`` by ``cell_degrees`` first, and cells weigh by
    their area, so a crowded region counts no more than an empty one.  ``positions`` has one row
    (station_id, latitude, longitude) for each station; stations without one are left out.
    """
    row = F.least(F.floor(F.col("latitude") / cell_degrees), F.lit(90 // cell_degrees - 1))
    column = F.floor(F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude")) / cell_degrees)
    cells = side_table(positions.select("station_id", row.alias("row"), column.alias("column")))[0]
    by_cell = anomalies.join(cells, "station_id").groupBy("year", "month", "row", "column").agg(
        F.count("*").alias("n"), F.avg("anomaly").alias("value"))
    area = F.cos(F.radians((F.col("row") + 0.5) * cell_degrees))
    return by_cell.groupBy("year", "month").agg(
        F.sum("n").alias("n_stations"), F.count("*").alias("n_cells"), (F.sum(F.col("value") * area) / F.sum(area)).alias("anomaly"))
