"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

OBS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampType()),
])

# Test vectors: a valid reading, a missing reading and a reading without its sign.
T1 = "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9-00111+99999999999"
T2 = "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9+99991+99999999999"
T3 = "0335999999433181957042302005+37950+139117SAO  +0004RJSN V02011359003150070356999999433201957010100005+353"

ARRIVAL = dt.datetime(2024, 1, 1)


def obs_line(usaf="011990", wban="99999", stamp="195005151800", reading="+0011", quality="1", tail="+99999999999"):
    """A made-up observation line with the given fields at their fixed positions."""
    head = "0043" + usaf + wban + stamp
    line = head + "4+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9"
    assert len(line) == 87
    return line + reading + quality + tail


def obs_frame(spark, lines, path="landing/test.txt"):
    rows = [(path, i, line, ARRIVAL) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def station_line(usaf, wban, name, rest="US    KXXX +40.000 -070.000 +0010.0 19500101 20241231"):
    """A made-up station list line: USAF, WBAN, a 29-character padded name, then the rest."""
    return f"{usaf} {wban} {name:<29} {rest}"
