"""Column expressions for station list lines and station names.

Station list layout (1-based characters): USAF id 1-6, WBAN id 8-12, station name 14-42
padded to 29 characters, latitude 55-61 and longitude 63-70 in degrees.  A line counts when it has at least 42 characters and its USAF field
is an optional sign followed by digits only, so titles, headers and short lines drop out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STATION_LINE = 42
NAME_LENGTH = 29


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_station_line(line: str | Column) -> Column:
    """True for lines of 42+ characters whose USAF field is an optional sign and digits."""
    c = _c(line)
    return (F.length(c) >= MIN_STATION_LINE) & F.substring(c, 1, 6).rlike("^[+-]?[0-9]+\\z")


def station_id(line: str | Column) -> Column:
    """``USAF-WBAN`` from 1-6 and 8-12."""
    c = _c(line)
    return F.concat(F.substring(c, 1, 6), F.lit("-"), F.substring(c, 8, 5))


def station_name(line: str | Column) -> Column:
    """Characters 14-42 exactly, padding and blanks kept."""
    return F.substring(_c(line), 14, NAME_LENGTH)


def latitude(line: str | Column) -> Column:
    """Degrees north from 55-61, written like +75.879; null for anything else or beyond a pole."""
    return _degrees(F.substring(_c(line), 55, 7), 2, 90)


def longitude(line: str | Column) -> Column:
    """Degrees east from 63-70, written like -122.441; null for anything else or beyond 180."""
    return _degrees(F.substring(_c(line), 63, 8), 3, 180)


def _degrees(text: Column, digits: int, most: int) -> Column:
    # Adding zero turns -0.0 into 0.0.
    number = F.when(text.rlike(f"^[+-][0-9]{{{digits}}}\\.[0-9]{{3}}\\z"), text).cast("double") + F.lit(0.0)
    return F.when(F.abs(number) <= most, number)


def has_visible_char(name: str | Column) -> Column:
    """True when the text has a character above U+0020 (Spark's ``trim`` would leave tabs)."""
    return _c(name).rlike("[^\\x00-\\x20]")


def shown_name(name: str | Column, station: str | Column) -> Column:
    """The name when it has a visible character, else the station id; untrimmed."""
    n = _c(name)
    return F.when(n.isNotNull() & has_visible_char(n), n).otherwise(_c(station))
