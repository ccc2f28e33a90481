"""Column expressions for fixed-width observation lines.

Positions are 1-based characters, as in Spark's ``substring``.  Field layout of a line:

====================  =========  ==========================================
field                 position   rule
====================  =========  ==========================================
USAF id               5-10       with the WBAN id forms ``station_id``
WBAN id               11-15      ``USAF-WBAN``
year                  16-19      four digits
date and time         16-27      ``yyyyMMddHHmm``, UTC
sign of the reading   88         ``+`` or ``-``
air temperature       88-92      tenths of a degree; ``+9999`` is missing
quality code          93         accepted codes are 0, 1, 4, 5 and 9
====================  =========  ==========================================

A line is ``malformed`` when it is shorter than 93 characters, or 16-19 or 89-92 are not
digits, or 88 is not a sign.  Otherwise it is ``missing`` when 88-92 is ``+9999``, else
``valid`` when the quality code is accepted, else ``bad_quality``.  Every expression here is a
built-in Spark expression, so parsing stays inside whole-stage code generation and never fails
on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality codes whose readings are trusted.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")
# The reading that stands for "no measurement".
MISSING_READING = "+9999"
# Shortest line that holds every field up to the quality code.
MIN_LINE_LENGTH = 93
# Readings strictly above this many tenths of a degree (100.0 degrees) are suspect.
SUSPECT_THRESHOLD = 1000

VALID = "valid"
MISSING = "missing"
MALFORMED = "malformed"
BAD_QUALITY = "bad_quality"
STATUSES = (VALID, MISSING, MALFORMED, BAD_QUALITY)


def _c(line: str | Column) -> Column:
    return F.col(line) if isinstance(line, str) else line


def field(line: str | Column, pos: int, length: int) -> Column:
    """Characters ``pos`` .. ``pos + length - 1`` (1-based)."""
    return F.substring(_c(line), pos, length)


def drop_final_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = _c(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def station_id(line: str | Column) -> Column:
    """``USAF-WBAN`` from 5-10 and 11-15; null for lines under 15 characters."""
    c = _c(line)
    return F.when(F.length(c) >= 15, F.concat(field(c, 5, 6), F.lit("-"), field(c, 11, 5)))


def year_digits_ok(line: str | Column) -> Column:
    """True when 16-19 are four digits."""
    return field(line, 16, 4).rlike("^[0-9]{4}\\z")


def year(line: str | Column) -> Column:
    """Year from 16-19 as int; null unless those are four digits."""
    return F.when(year_digits_ok(line), field(line, 16, 4).try_cast("int"))


def sign_ok(line: str | Column) -> Column:
    """True when 88 is '+' or '-'."""
    return field(line, 88, 1).isin("+", "-")


def reading_digits_ok(line: str | Column) -> Column:
    """True when 89-92 are four digits."""
    return field(line, 89, 4).rlike("^[0-9]{4}\\z")


def malformed_reason(line: str | Column) -> Column:
    """First failing check in the order short, year, sign, reading; null when well formed."""
    c = _c(line)
    return (
        F.when(F.length(c) < MIN_LINE_LENGTH, F.lit("short"))
        .when(~year_digits_ok(c), F.lit("year"))
        .when(~sign_ok(c), F.lit("sign"))
        .when(~reading_digits_ok(c), F.lit("reading"))
    )


def is_malformed(line: str | Column) -> Column:
    """True for lines that are short or lack a year, a sign or reading digits."""
    c = _c(line)
    return (F.length(c) < MIN_LINE_LENGTH) | ~year_digits_ok(c) | ~sign_ok(c) | ~reading_digits_ok(c)


def quality(line: str | Column) -> Column:
    """Quality code at 93; null for lines under 93 characters."""
    c = _c(line)
    return F.when(F.length(c) >= MIN_LINE_LENGTH, field(c, 93, 1))


def status(line: str | Column) -> Column:
    """One of malformed, missing, valid, bad_quality, checked in that order."""
    c = _c(line)
    return (
        F.when(is_malformed(c), F.lit(MALFORMED))
        .when(field(c, 88, 5) == MISSING_READING, F.lit(MISSING))
        .when(field(c, 93, 1).isin(*ACCEPTED_QUALITY), F.lit(VALID))
        .otherwise(F.lit(BAD_QUALITY))
    )


def signed_reading(line: str | Column) -> Column:
    """88-92 as a signed int; unsigned readings count as positive.  Null when unreadable."""
    return F.when(field(line, 88, 5).rlike("^[-+0-9][0-9]{4}\\z"), field(line, 88, 5).try_cast("int"))


def temperature(line: str | Column) -> Column:
    """Signed reading of a well-formed line that is not missing; null otherwise."""
    c = _c(line)
    return F.when(~is_malformed(c) & (field(c, 88, 5) != MISSING_READING), field(c, 88, 5).try_cast("int"))


def observed_ms(line: str | Column) -> Column:
    """16-27 read as a UTC ``yyyyMMddHHmm`` time in epoch milliseconds; null if not a real time."""
    stamp = field(line, 16, 12)
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMddHHmmX"))
    return F.when(stamp.rlike("^[0-9]{12}\\z"), F.unix_millis(parsed))


def lenient_usable(line: str | Column) -> Column:
    """Lines the sign-tolerant reader uses: 93+ characters, a year, a reading other than 9999
    that may lack its sign, and an accepted quality code."""
    c = _c(line)
    reading = signed_reading(c)
    return (
        (F.length(c) >= MIN_LINE_LENGTH)
        & year_digits_ok(c)
        & reading.isNotNull()
        & (reading != 9999)
        & field(c, 93, 1).isin(*ACCEPTED_QUALITY)
    )


def raw_usable(line: str | Column) -> Column:
    """Lines the unchecked reader uses: 92+ characters, a year and a readable reading."""
    c = _c(line)
    return (F.length(c) >= 92) & year_digits_ok(c) & signed_reading(c).isNotNull()
