"""The Spark line parser against a plain-Python statement of the layout rules, on thousands
of made-up lines with random dirt at the fixed positions."""

import datetime as dt
import random

from obsflow.operators import records as rec
from tests.helpers import obs_frame, obs_line

DIGITS = "0123456789"


def expected(line):
    def digits(s, n):
        return len(s) == n and all(c in DIGITS for c in s)

    n = len(line)
    year_s, reading, sign = line[15:19], line[88:92], line[87:88]
    malformed = n < 93 or not digits(year_s, 4) or sign not in ("+", "-") or not digits(reading, 4)
    if malformed:
        status = "malformed"
    elif line[87:92] == "+9999":
        status = "missing"
    elif line[92] in "01459":
        status = "valid"
    else:
        status = "bad_quality"
    stamp = line[15:27]
    ms = None
    if digits(stamp, 12):
        try:
            t = dt.datetime.strptime(stamp, "%Y%m%d%H%M").replace(tzinfo=dt.timezone.utc)
            ms = int(t.timestamp() * 1000)
        except ValueError:
            ms = None
    return {
        "station_id": line[4:10] + "-" + line[10:15] if n >= 15 else None,
        "year": int(year_s) if digits(year_s, 4) else None,
        "observed_ms": ms,
        "temperature": int(line[87:92]) if status in ("valid", "bad_quality") else None,
        "quality": line[92] if n >= 93 else None,
        "status": status,
    }


def random_line(rng):
    stamp = rng.choice(["195005151800", "196912312359", "200002291200", "190002291200", "195013151800",
                        "195005001800", "19X005151800", "2024123124" + "00", " 95005151800"])
    reading = rng.choice(["+0011", "-0011", "+9999", "-9999", "09999", "+0A11", "+ 011", "01957", "+1001", "-0000"])
    quality = rng.choice(list("0123456789AC "))
    line = obs_line(usaf=rng.choice(["011990", "A1B2C3", " 12345"]), stamp=stamp, reading=reading, quality=quality)
    cut = rng.random()
    if cut < 0.1:
        line = line[: rng.randint(0, 95)]
    elif cut < 0.15:
        line = line + "ADD" + "x" * rng.randint(0, 50)
    return line


def test_parser_matches_the_rules_on_random_lines(spark):
    rng = random.Random(2024)
    lines = [random_line(rng) for _ in range(3000)]
    rows = rec.parse_observations(obs_frame(spark, lines)).collect()
    assert len(rows) == len(lines)
    for r in rows:
        want = expected(lines[r["line_no"]])
        got = {k: r[k] for k in want}
        assert got == want, lines[r["line_no"]]
