"""Nearest neighbours against a comparison of all pairs, and trends and breaks of known series."""

import math
import random
from collections import defaultdict

import pytest

from obsflow.operators import nearby, series
from obsflow.operators.stations import station_positions
from tests.helpers import obs_frame, station_line

POINT = "part int, id string, latitude double, longitude double"
ANOMALY = "station_id string, year int, month int, anomaly double"


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * nearby.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))))


def all_pairs(points, n):
    parts = defaultdict(list)
    for part, i, *at in points:
        parts[part].append((i, at))
    return {(part, i): sorted((metres(at, b), j) for j, b in rows if j != i)[:n] for part, rows in parts.items() for i, at in rows}


def made_up_points():
    rng = random.Random(3)
    crowd = [(48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(400)]
    one_place = [(0.0, 0.0)] * 300
    edges = [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.999, -120.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.999), (10.001, -179.999)]
    wide = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(250)]
    places = [(round(a, 3), round(b, 3)) for a, b in crowd + one_place + edges + wide]
    rng.shuffle(places)
    points = [(1, f"s{i:04}", *at) for i, at in enumerate(places)]
    # Parts with one point, with fewer than wanted, and with just enough on opposite sides.
    return points + [(2, "alone", 1.0, 1.0)] + [(3, x, 5.0, 5.0) for x in "abc"] + [(4, x, *at) for x, at in zip("abcdef", edges, strict=False)]


def test_nearest_equals_a_comparison_of_all_pairs(spark):
    points = made_up_points()
    found = defaultdict(list)
    for r in nearby.nearest(spark.createDataFrame(points, POINT).repartition(5), 5).collect():
        found[r.part, r.id].append((r.distance_m, r.neighbour))
    for key, want in all_pairs(points, 5).items():
        assert sorted(found[key]) == want, key
    assert nearby.nearest(spark.createDataFrame([], POINT), 5).count() == 0


def test_trend_of_a_straight_line(spark):
    months = [(y, m) for y in range(1990, 2000) for m in range(1, 13)]
    steady = [("line", y, m, 3 + 0.25 * (y + (m - 1) / 12)) for y, m in months]
    rows = steady + [("flat", y, m, 1e5) for y, m in months] + [("one", 2000, 5, 1.0), ("two", 2000, 1, 0.0), ("two", 2001, 1, 2.0)]
    found = {r.station_id: r for r in series.station_trends(spark.createDataFrame(rows, ANOMALY)).collect()}
    assert found["line"].trend == pytest.approx(2.5) and found["line"].trend_error == 0
    assert (found["flat"].trend, found["flat"].trend_error) == (0, 0)
    assert (found["one"].n_months, found["one"].trend, found["one"].trend_error) == (1, None, None)
    assert found["two"].trend == pytest.approx(20) and found["two"].trend_error is None


def test_break_of_a_moved_station(spark):
    months = [(y, m) for y in range(1990, 1994) for m in range(1, 13)]
    moved = [("moved", y, m, (12.0 if (y, m) >= (1992, 4) else 0.0) + m % 2) for y, m in months]
    # Up at the start and down again at the end: both breaks are equally likely, so the earlier one counts.
    twice = [("twice", 1990, m, 0.0 if 3 < m < 10 else 5.0) for m in range(1, 13)]
    short = [("short", 1990, m, float(m)) for m in range(1, 10)] + [("flat", y, m, 7.0) for y, m in months]
    found = {r.station_id: r for r in series.series_breaks(spark.createDataFrame(moved + twice + short, ANOMALY)).collect()}
    assert set(found) == {"moved", "twice"}
    assert (found["moved"].break_year, found["moved"].break_month) == (1992, 4) and found["moved"].shift == pytest.approx(12, abs=0.1)
    assert (found["twice"].n_months, found["twice"].break_month) == (12, 4)


def test_crowded_cells_weigh_no_more(spark):
    places = [(f"c{i}", 1.0, 1.0 + i / 100) for i in range(20)] + [("pole", 90.0, 180.0), ("far", 1.0, -100.0)]
    positions = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    rows = [(s, 2000, 1, 10.0 if s[0] == "c" else -10.0 if s == "far" else 0.0) for s, _, _ in places] + [("unplaced", 2000, 1, 500.0)]
    [r] = series.global_index(spark.createDataFrame(rows, ANOMALY), positions).collect()
    assert (r.n_stations, r.n_cells) == (22, 3) and r.anomaly == pytest.approx(0)


def test_position_of_the_last_line_counts(spark):
    at = lambda lat, lon: f"US    KXXX {lat} {lon} +0010.0"
    # Made-up stations: moved, position lost, beyond the pole, without a position, and on the edges.
    lines = [station_line("000001", "99999", "A", at("+01.000", "+001.000")), station_line("000001", "99999", "A", at("-02.500", "-179.999")),
             station_line("000002", "99999", "B", at("+01.000", "+001.000")), station_line("000002", "99999", "B", ""),
             station_line("000003", "99999", "C", at("+90.001", "+001.000")), station_line("000004", "99999", "D", at(" 01.000", "+001.000")),
             station_line("000005", "99999", "E", at("-00.000", "+180.000"))]
    found = sorted(tuple(r) for r in station_positions(obs_frame(spark, lines)).collect())
    assert found == [("000001-99999", -2.5, -179.999), ("000005-99999", 0.0, 180.0)] and math.copysign(1, found[1][1]) == 1
