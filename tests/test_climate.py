"""Quantiles from daily summaries, and periods of membership in a busy group."""

import random
from collections import defaultdict

from obsflow.operators import changelog, quantiles
from obsflow.plans import changelog as log_jobs
from obsflow.plans import climate, keyed
from tests.conftest import data_dir

DAY = 86_400_000


def rank_errors(row, temperatures):
    """How far each quantile's temperature lies from its rank, as a share of the readings."""
    n = len(temperatures)
    for name, q in quantiles.QUANTILES.items():
        below, upto = sum(t < row[name] for t in temperatures) / n, sum(t <= row[name] for t in temperatures) / n
        assert row[name] in temperatures
        yield max(0.0, below - q, q - upto)


def test_quantiles_of_stations_are_close(spark):
    readings = defaultdict(list)
    for r in keyed.reading_rows(spark, data_dir("sf0.1")).collect():
        readings[r.station_id].append(r.temperature)
    found = climate.station_temperature_quantiles(spark, data_dir("sf0.1")).collect()
    assert {r.station_id: r.n_readings for r in found} == {s: len(t) for s, t in readings.items()}
    for r in found:
        assert max(rank_errors(r, readings[r.station_id])) <= 0.01
        assert r.p05 <= r.p25 <= r.p50 <= r.p75 <= r.p95


def test_late_readings_refresh_only_their_days(spark, scratch):
    rng = random.Random(5)
    schema = "station_id string, observed_ms bigint, temperature int"
    old = {("a", ms): rng.randint(-300, 300) for ms in range(-40 * DAY, 400 * DAY, DAY // 12)} | {("b", 5): 1}
    late = {("a", 3 * DAY): 999, ("a", 3 * DAY + 7): 5, ("c", 0): 4}
    rows = lambda table: spark.createDataFrame([(*k, t) for k, t in table.items()], schema)
    folder = f"{scratch}/days"
    quantiles.daily_sketches(rows(old)).write.parquet(folder)
    quantiles.refresh_days(spark, folder, rows(old | late), rows(late))
    assert spark.read.parquet(folder).where("version = 1").count() == 2
    found = {r.station_id: r for r in quantiles.quantiles_of_days(spark, folder).collect()}
    assert set(found) == {"a", "b", "c"}
    for station, row in found.items():
        temperatures = [t for (s, _), t in (old | late).items() if s == station]
        assert row.n_readings == len(temperatures) and max(rank_errors(row, temperatures)) <= 0.01


def plain_periods(events):
    groups, out = {}, []
    for seq, group, member, op in sorted(set(events), key=lambda e: e[0]):
        if op == "create":
            groups.setdefault(group, {})
        elif op == "delete":
            out += [(group, m, joined, seq) for m, joined in groups.pop(group, {}).items()]
        elif member is not None and group in groups:
            if op == "join":
                groups[group].setdefault(member, seq)
            elif member in groups[group]:
                out.append((group, member, groups[group].pop(member), seq))
    return sorted(out + [(g, m, joined, -1) for g, members in groups.items() for m, joined in members.items()])


def test_membership_periods_match_a_replay(spark):
    rng = random.Random(9)
    # One group and one member have most of the events; numbers lie above 2^53.
    events = [(2**53 + 1 + i, rng.choice(["/grp/hot"] * 8 + ["/grp/a", "1:/grp"]), rng.choice(["m"] * 5 + ["n", "1:m", "", None]),
               rng.choices(["join", "leave", "create", "delete"], [40, 40, 3, 2])[0]) for i in range(5000)]
    events += rng.choices(events, k=100)
    ops = spark.createDataFrame(events, "seq bigint, group_name string, member string, op string").repartition(7)
    found = changelog.membership_periods(ops).collect()
    assert sorted((r.group_name, r.member, r.join_seq, -1 if r.leave_seq is None else r.leave_seq) for r in found) == plain_periods(events)
    assert changelog.membership_periods(ops.limit(0)).count() == 0


def test_open_periods_are_the_roster(spark):
    root = data_dir("sf0.01")
    still = log_jobs.group_membership_history(spark, root).where("leave_seq IS NULL").select("group_name", "member").collect()
    assert sorted(still) == sorted(log_jobs.group_roster(spark, root).where("member IS NOT NULL").collect())
