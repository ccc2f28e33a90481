"""Layout and order of the sorts, sampled split points and top-k reports."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from obsflow.operators import ordering
from obsflow.plans.observations import sort_data_preprocess_rows
from tests.conftest import data_dir


def partitions(df):
    return df.rdd.glom().collect()


@pytest.fixture(scope="module")
def keyed(spark):
    return sort_data_preprocess_rows(spark, data_dir("sf0.01")).cache()


def test_secondary_sort_keeps_each_year_in_one_ordered_partition(spark, keyed):
    df = keyed.select(F.substring("line", 16, 4).cast("int").alias("year"), "temperature")
    parts = partitions(ordering.secondary_sort(df, 4))
    seen = {}
    for i, rows in enumerate(parts):
        keys = [(r["year"], -r["temperature"]) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert seen.setdefault(r["year"], i) == i


def test_hash_sort_partitions_ascend_and_keep_duplicates(spark, keyed):
    parts = partitions(ordering.partial_sort(keyed, 5))
    seen = {}
    for i, rows in enumerate(parts):
        temps = [r["temperature"] for r in rows]
        assert temps == sorted(temps)
        for t in temps:
            assert seen.setdefault(t, i) == i
    assert sum(len(p) for p in parts) == keyed.count()


def test_total_sort_concatenates_in_order(spark, keyed):
    parts = partitions(ordering.total_sort(keyed, 10))
    assert len(parts) == 10
    temps = [r["temperature"] for p in parts for r in p]
    assert temps == sorted(temps) and len(temps) == keyed.count()


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_split_points_cut_equal_shares(spark, sf):
    """The range of shares that a split's temperature covers comes within 0.03 of i/n."""
    keyed = sort_data_preprocess_rows(spark, data_dir(sf)).cache()
    n = 10
    temps = sorted(r[0] for r in keyed.select("temperature").collect())
    for seed in (17, 18, 19):
        sample = ordering.sample_keys(keyed, seed=seed)
        splits = [r["temperature"] for r in ordering.split_points(sample, n).orderBy("split_no").collect()]
        assert len(splits) == n - 1 and splits == sorted(splits)
        for i, t in enumerate(splits, start=1):
            lo, hi = bisect_left(temps, t) / len(temps), bisect_right(temps, t) / len(temps)
            assert lo - 0.03 <= i / n <= hi + 0.03, (i, t, lo, hi)
    assert ordering.sample_keys(keyed).count() <= 10_000


def test_top_k_with_ties_and_replays(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        t = rng.choice([5, 7, 7, 9, 9, 9, 11, 12, 12, 3])
        copies = 40 if t >= 11 else 1
        rows += [("f", i, t)] * copies
    df = spark.createDataFrame(rows, "path string, line_no bigint, temperature int").repartition(7)
    for k in (1, 3, 10, 50):
        got = sorted((r["line_no"], r["rank"]) for r in ordering.top_k_with_ties(df, k).collect())
        distinct = {(r[1], r[2]) for r in rows}
        want = sorted((ln, 1 + sum(1 for _, u in distinct if u > t)) for ln, t in distinct
                      if 1 + sum(1 for _, u in distinct if u > t) <= k)
        assert got == want, k


def test_total_sort_spreads_a_hot_key_and_keeps_order(spark):
    rng = random.Random(5)
    rows = [(20, f"hot-{i}") for i in range(4000)] + [(rng.randint(-300, 300), f"r-{i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "temperature int, line string").repartition(8)
    parts = partitions(ordering.total_sort(df, 8))
    temps = [r["temperature"] for p in parts for r in p]
    assert temps == sorted(temps) and len(temps) == len(rows)
    holding_hot = [i for i, p in enumerate(parts) if any(r["temperature"] == 20 for r in p)]
    assert len(holding_hot) >= 3
    assert max(len(p) for p in parts) < 0.3 * len(rows)


def test_degenerate_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "temperature int, line string")
    assert ordering.split_points(ordering.sample_keys(df), 1).count() == 0
    assert [r["temperature"] for r in partitions(ordering.total_sort(df, 1))[0]] == [1, 2]
    keyed = spark.createDataFrame([("f", 1, 5)], "path string, line_no bigint, temperature int")
    assert ordering.top_k_with_ties(keyed, 0).count() == 0
