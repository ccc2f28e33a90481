"""Sorts, partitioned layouts, sampled split points and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Split points come from at most this many keys, drawn from the whole input.
MAX_SAMPLES = 10_000


def default_parts(df: DataFrame, n: int | None) -> int:
    """``n``, or the session's number of shuffle partitions."""
    return n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def secondary_sort(df: DataFrame, n: int | None = None, key: str = "year", value: str = "temperature") -> DataFrame:
    """Every row of a key in one of ``n`` partitions, each ordered by key then value descending."""
    return df.repartition(default_parts(df, n), key).sortWithinPartitions(F.col(key).asc(), F.col(value).desc())


def top_per_key(df: DataFrame, key: str = "year", value: str = "temperature") -> DataFrame:
    """First row of each key in descending value order; one row even on ties.

    Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each task sends at most
    one row per key and a key holding most rows is no hot spot.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def hottest_per_year(valid: DataFrame) -> DataFrame:
    """The hottest valid reading of each year, one row even on ties; equals the yearly maximum."""
    return top_per_key(valid.select("year", "temperature"), "year", "temperature")


def partial_sort(df: DataFrame, n: int | None = None, key: str = "temperature") -> DataFrame:
    """Hash-partition on ``key`` into ``n`` partitions, each sorted ascending; no global order."""
    return df.repartition(default_parts(df, n), key).sortWithinPartitions(key)


def sample_keys(df: DataFrame, key: str = "temperature", max_samples: int = MAX_SAMPLES, seed: int = 17) -> DataFrame:
    """Random sample of about ``max_samples`` keys of the whole input, or all of them if there
    are fewer.  Its size does not depend on the input's, so neither does the error of a quantile."""
    rate = 0.97 * max_samples / max(1, df.count())  # a little less, as the size of the draw varies
    return df.select(key).sample(withReplacement=False, fraction=min(1.0, rate), seed=seed).limit(max_samples)


def split_points(sample: DataFrame, n: int, key: str = "temperature") -> DataFrame:
    """``n - 1`` boundaries cutting the sampled keys into ``n`` ranges of about equal size.

    Split i is the sampled key at position round(i * size / n) in ascending order.  The
    sample is bounded by ``MAX_SAMPLES`` rows, so numbering it in one window is cheap.
    """
    if n < 2:
        return sample.sparkSession.createDataFrame([], f"split_no int, {key} int")
    w = Window.orderBy(key)
    numbered = sample.select(key, (F.row_number().over(w) - 1).alias("_pos"))
    size = sample.agg(F.count(F.lit(1)).alias("_size"))
    wanted = size.select(F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("split_no"), "_size").select(
        "split_no", F.least(F.round(F.col("split_no") * F.col("_size") / F.lit(n)).cast("bigint"),
                            F.col("_size") - 1).alias("_pos")
    ).filter(F.col("_pos") >= 0)
    return wanted.join(numbered, "_pos").select(F.col("split_no").cast("int"), F.col(key).alias(key))


def total_sort(df: DataFrame, n: int | None = None, key: str = "temperature") -> DataFrame:
    """``n`` ranges of ``key``, each sorted ascending, so the parts concatenate in order.

    Ranges are cut on the key and a hash of the row: a key with many rows fills several
    neighbouring parts.
    """
    row_hash = F.xxhash64(*df.columns)
    return df.repartitionByRange(default_parts(df, n), F.col(key), row_hash).sortWithinPartitions(key)


def top_k_with_ties(df: DataFrame, k: int, value: str = "temperature", key: list[str] | None = None) -> DataFrame:
    """Rows whose ``rank`` = 1 + number of distinct rows with a strictly higher value is <= k.

    ``df`` may hold replayed copies of a row (equal on ``key``); they count once.  The rows
    wanted lie among the ``k`` highest distinct values, which a partial aggregate finds; only
    rows with one of these values are deduplicated and counted.
    """
    key = key or ["path", "line_no"]
    highest = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.desc(value)).limit(max(k, 0))
    kept = df.join(F.broadcast(highest), value, "left_semi").dropDuplicates(key)
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))  # at most k rows
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")).where(F.col("rank") <= k)
    return kept.join(F.broadcast(ranks), value)
