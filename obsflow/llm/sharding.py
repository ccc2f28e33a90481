"""Shards that each hold the same mixture of sources, by proportional interleaving.

The rows of every source are put in a seeded random order and ranked.  A row's rank divided by
the size of its source is its fractional rank, so the rows of each source lie evenly over the
range from 0 to 1 whatever its size.  All rows are sorted by fractional rank and the order is cut
into shards of equal row counts: every shard then has each source's share to within a row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, stored

ROWS_PER_BUCKET = 4096


def _ranked(rows: DataFrame, key: str, order: str, n_rows: int) -> DataFrame:
    """Add ``rank``, the number of rows of the same ``key`` before a row in ``order`` (ties by
    ``row_id``), and ``of``, the number of rows of the key.

    ``order`` is a column of well-spread longs.  Rows are counted in buckets of neighbouring
    values, and only the rows of one bucket are ever sorted together, so a source that holds most
    of the rows fills many tasks.
    """
    width = 2**64 // max(1, n_rows // ROWS_PER_BUCKET) + 1
    rows = rows.withColumn("bucket", F.floor(F.col(order) / F.lit(float(width))))
    counts = rows.groupBy(key, "bucket").agg(F.count("*").alias("in_bucket"))
    whole = Window.partitionBy(key)
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("first"),
                           F.sum("in_bucket").over(whole).alias("of"))
    inside = Window.partitionBy(key, "bucket").orderBy(order, "row_id")
    return rows.join(starts, [key, "bucket"]).withColumn(
        "rank", F.col("first") + F.row_number().over(inside) - 1).drop("bucket", "first")


def assign_shards(rows: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard counted from 0.

    ``rows`` has ``source``, ``row_id`` (a unique long) and ``identity`` (a long that depends on
    the row's contents alone); neither may change when the DataFrame is read again.  Row counts of
    shards differ by one at most.  Rows without a source form a source of their own.  The same
    rows and seed always give the same shards; rows with equal identity are interchangeable.
    """
    n_rows = rows.count()
    named = rows.withColumns({
        "stratum": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "place": F.xxhash64(F.lit(seed), "identity"), "everything": F.lit(0)})
    # Each source starts at its own random fraction of a step; otherwise all sources with a
    # single row would meet in the middle.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(2**20)) / float(2**20)
    spread = _ranked(named, "stratum", "place", n_rows).withColumn("fraction", (F.col("rank") + phase) / F.col("of"))
    # The fraction as a long over the whole range, below 2^63 also for the largest fraction.
    position = ((F.least("fraction", F.lit(1 - 2**-40)) * 2 - 1) * float(2**63)).cast("long")
    ordered = _ranked(spread.drop("rank", "of").withColumn("position", position), "everything", "position", n_rows)
    shard = F.expr(f"rank * {shards} div of")
    return ordered.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("rank") - F.expr(f"(shard * of + {shards - 1}) div {shards}")).select(*rows.columns, "shard", "slot")


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row`` with two hashes of all its columns, ``identity`` and ``check``."""
    return docs.select(F.struct(*docs.columns).alias("row"), "source").withColumns(
        {"identity": F.xxhash64("row"), "check": F.hash("row")})


def write_shards(docs: DataFrame, folder: str, shards: int = 24, seed: int = 17) -> None:
    """Write ``docs`` with all its columns to the new folder ``folder``, one sub-folder
    ``shard=<n>`` each, whose files hold the rows in the order of their slots.

    Repeated rows stay repeated.  The texts are shuffled twice: to meet their slots, and into
    order, where a large shard spans several tasks and files.
    """
    rows = _identified(docs)
    keys = stored(rows.select("identity", "check", "source").withColumn("row_id", F.monotonically_increasing_id()), "shard-rows")
    slots = assign_shards(keys, shards, seed).select("identity", "check", "shard", "slot")
    # Rows alike in all columns share their hashes: one of them goes to each of their slots.
    placed = rows.groupBy("identity", "check").agg(F.first("row").alias("row")).join(slots, ["identity", "check"])
    placed.select("row.*", F.struct("shard", "slot").alias("_place")).repartitionByRange("_place").sortWithinPartitions(
        "_place").withColumn("shard", F.col("_place.shard")).drop("_place").write.partitionBy("shard").parquet(folder)


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    A null text has no bytes.  Row counts of the 24 shards are equal to within one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    keys = stored(docs.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
        "identity", F.xxhash64("doc_id", "size", "text_crc32")), "shard-rows")
    return assign_shards(keys).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
