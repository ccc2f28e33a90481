"""Exact duplicates by a stateful stream.

Documents arrive as small records of their text's digest, their id and a locator of the content.
The stream keeps one state row per digest, on disk (RocksDB) and without expiry, so a copy is
recognised however late it arrives.  Where texts of one digest differ in their full bytes, the
digest does not decide and the texts themselves are grouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import ROW_KEY, WHITE_SPACE, pick_rows, read_table, with_row_key
from obsflow.session import join_path, new_work_dir

# State on disk.  Without preallocation, each of many small stores takes only the space it needs.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Let Spark build a Bloom filter for a join whatever the sizes of its two sides.  The filter is what every
# task receives; it takes 8 MB (numBits) at any input size and leaves out less if there are more items.
BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
FILTER_CONF = {
    f"{BLOOM_FILTER}.enabled": "true",
    f"{BLOOM_FILTER}.applicationSideScanSizeThreshold": "0",
    f"{BLOOM_FILTER}.creationSideThreshold": "1024p",
    f"{BLOOM_FILTER}.expectedNumItems": "4000000",
    f"{BLOOM_FILTER}.numBits": "67108864",
}
# The document that stays: the smallest id, rows without one last.
IDENTITY = ("no_id", "doc_id", *ROW_KEY)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sha256(text: Column) -> Column:
    """Digest of a text's UTF-8 bytes in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def contents(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Identity, locator, digest and normalised text of every document: white-space runs become
    one space, a null text is empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    return with_row_key(docs.select("doc_id", "text", F.input_file_name().alias("locator"))).select(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY, "locator", text.alias("content")).withColumn(
        "digest", digest(F.col("content")))


def track_digests(arrivals: DataFrame, state_dir: str) -> None:
    """Run the stream over what has arrived since its last run with this ``state_dir``, then stop.

    ``arrivals`` is a streaming DataFrame of the columns of :func:`contents` without the text.
    The first identity and the number of documents of every digest touched are written below
    ``state_dir``, one folder per batch, which a repeated batch replaces.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("digest").agg(F.min(F.struct(*IDENTITY, "locator")).alias("first"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(state_dir, "digests", f"batch_id={batch_id}"))

    with settings(spark, STATE_CONF):
        state.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True).option(
            "checkpointLocation", join_path(state_dir, "checkpoint")).start().awaitTermination()


def digest_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """(digest, first, group_size) as each batch left them, for the digests that it touched."""
    schema = f"digest string, first struct<no_id:boolean,doc_id:long,{ROW_KEY[0]}:long,{ROW_KEY[1]}:int,locator:string>, group_size long"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(join_path(state_dir, "digests"))


def tracked_digests(spark: SparkSession, state_dir: str) -> DataFrame:
    """(digest, first, group_size): the state after all batches so far."""
    # The first identity only ever gets smaller and the count only grows.
    return digest_batches(spark, state_dir).groupBy("digest").agg(
        F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def mixed_digests(found: DataFrame, batches: DataFrame) -> DataFrame:
    """Digests that stand for more than one text, found by comparing full bytes.

    Only a digest of several documents can have several texts.  The join with these digests changes
    no result: under ``FILTER_CONF`` Spark makes a Bloom filter of it, which drops the texts of
    documents without a copy before the shuffle.  The other texts collapse to one of each per task.
    """
    texts = found.groupBy("digest", "content").count().groupBy("digest").count().where("count > 1")
    # Unlike a digest, its hash is never null, so no task digests a text again only to test for null.
    repeated = batches.where("group_size > 1").select(F.xxhash64("digest").alias("digest_hash"))
    return texts.select("digest", F.xxhash64("digest").alias("digest_hash")).join(repeated, "digest_hash", "left_semi").select("digest")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) and the row key for every row of ``docs``.

    Texts are equal if their normalised texts are; null counts as empty.  The document with the
    smallest id stays, a document without id only if no other is equal.  Repeated rows count in
    the group; each is marked kept if the first of them is.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    landing = join_path(work, "landing")
    found = contents(docs, digest)
    found.drop("content").write.parquet(landing)
    records = spark.read.schema(found.drop("content").schema).parquet(landing)
    track_digests(spark.readStream.schema(records.schema).parquet(landing), work)
    groups = records.join(tracked_digests(spark, work), "digest")
    # Full bytes: every digest should have one text.
    mixed = mixed_digests(found, digest_batches(spark, work))
    with settings(spark, FILTER_CONF):
        collisions = mixed.count()
    if collisions:
        texts = found.join(mixed, "digest", "left_semi")
        exact = texts.groupBy("digest", "content").agg(
            F.min(F.struct(*IDENTITY, "locator")).alias("first"), F.count("*").alias("group_size"))
        groups = groups.join(mixed, "digest", "left_anti").unionByName(
            texts.join(exact, ["digest", "content"]).drop("content"))
    own = F.struct(*IDENTITY)
    return groups.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                         (own == F.struct(*[F.col(f"first.{c}") for c in IDENTITY])).alias("kept"), "digest", *ROW_KEY)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of every group of equal texts, with unchanged columns."""
    return pick_rows(docs, duplicate_groups(docs).where("kept"))
