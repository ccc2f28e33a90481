"""Structured Streaming jobs over arriving tables.

Sources are folders of Parquet files read with a declared schema, one file per trigger when
asked, so late files and replays arrive as they would from a landing area.  Stateful jobs keep
their state in the query's checkpoint and resume from it after a stop.

Aggregated state is emitted in ``update`` mode to an upsert log: every micro-batch writes its
changed rows to ``<sink>/batch_id=<id>``, a batch whose folder is already committed is skipped
when it is replayed after a failure, and readers resolve the current value of each key from
the latest batch that holds it.  That gives exactly-once results without rewriting files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions import keys
from obsflow.functions import observation as obs
from obsflow.operators import changelog as log
from obsflow.operators import records as rec
from obsflow.session import join_path, path_exists
from obsflow.streaming.notify import changed_values, with_state_on_disk

OBS_RAW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampType()),
])
CONFIG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
])
CELL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()), T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("written_at", T.TimestampType()),
])
GROUP_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("group_name", T.StringType()),
    T.StructField("member", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

BATCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def observation_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving observation lines with one final carriage return removed."""
    raw = read_stream(spark, folder, OBS_RAW_SCHEMA, files_per_trigger)
    return raw.select("path", "line_no", obs.drop_final_cr("line").alias("line"), "received_at")


# Upsert log sink -------------------------------------------------------------------------

def _upsert_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = join_path(sink, f"{BATCH}={batch_id}")
        if path_exists(batch.sparkSession, join_path(folder, "_SUCCESS")):
            return
        # A batch replayed after a failure finds either nothing or an uncommitted staging
        # folder here; appending commits it without removing anything.
        batch.write.mode("append").parquet(folder)
    return write


def start_upserts(updates: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Run an aggregated stream in update mode into the upsert log at ``sink``.

    A new log starts with an empty batch carrying the output schema, so it can be read before
    any row has arrived.
    """
    spark = updates.sparkSession
    seed = join_path(sink, f"{BATCH}=-1")
    if not path_exists(spark, join_path(seed, "_SUCCESS")):
        spark.createDataFrame([], updates.schema).write.mode("append").parquet(seed)
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_upsert_writer(sink))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_upserts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current rows of an upsert log: per key, the row of the latest batch holding it.

    A batch replayed after a failure during its commit may have left a partial copy beside
    the full one; a replay recomputes the same state, so one row per key is kept.
    """
    rows = spark.read.parquet(sink)
    row = F.struct(*[c for c in rows.columns if c != BATCH])
    newest = rows.groupBy(*keys).agg(F.max_by(row, BATCH).alias("_row"))
    return newest.where(F.col("_row").isNotNull()).select("_row.*")


def compact_upserts(spark: SparkSession, sink: str, target: str, keys: list[str]) -> None:
    """Write the current rows of a stopped stream's log as the first batch of a new log, ``target``.

    Start the stream again with the same checkpoint and ``target`` as its sink: its next batches
    go on top.  The old log stays as it is.  Fails if ``target`` already holds that batch.
    """
    last = spark.read.parquet(sink).agg(F.max(BATCH)).first()[0]
    folder = join_path(target, f"{BATCH}={-1 if last is None else last}")
    read_upserts(spark, sink, keys).write.mode("errorifexists").parquet(folder)


def read_counters(spark: SparkSession, sink: str) -> DataFrame:
    """Current running counters from their upsert log; zeros before any line has arrived."""
    zero = spark.createDataFrame([(0, 0, 0, 0)], "total bigint, missing bigint, malformed bigint, over_100 bigint")
    latest = read_upserts(spark, sink, []).select("total", "missing", "malformed", "over_100")
    return latest.unionByName(zero).orderBy(F.col("total").desc()).limit(1)


# Aggregations ----------------------------------------------------------------------------

def max_by_year(lines: DataFrame) -> DataFrame:
    """Running yearly maximum of valid readings; late rows for any year still count."""
    valid = rec.filter_valid(rec.parse_observations(lines.select("line")))
    return valid.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def record_counters(lines: DataFrame) -> DataFrame:
    """Running job-wide counters; a replayed line is counted once, even in a later batch."""
    parsed = rec.parse_observations(lines.select("path", "line_no", "line")).dropDuplicates(["path", "line_no"])
    return parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == obs.MISSING).alias("missing"),
        F.count_if(F.col("status") == obs.MALFORMED).alias("malformed"),
        F.count_if((F.col("status") == obs.VALID) & (F.col("temperature") > obs.SUSPECT_THRESHOLD)).alias("over_100"),
    )


def latest_per_station(lines: DataFrame) -> DataFrame:
    """Newest valid reading per station; an older late line never replaces it.

    Of two readings in the newest minute the higher one wins, as in the reading table.
    """
    valid = lines.filter(obs.status("line") == obs.VALID).select(
        obs.station_id("line").alias("station_id"), obs.observed_ms("line").alias("observed_ms"),
        obs.temperature("line").alias("temperature"),
    ).filter(F.col("observed_ms").isNotNull())
    packed = keys.time_and_reading("observed_ms", "temperature")
    return valid.groupBy("station_id").agg(F.max(packed).alias("_p")).select(
        "station_id", keys.packed_time("_p").alias("observed_ms"), keys.packed_reading("_p").alias("temperature")
    )


def watch_values(writes: DataFrame) -> DataFrame:
    """Current value per configuration path; a late write with a smaller seq never wins."""
    return log.latest_values(writes.select("path", "seq", "value"))


def cell_upserts(writes: DataFrame) -> DataFrame:
    """Current value of every cell; a late write with a smaller seq never wins."""
    return log.latest_cells(writes.select(*log.CELL, "seq", "value"))


def group_state(ops: DataFrame) -> DataFrame:
    """State rows per group, member (null for group events) and create event (``created``, null
    for all others): the last delete and the last join or leave.  Late events apply by seq,
    replays change nothing, and no row grows with the log."""
    move = F.col("op").isin("join", "leave") & F.col("member").isNotNull()
    created = F.when(F.col("op") == "create", F.col("seq"))
    return ops.groupBy("group_name", "member", created.alias("created")).agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete"),
        F.max(F.when(move, F.struct(F.col("seq"), F.col("op")))).alias("last_move"),
    )


def roster_from_state(state: DataFrame) -> DataFrame:
    """Group roster from :func:`group_state` rows: a group lives from its first create after
    its last delete; members are those whose last move after that create is a join."""
    deleted = state.groupBy("group_name").agg(F.max("last_delete").alias("_deleted"))
    groups = state.join(deleted, "group_name").filter(
        F.col("created").isNotNull() & (F.col("_deleted").isNull() | (F.col("created") > F.col("_deleted")))
    ).groupBy("group_name").agg(F.min("created").alias("started"))
    members = state.filter(F.col("member").isNotNull() & F.col("last_move").isNotNull()).select(
        "group_name", "member", F.col("last_move.seq").alias("_seq"), F.col("last_move.op").alias("_op")
    )
    current = members.join(groups, "group_name").filter(
        (F.col("_seq") > F.col("started")) & (F.col("_op") == "join")
    ).select("group_name", "member")
    return groups.select("group_name").join(current, "group_name", "left").select("group_name", "member")


# Ingestion -------------------------------------------------------------------------------

TYPED_COLUMNS = rec.TYPED_COLUMNS
TYPED_SCHEMA = rec.TYPED_SCHEMA


def start_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> list[StreamingQuery]:
    """Append typed rows (partitioned by year) and malformed lines to their tables.

    Each output is a file sink, whose commit log makes appends exactly once across restarts;
    replays are dropped with per-line state, also when they arrive in a later batch.
    """
    parsed = _parse_with_arrival(lines)
    # A line's status does not depend on its delivery, so each output drops replays among its
    # own lines only and the two queries together keep one state entry per line.
    typed = parsed.filter(F.col("status") != obs.MALFORMED).dropDuplicates(["path", "line_no"]) \
        .select(*TYPED_COLUMNS)
    bad = parsed.filter(F.col("status") == obs.MALFORMED).dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", "line", obs.malformed_reason("line").alias("reason")
    )
    q1 = typed.writeStream.format("parquet").partitionBy("year").outputMode("append") \
        .option("checkpointLocation", join_path(checkpoint, "typed")).trigger(availableNow=True).start(table)
    q2 = bad.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", join_path(checkpoint, "quarantine")).trigger(availableNow=True).start(quarantine)
    return [q1, q2]


def _parse_with_arrival(lines: DataFrame) -> DataFrame:
    return lines.select(
        "path", "line_no",
        obs.station_id("line").alias("station_id"), obs.year("line").alias("year"),
        obs.observed_ms("line").alias("observed_ms"), obs.temperature("line").alias("temperature"),
        obs.quality("line").alias("quality"), obs.status("line").alias("status"), "line", "received_at",
    )


# Named jobs ------------------------------------------------------------------------------

def _observation_upserts(agg):
    def start(spark, landing, sink, checkpoint, available_now, files_per_trigger):
        return [start_upserts(agg(observation_stream(spark, landing, files_per_trigger)), sink, checkpoint,
                              available_now=available_now)]
    return start


def _log_upserts(schema, agg):
    def start(spark, landing, sink, checkpoint, available_now, files_per_trigger):
        return [start_upserts(agg(read_stream(spark, landing, schema, files_per_trigger)), sink, checkpoint,
                              available_now=available_now)]
    return start


def _notify(spark, landing, sink, checkpoint, available_now, files_per_trigger):
    return _log_upserts(CONFIG_SCHEMA, changed_values)(
        with_state_on_disk(spark), landing, sink, checkpoint, available_now, files_per_trigger)


def _ingest(spark, landing, sink, checkpoint, available_now, files_per_trigger):
    return start_ingest(observation_stream(spark, landing, files_per_trigger), join_path(sink, "typed"),
                        join_path(sink, "quarantine"), checkpoint)


# Each job: how to start it over a landing folder, and the key its upsert log resolves by
# (None for ingestion, whose outputs are append-only tables).
STREAMING_JOBS = {
    "max-by-year": (_observation_upserts(max_by_year), ["year"]),
    "record-counters": (_observation_upserts(record_counters), []),
    "latest-per-station": (_observation_upserts(latest_per_station), ["station_id"]),
    "watch-config": (_log_upserts(CONFIG_SCHEMA, watch_values), ["path"]),
    "notify-config": (_notify, ["path"]),
    "cell-upserts": (_log_upserts(CELL_SCHEMA, cell_upserts), ["row_key", "family", "qualifier"]),
    "group-state": (_log_upserts(GROUP_SCHEMA, group_state), ["group_name", "member", "created"]),
    "ingest": (_ingest, None),
}


def run_streaming_job(spark: SparkSession, name: str, landing: str, sink: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int | None = None) -> None:
    """Run a named streaming job over ``landing``: with ``available_now`` it processes what
    has landed and stops; otherwise it keeps running until stopped.  Each micro-batch takes
    at most ``files_per_trigger`` new files (default: all).  Restarting with the same
    checkpoint resumes where it stopped."""
    start, _ = STREAMING_JOBS[name]
    for query in start(spark, landing, sink, checkpoint, available_now, files_per_trigger):
        query.awaitTermination()
