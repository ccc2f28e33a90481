"""Notifications of changed configuration values.

The upsert log of current values gets a row for every path that was written to, also when the write
repeats the value or comes late.  A service that reloads when its configuration changes needs less:
one event for each real change, and none for anything else.  Each path therefore keeps its newest
write as state, on disk, and an event is emitted only when a newer write brings a different value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

EVENT_SCHEMA = "path string, value string, seq bigint, known boolean, previous string"
# Without preallocation, each of many small stores takes only the space it needs.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class NewestWrite(StatefulProcessor):
    """Keeps (seq, value) of the newest write of a path."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "seq bigint, value string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        known = self.newest.exists()
        before = newest = self.newest.get() if known else (None, None)
        # The writes of a busy path come in pieces, of which only the newest write is kept.
        for writes in rows:
            last = writes["seq"].idxmax()
            seq, value = int(writes.at[last, "seq"]), writes.at[last, "value"]
            if newest[0] is None or seq > newest[0]:
                newest = (seq, None if pd.isna(value) else value)
        if newest != before:
            self.newest.update(newest)
            if not known or newest[1] != before[1]:
                yield pd.DataFrame({"path": [key[0]], "value": pd.Series([newest[1]], dtype=object), "seq": [newest[0]],
                                    "known": [known], "previous": pd.Series([before[1]], dtype=object)})

    def close(self) -> None:
        pass


def changed_values(writes: DataFrame) -> DataFrame:
    """Events (path, value, seq, known, previous) of a stream of writes (path, seq, value).

    ``known`` tells whether the path had a value before, which ``previous`` then holds; either value
    is null for a write without data.  Of several changes within a micro-batch only the last is
    seen.  Repeated values, replays and late older writes emit nothing, also after a restart.
    Writes without a path or seq are ignored.
    """
    usable = writes.where("path IS NOT NULL AND seq IS NOT NULL").select("path", "seq", "value")
    return usable.groupBy("path").transformWithStateInPandas(NewestWrite(), EVENT_SCHEMA, "update", "none")


def with_state_on_disk(spark: SparkSession) -> SparkSession:
    """A session of the same application that keeps streaming state on disk, as this state needs."""
    own = spark.newSession()
    shared = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    for name, value in (shared | STATE_CONF).items():
        own.conf.set(name, value)
    return own


def read_events(spark: SparkSession, sink: str) -> DataFrame:
    """All events of an upsert log, each once; a batch that failed while it was committed and ran
    again may have left some twice."""
    return spark.read.parquet(sink).drop("batch_id").distinct()
