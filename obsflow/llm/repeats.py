"""Removal of passages that occur earlier in the corpus.

A byte goes if a string of 100 bytes around it also starts earlier, in a document with a smaller
id or further up in the same one.  Looking up the string at every byte would move the corpus many
times over.  Instead every such string has an anchor, its 24 bytes with the smallest hash, which
depends on nothing but the string itself.  Neighbouring strings mostly share their anchor and form
a run.  Equal strings have equal anchors at equal places, so runs are sorted by anchor:

* a run that is equal to an earlier one goes as a whole;
* where the runs of an anchor differ, their strings are compared one by one.

A passage may be in a third of all documents.  So every task first finds the earliest of equal runs
among its own, a bounded amount of text at a time; the others are known to be repeated and are
spread over all tasks.  An anchor that still has very many runs has its strings dealt out singly:
the earliest place of each string is aggregated and joined back, and no task holds all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import ROW_KEY, read_table, stored, with_row_key

LENGTH = 100
ANCHOR = 24
BYTES_AT_ONCE = 1 << 20
RUNS_PER_GROUP = 20_000
# Strings of anchors with more runs than this are compared singly and not grouped by their anchor.
COMMON_RUNS = 20_000
CODES = np.random.default_rng(100).integers(0, 2**64, 256, dtype=np.uint64)
FACTOR = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
# A document's place in the order of the corpus; rows alike in id and text have the same.
PLACE = ("place", *ROW_KEY)
NO_ID = 2**63 - 1


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on, joined from blocks of doubling size."""
    block, size, factor, out, have = CODES[data], 1, FACTOR, None, 0
    while True:
        if length & size:
            out = block if out is None else out[:len(block) - have] * factor + block[have:]
            have += size
        if have == length:
            return out ^ (out >> np.uint64(31))
        block, factor, size = block[:-size] * factor + block[size:], factor * factor, 2 * size


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest of the ``width`` values from every position on."""
    index, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = index[:-step], index[step:]
        index = np.where(values[right] < values[left], right, left)
        size += step
    return index


def anchor_runs(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in joined texts that end at ``ends``: the anchor's hash,
    the hash of the whole run, where it starts and how many strings it has."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = window_hashes(np.frombuffer(data, np.uint8), ANCHOR) * FACTOR
    anchor = first_smallest(hashes, LENGTH - ANCHOR + 1)
    sizes = np.diff(ends, prepend=0)
    end = np.repeat(ends, sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= end
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (end[1:] != end[:-1])])
    start = np.flatnonzero(change)
    count = np.diff(np.append(start, len(anchor)))
    start, count = start[inside[start]], count[inside[start]]
    lead = anchor[start] - start
    whole = [xxhash.xxh64_intdigest(data[a:b], c) for a, b, c in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), lead.tolist(), strict=True)]
    return hashes[anchor[start]], np.array(whole, dtype=np.uint64), start, count


def repeats_earlier(anchor: np.ndarray, content: np.ndarray, *position: np.ndarray) -> np.ndarray:
    """Which entries have the anchor and content of another one at an earlier position."""
    order = np.lexsort([*position[::-1], content, anchor])
    change = lambda *columns: np.concatenate([[True], np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])])
    new, steps = change(anchor, content), np.cumsum(change(anchor, content, *position))
    later = np.zeros(len(anchor), bool)
    later[order] = steps > np.maximum.accumulate(np.where(new, steps, 0))
    return later


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        at = 0
        while at < len(texts):
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
            own = ends[at:to] - before
            anchor, whole, start, count = anchor_runs(b"".join(texts[at:to]), own)
            row = np.searchsorted(own, start, side="right")
            start = start - np.concatenate([[0], own])[row]
            keys = batch.slice(at, to - at).select(list(PLACE)).take(pa.array(row)) if len(row) else batch.slice(0, 0).select(list(PLACE))
            later = repeats_earlier(anchor, whole, *(c.to_numpy() for c in keys.columns), start) if len(row) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(later)],
                names=[*PLACE, "anchor", "whole", "start", "count", "later"])
            at = to


def _strings_of_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every string of the given runs of each document, 8 bytes each."""
    for batch in batches:
        out = []
        for place, key, check, text, runs in zip(*(batch[c] for c in (*PLACE, "text", "runs")), strict=True):
            hashes = window_hashes(np.frombuffer(text.encode(), np.uint8), LENGTH)
            out += [(place, key, check, r["anchor"], r["start"], hashes[r["start"]:r["start"] + r["count"]].tobytes()) for r in runs]
        yield pd.DataFrame(out, columns=[*PLACE, "anchor", "start", "strings"])


def _single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every string of the given runs of each document."""
    for runs in _strings_of_runs(batches):
        size = runs["strings"].str.len().to_numpy(np.int64) // 8
        row = np.repeat(np.arange(len(runs)), size)
        out = runs[[*PLACE, "anchor", "start"]].iloc[row]
        inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        yield out.assign(start=out["start"].to_numpy(np.int64) + inside, string=np.frombuffer(b"".join(runs["strings"]), np.int64))


def later_copies(strings: DataFrame, parts: int) -> DataFrame:
    """The rows of ``strings`` (place, row_key, row_check, anchor, start, string) whose anchor and
    string also stand at an earlier place.

    The copies of a string are dealt into ``parts`` parts, and each part is told the earliest
    place of all, so that a string found in every document is spread over as many tasks.
    """
    position = F.struct(*PLACE, "start")
    dealt = strings.withColumn("part", F.pmod(F.xxhash64(*PLACE, "start"), F.lit(parts)))
    firsts = dealt.groupBy("anchor", "string", "part").agg(F.min(position).alias("first"))
    first = firsts.groupBy("anchor", "string").agg(F.min("first").alias("first"), F.collect_list("part").alias("in_parts"))
    told = first.select("anchor", "string", "first", F.explode("in_parts").alias("part"))
    return dealt.join(told, ["anchor", "string", "part"]).where(position > F.col("first")).select(*strings.columns)


def _repeated_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Stretches of the runs' strings that occur earlier in another run of the same anchor."""
    size = group["strings"].str.len().to_numpy(np.int64) // 8
    row = np.repeat(np.arange(len(group)), size)
    string = np.frombuffer(b"".join(group["strings"]), np.uint64)
    start = group["start"].to_numpy(np.int64)[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    anchor, *place = (group[c].to_numpy()[row] for c in ("anchor", *PLACE))
    later = repeats_earlier(anchor, string, *place, start)
    edge = later & np.concatenate([[True], ~later[:-1] | (row[1:] != row[:-1])])
    first = np.flatnonzero(edge)
    count = np.bincount(np.cumsum(edge)[later] - 1, minlength=len(first)) if len(first) else np.zeros(0, int)
    found = group.iloc[row[first]]
    return pd.DataFrame({**{c: found[c].to_numpy() for c in PLACE}, "start": start[first].astype(np.int32), "count": count.astype(np.int32)})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each document's repeated strings into spans and take them out."""
    for batch in batches:
        out = []
        for text, starts, counts in zip(batch["text"], batch["starts"], batch["counts"], strict=True):
            data = text.encode()
            change = np.zeros(len(data) + 1, np.int64)
            if starts is not None:
                np.add.at(change, starts, 1)
                np.add.at(change, np.asarray(starts) + counts + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((len(data), [{"start": int(a), "end": int(b)} for a, b in edges], kept))
        frame = pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])
        yield frame.assign(place=batch["place"].to_numpy(), no_id=batch["no_id"].to_numpy())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs``.

    ``spans`` are the byte ranges (start, end) removed from the UTF-8 text, ``kept`` are the bytes
    that remain.  A null text counts as empty.  Documents without id come last in the order.  Rows
    alike in id and text are one document and get the same result.
    """
    texts = with_row_key(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), *ROW_KEY, F.coalesce("text", F.lit("")).alias("text"))
    places = "place long, row_key long, row_check int"
    runs = texts.select(*PLACE, "text").mapInArrow(
        _find_runs, f"{places}, anchor long, whole long, start int, count int, later boolean")
    # Runs known to be repeated need no neighbours: their documents spread them.
    spread = runs.withColumn("spread", F.when(F.col("later"), F.xxhash64(*PLACE)).otherwise(F.lit(0)))
    earlier = Window.partitionBy("anchor", "spread", "whole").orderBy(*PLACE, "start")
    alike = Window.partitionBy("anchor", "spread")
    judged = stored(
        spread.repartition("anchor", "spread").withColumn("repeated", F.col("later") | (F.rank().over(earlier) > 1))
        .withColumn("differs", F.min("whole").over(alike) < F.max("whole").over(alike))
        .withColumn("common", F.count("*").over(alike) > COMMON_RUNS)
        .where("repeated OR differs").select(*PLACE, "anchor", "start", "count", "repeated", "common"), "repeated-runs")
    unsure = judged.where("NOT repeated")
    runs_of = lambda chosen: texts.join(
        unsure.where(chosen).groupBy(*PLACE).agg(F.collect_set(F.struct("anchor", "start", "count")).alias("runs")), list(PLACE)).select(*PLACE, "text", "runs")
    rows, singles = unsure.agg(F.count_if(~F.col("common")), F.sum(F.when(F.col("common"), F.col("count")))).first()
    strings = runs_of("NOT common").mapInPandas(_strings_of_runs, f"{places}, anchor long, start int, strings binary")
    single = strings.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(max(1, rows // RUNS_PER_GROUP)))).applyInPandas(
        _repeated_strings, f"{places}, start int, count int")
    if singles:
        strings = stored(runs_of("common").mapInPandas(_single_strings, f"{places}, anchor long, start int, string long"), "common-strings")
        copies = later_copies(strings, singles // RUNS_PER_GROUP + 1)
        single = single.unionByName(copies.select(*PLACE, "start", F.lit(1).alias("count")))
    found = judged.where("repeated").select(*PLACE, "start", "count").unionByName(single).groupBy(*PLACE).agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    # The id travels without nulls, which would turn a batch's ids into inexact fractions.
    cut = texts.join(found, list(PLACE), "left").select("place", F.col("doc_id").isNull().alias("no_id"), "text", "starts", "counts").mapInPandas(
        _cut, "place long, no_id boolean, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    return cut.select(F.when(~F.col("no_id"), F.col("place")).alias("doc_id"), "n_bytes", "spans", "kept")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, and the digest of what remains."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
