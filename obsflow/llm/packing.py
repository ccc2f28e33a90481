"""Packing tokenised documents into training sequences by column generation.

Documents are cut into full sequences and one shorter rest each.  How the rests share sequences
is a cutting-stock problem over the histogram of their lengths: a linear program picks how often
to use each pattern of lengths, and a knapsack program over its prices finds patterns worth
adding.  The rounded patterns are filled with the documents of each length in ranked order.
Only the histogram, which has a fixed number of classes, is solved on the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, running_start, stored
from obsflow.llm.tokens import ByteBpe

SEQUENCE = 2048
END_ID = 1
# Lengths are counted in steps of this many tokens; a piece wastes less than one step.
STEP = 8
# The program stops once no pattern can improve the number of sequences by more than this share.
GAP = 0.002
CLASS_RANKS = 1 << 44


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits in ``room``, by dynamic programming; ``sizes``
    ascend.  Returns its value and how often it has each size."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for r in range(1, room + 1):
        value[r] = value[r - 1]
        if fitting[r]:
            options = value[r - sizes[:fitting[r]]] + prices[:fitting[r]]
            k = int(options.argmax())
            if options[k] > value[r]:
                value[r], last[r] = options[k], k
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return value[room], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold exactly ``demand`` pieces per size."""
    if not len(sizes):
        return []
    patterns = np.diag(room // sizes).astype(float)  # one column per pattern of the basis
    inverse = np.diag(1 / (room // sizes))
    use = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, room)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratio = np.where(rising, use / np.where(rising, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        use = np.maximum(use - ratio[out] * change, 0)
        use[out] = max(ratio[out], 0)
    whole = np.floor(use + 1e-9).astype(int)
    left = demand - (patterns @ whole).astype(int)
    plan = [(patterns[:, k].astype(int), int(n)) for k, n in enumerate(whole) if n]
    while left.sum():  # what rounding leaves: fill sequences from the longest piece down
        pattern, free = np.zeros(len(sizes), int), room
        for k in range(len(sizes) - 1, -1, -1):
            if left[k] > 0 and sizes[k] <= free:
                pattern[k] = min(left[k], free // sizes[k])
                free -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - pattern * times
    return plan


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``sequence``.

    Pieces of a sequence lie one after the other from offset 0.  Every row is placed once,
    repeated rows separately; the same stored rows always get the same places.
    """
    pieces = stored(pieces.withColumn("row_id", F.monotonically_increasing_id()), "pieces")
    narrow = pieces.select("row_id", "length", F.ceil(F.col("length") / STEP).alias("size"), F.lit(1).alias("one"),
                           F.xxhash64("row_id").alias("place"))
    histogram = {r["size"]: r["count"] for r in narrow.groupBy("size").count().collect()}  # at most sequence / STEP rows
    sizes = np.array(sorted(histogram), dtype=int)
    plan = cutting_patterns(sizes, np.array([histogram[s] for s in sizes.tolist()], dtype=int), sequence // STEP)
    # For each size, stretches of ranks: from which rank, in which sequences, how many of them.
    stretches, ranks, first = [], dict.fromkeys(sizes.tolist(), 0), 0
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            size = int(sizes[k])
            stretches.append((size * CLASS_RANKS + ranks[size], first, times))
            ranks[size] += int(pattern[k]) * times
        first += times
    start, base, count = (np.array(x, dtype=np.int64) for x in zip(*sorted(stretches), strict=True)) if stretches else [np.zeros(1, np.int64)] * 3

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        key = size.to_numpy(np.int64) * CLASS_RANKS + rank.to_numpy(np.int64)
        at = np.searchsorted(start, key, side="right") - 1
        return pd.Series(base[at] + (key - start[at]) % count[at])

    ranked = running_start(narrow, "size", "place", "one")
    placed = ranked.select("row_id", "length", sequence_of("size", "start").alias("sequence_id"))
    offsets = running_offsets(placed)
    return pieces.join(offsets, "row_id").drop("row_id")


def running_offsets(placed: DataFrame) -> DataFrame:
    """(row_id, sequence_id, offset): tokens before each piece in its sequence, longest first."""
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("row_id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): every document's token ids, closed by ``END_ID``
    and cut every ``sequence`` ids.  ``ids`` holds them as little-endian unsigned 32-bit numbers.
    A null text is empty.  ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(folder)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for texts, ids in bpe.encode_batches(batch.column(1)):
                rows = []
                for doc_id, tokens in zip(batch.column(0).slice(texts.start, len(texts)).to_pylist(), ids, strict=True):
                    tokens += end
                    total = len(tokens) // 4
                    rows += [(doc_id, at, min(sequence, total - at), total, tokens[4 * at:4 * (at + sequence)])
                             for at in range(0, total, sequence)]
                columns = zip(*rows, strict=True)
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def pack_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids in place of them."""
    pieces = token_pieces(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Layout of all documents in training sequences."""
    return pack_layout(read_table(spark, root, "documents"))
