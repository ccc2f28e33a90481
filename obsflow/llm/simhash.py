"""Near duplicates by SimHash fingerprints, joined through a binary trie.

Fingerprints of 64 bits are near if they differ in at most ``budget`` bits.  Cut into
``budget + 1`` blocks, two such fingerprints agree in one block at least.  So one trie is built
for each block, in which that block comes first and may not differ.  Below it the trie is joined
with itself: pairs of nodes are followed together, their differing bits are added up, and a pair
is dropped as soon as they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import ROW_KEY, pick_rows, read_table, stored, with_row_key
from obsflow.llm.components import connected_components, unite

BITS = 64
SEED = 42
GROUP_ROWS = 4096
# Pairs of leaves compared at once, and the size below which two nodes are compared leaf by leaf.
PAIRS_AT_ONCE = 1 << 21
LEAF_PAIRS = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - np.array([len(w) for w in words])
    last = min(shingle_words, len(words)) - 1
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at:at + 65536], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed long with the same 64 bits.

    Words are lower-cased in A-Z and shingled, repeated shingles counting each time; a text with
    fewer words than a shingle is one shingle.  Null and empty texts have fingerprint 0.
    """
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def near_pairs(values: np.ndarray, shared: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct 64-bit ``values`` that agree in the first ``shared`` bits
    and differ in at most ``budget`` others, by a self-join of their binary trie."""
    top = values >> np.uint64(BITS - shared) if shared else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(values))
    # A pair of nodes: leaves a0..a1 and b0..b1, and the bits in which their paths differ.
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    for bit in range(BITS - shared - 1, -2, -1):
        size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = (size <= LEAF_PAIRS) | (bit < 0)
        yield from _leaf_pairs(values, pairs[:, small], budget)
        a0, a1, b0, b1, used = pairs[:, ~small]
        if not len(a0):
            return
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node paired with itself has its mixed halves once
        pairs = np.concatenate([
            np.stack([a0, am, b0, bm, used]), np.stack([am, a1, bm, b1, used]), np.stack([a0, am, bm, b1, used + 1]),
            np.stack([am, a1, b0, bm, used + 1])[:, other]], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)]


def _leaf_pairs(values: np.ndarray, pairs: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the leaves below each pair of nodes, a bounded number at a time."""
    size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
    total = np.cumsum(size)
    for low in range(0, int(total[-1]) if len(total) else 0, PAIRS_AT_ONCE):
        k = np.arange(low, min(low + PAIRS_AT_ONCE, int(total[-1])))
        of = np.searchsorted(total, k, side="right")
        i_in, j_in = np.divmod(k - (total[of] - size[of]), (pairs[3] - pairs[2])[of])
        i, j = pairs[0][of] + i_in, pairs[2][of] + j_in
        near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
        yield i[near], j[near]


def near_fingerprints(prints: DataFrame, budget: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``budget`` bits of
    each other, directly or through others; not every near pair has its own link.

    The tries are cut at their first bits into groups for the tasks.  A group that many close
    fingerprints fill is split further into parts, and every two parts are joined in a task.
    """
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    n = distinct.count()
    blocks = budget + 1
    shared = BITS // blocks
    prefix = min(shared, max(0, (n // GROUP_ROWS).bit_length()))
    turned = F.array(*[F.struct(F.lit(BITS * b // blocks).alias("turn")) for b in range(blocks)])
    rotated = distinct.select("fingerprint", F.inline(turned)).withColumn("value", F.expr(
        "CASE WHEN turn = 0 THEN fingerprint ELSE shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) END"))
    keyed = rotated.withColumn("top", F.expr(f"shiftrightunsigned(value, {BITS - prefix})") if prefix else F.lit(0).cast("long"))
    large = keyed.groupBy("turn", "top").count().where(F.col("count") > 4 * GROUP_ROWS)
    split = (
        keyed.join(large, ["turn", "top"], "left")
        .withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / (4 * GROUP_ROWS)).cast("int"))
        .withColumn("part", F.pmod(F.hash("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["value"].to_numpy().view(np.uint64))
        parent = np.arange(len(values))
        for i, j in near_pairs(values, shared, budget):
            parent = unite(parent, i, j)
        turn = np.uint64(key[0])
        back = (values >> turn) | (values << (np.uint64(BITS) - turn)) if key[0] else values
        linked = np.flatnonzero(parent != np.arange(len(values)))
        return pd.DataFrame({"a": back[linked].view(np.int64), "b": back[parent[linked]].view(np.int64)})

    return split.select("turn", "top", "low", "high", "value").groupBy("turn", "top", "low", "high").applyInPandas(
        link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, budget: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id, kept) and the row key for every row of ``docs``.

    A component holds the documents connected by fingerprints that differ in at most ``budget``
    bits; its id is its smallest doc_id (null if none has one), and the row with that id is kept,
    of several such rows one.  Documents without words share fingerprint 0.
    """
    prints = stored(with_row_key(docs).select(
        "doc_id", *ROW_KEY, fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    parts = connected_components(near_fingerprints(prints, budget))
    grouped = prints.join(parts, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")).drop("node")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    first = grouped.groupBy("component").agg(F.min(order).alias("first"))
    return grouped.join(first, "component").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (order == F.col("first")).alias("kept"), *ROW_KEY)


def simhash_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The kept document of every near-duplicate group, with unchanged columns."""
    return pick_rows(docs, simhash_groups(docs).where("kept"))
