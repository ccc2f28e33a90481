"""Spelling variants of words, found by blocked Gram matrices of letter counts.

Words that differ by one inserted, deleted or replaced letter have nearly the same letter counts:
the squared distance of their count vectors is 2 at most, and their lengths differ by 1 at most.
So the words are cut into blocks of one length, two blocks of equal or adjacent lengths are
compared by one matrix product, which gives all squared distances at once, and the edit itself is
checked only where the distance is small enough.

Blocks also agree in the counts of six classes of letters.  One edit changes these counts in few
ways, so a block meets a couple of dozen others and not all of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, stored

WORD_RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All letters of a word after lower-casing; each is one byte in Latin-1.
LETTERS = SMALL + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = 6
# Most bytes of letters in a block, so that blocks of very long words hold fewer of them.
BLOCK_BYTES = 16384

_COLUMN = np.full(256, len(LETTERS), dtype=np.int64)
_COLUMN[np.frombuffer(LETTERS.encode("latin-1"), dtype=np.uint8)] = np.arange(len(LETTERS))


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, typo_rate: int = 31) -> DataFrame:
    """(word, n): how often each word occurs in all documents, from ``least_count`` times on.

    Words are runs of Latin letters, A-Z in lower case.  To have known variants in any corpus, one
    occurrence in ``typo_rate`` loses a letter, chosen by a checksum of the document's id and the
    word.  Words of fewer than ``least_length`` letters are left out; a null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(WORD_RUN), F.lit(0))
    # A lost letter only makes a word shorter, so short runs can go at once.
    long_runs = F.filter(runs, lambda run: F.length(run) >= least_length)
    found = docs.select("doc_id", F.explode(long_runs).alias("run")).withColumn("run", F.translate("run", CAPITALS, SMALL))
    # Equal runs of one document lose the same letter.
    found = found.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run")))
    at = F.expr("int(h % length(run))")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = found.select(F.when(F.col("h") % typo_rate == 0, short).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def letter_classes(word: Column) -> Column:
    """How many letters of each class a word has; every sixth letter of the alphabet is in one class."""
    others = ["".join(c for i, c in enumerate(LETTERS) if i % CLASSES != k) for k in range(CLASSES)]
    return F.array(*[F.length(F.translate(word, letters, "")) for letters in others])


def _cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted words as blocks of equal class counts: letters and word counts as packed bytes."""
    for batch in batches:
        out = []
        for classes, group in batch.groupby(batch.classes.map(tuple), sort=False):
            size = max(1, BLOCK_BYTES // sum(classes))
            for i in range(0, len(group), size):
                part = group.iloc[i:i + size]
                out.append((list(classes), "".join(part.word).encode("latin-1"), part.n.to_numpy(np.int64).tobytes()))
        yield pd.DataFrame(out, columns=["classes", "letters", "counts"])


def _meeting_places() -> Column:
    """Class counts of all blocks that a block of counts ``classes`` visits, so that any two words
    one edit apart meet exactly once: a replaced letter moves one count from a lower to a higher
    class or stays in its class, an inserted one adds to one class."""
    def changed(change: dict[int, int]) -> Column:
        return F.array(*[F.get("classes", F.lit(k)) + change.get(k, 0) for k in range(CLASSES)])

    moves = [changed({i: -1, j: 1}) for i in range(CLASSES) for j in range(i + 1, CLASSES)]
    longer = [changed({k: 1}) for k in range(CLASSES)]
    return F.filter(F.array(*moves, *longer), lambda classes: F.array_min(classes) >= 0)


def _gram_side(letters: np.ndarray, home: bool) -> np.ndarray:
    """Letter counts with two more columns, so that the product of a home and a visiting row is
    minus half the squared distance of their counts."""
    n, length = letters.shape
    cells = _COLUMN[letters] + np.arange(n)[:, None] * len(LETTERS)
    counts = np.bincount(cells.ravel(), minlength=n * len(LETTERS)).reshape(n, len(LETTERS))
    # Single precision is exact while the products stay below 2^24.
    counts = counts.astype(np.float32 if length < 2048 else np.float64)
    half, one = -0.5 * (counts**2).sum(1, keepdims=True), np.ones((n, 1), counts.dtype)
    return np.hstack([counts, half, one] if home else [counts, one, half])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows of ``a`` and ``b`` differ by exactly one letter replaced, or
    inserted in ``b``, whose words are as long as those of ``a`` or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    after = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


@lru_cache(maxsize=32)
def _home(letters: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters and counts of a home block, kept while its visitors come one after the other."""
    rows = np.frombuffer(letters, np.uint8).reshape(-1, length)
    return rows, _gram_side(rows, True)


def near_words(visitors: np.ndarray, home: np.ndarray, home_side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of all pairs of a visiting and a home word that are one edit apart."""
    j, i = np.nonzero(home_side @ _gram_side(visitors, False).T >= -1)
    kept = one_edit_apart(visitors[i], home[j])
    return i[kept], j[kept]


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every word with near words in the other block: their number and the most frequent one."""
    for batch in batches:
        out = []
        for classes, visiting, letters_a, counts_a, letters_b, counts_b in zip(
                batch.classes, batch.visiting, batch.letters, batch.counts, batch.letters_b, batch.counts_b, strict=True):
            b, side = _home(letters_b, int(sum(classes)))
            n_a, n_b = np.frombuffer(counts_a, np.int64), np.frombuffer(counts_b, np.int64)
            a = np.frombuffer(letters_a, np.uint8).reshape(len(n_a), -1)
            i, j = near_words(a, b, side)
            found = [(a, i, b, n_b, j)]
            if visiting:  # within one cell every pair of blocks comes in both orders
                found.append((b, j, a, n_a, i))
            for words, own, others, counts, other in found:
                out.extend(_best_partner(words, own, others, counts, other))
        yield pd.DataFrame(out, columns=["word", "n_near", "best_n", "best"])


def _best_partner(words: np.ndarray, own: np.ndarray, others: np.ndarray, counts: np.ndarray,
                  other: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
    """(word, number of near words, count of the most frequent, that word) of one block's words."""
    text = lambda row: row.tobytes().decode("latin-1")
    best: dict[int, tuple[int, int, str]] = {}
    for i, j in zip(own.tolist(), other.tolist(), strict=True):
        n, top, name = best.get(i, (0, 0, ""))
        count = int(counts[j])
        if count > top or (count == top and text(others[j]) < name):
            top, name = count, text(others[j])
        best[i] = (n + 1, top, name)
    return ((text(words[i]), n, top, name) for i, (n, top, name) in best.items())


def near_word_summary(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for every word of ``words`` (word, n) that has near words."""
    placed = words.withColumn("classes", letter_classes(F.col("word")))
    blocks = stored(placed.repartitionByRange("classes", "word").sortWithinPartitions("classes", "word").mapInPandas(
        _cut_blocks, "classes array<int>, letters binary, counts binary"), "word-blocks")
    at_home = blocks.withColumn("visiting", F.lit(False))
    visitors = blocks.withColumn("classes", F.explode(_meeting_places())).withColumn("visiting", F.lit(True))
    homes = blocks.select("classes", F.col("letters").alias("letters_b"), F.col("counts").alias("counts_b"))
    # The work lies in comparing, not in bytes read, so the number of tasks is set here.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = at_home.unionByName(visitors).repartition(tasks, "classes").join(homes.repartition(tasks, "classes"), "classes")
    partial = pairs.mapInPandas(_compare_blocks, "word string, n_near long, best_n long, best string")
    top = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("top")).select(
        "word", "n_near", (-F.col("top.minus_n")).alias("best_n"), "top.best")


def _follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for all rows (word, form): the last word reached by following forms.

    Every pass doubles the steps taken.  A form is many times as frequent as its word, so the
    longest path has few steps and a few passes suffice.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not longer.where("moved").take(1):
            return longer.select("word", "root")
        reached = longer.select("word", "root")


def spelling_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    Two words are near if one edit apart.  A word's form is its most frequent near word (of equal
    ones the first in code-point order) if that is at least ``ratio`` times as frequent; its root is
    the last word on the way from form to form, or itself.  ``words`` must hold each word once, in
    letters of ``LETTERS``.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    near = near_word_summary(words)
    has_form = F.col("best_n") >= F.col("n") * ratio
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n")), "word-forms")
    roots = _follow_forms(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """Form and root of every word that occurs at least twice in the documents."""
    words = stored(count_words(read_table(spark, root, "documents")), "word-counts")
    return spelling_groups(words)
