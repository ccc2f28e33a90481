"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned in rounds of assigning all parts to entries and moving every entry to the
middle of its parts.  Most parts keep their entry from round to round, and bounds on distances show
this without measuring them again.  A part remembers how far its entry was, how near any other entry
was, and the rounds when that was measured.  All codebooks so far are kept, so a bound is widened
by how far an entry really lies from where it was in that round.  That is never more than the sum of
its single moves, and much less when an entry moves to and fro.

All components are integers, so sums, means and comparisons are exact and do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, remove_stored, stored

SCALE = 4096
# Components are kept within this range, so that squared distances of long vectors fit in 64 bits.
LARGEST = 2**25
STATE = "parts binary, codes binary, bounds binary, stamps binary, sums array<long>"


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not empty and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(column) > 0) & F.coalesce(finite, F.lit(False)))


def _as_integers(vectors: pd.Series, n_parts: int) -> np.ndarray:
    """Rows of integer components, filled up with zeros to a multiple of ``n_parts``."""
    scaled = np.floor(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) * SCALE)
    missing = -scaled.shape[1] % n_parts
    return np.pad(np.clip(scaled, -LARGEST, LARGEST).astype(np.int32), ((0, 0), (0, missing)))


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every entry, both of 64-bit integers."""
    return (x**2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(1)


def assign_part(x: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: np.ndarray) -> int:
    """Bring ``codes`` of one part position up to date with the newest codebook; returns how many
    rows had all their distances measured.

    ``history`` holds the codebooks of all rounds (round, entry, component).  ``bounds`` has the
    largest possible distance to the own entry and the smallest to any other, ``stamps`` the
    rounds that they are from; a stamp of -1 means never measured.  All three change in place.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(2).astype(np.float64))  # (round, entry)
    farthest = moved.max(1)
    # A little more than the rounding error of the roots and of the stored bounds.
    slack = 1e-3

    def open_rows(rows: np.ndarray) -> np.ndarray:
        """Rows whose bounds do not prove that the own entry is still the only nearest one."""
        own = bounds[rows, 0] + moved[stamps[rows, 0], codes[rows]]
        other = bounds[rows, 1] - farthest[stamps[rows, 1]]
        return rows[(stamps[rows, 1] < 0) | (own * (1 + 1e-6) + slack >= other * (1 - 1e-6))]

    rows = open_rows(np.arange(len(x)))
    # First only the distance to the own entry; often that is enough.
    measured = rows[stamps[rows, 1] >= 0]
    bounds[measured, 0] = np.sqrt(((x[measured] - history[now][codes[measured]]) ** 2).sum(1).astype(np.float64))
    stamps[measured, 0] = now
    rows = open_rows(rows)
    if len(rows):
        distances = squared_distances(x[rows], history[now])
        codes[rows] = best = distances.argmin(1)  # the first of equal ones
        each = np.arange(len(rows))
        bounds[rows, 0] = np.sqrt(distances[each, best].astype(np.float64))
        distances[each, best] = np.iinfo(np.int64).max
        bounds[rows, 1] = np.sqrt(distances.min(1).astype(np.float64))
        stamps[rows] = now
    return len(rows)


def _arrays(batch: pd.DataFrame, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Components (part, row, component), codes (part, row), bounds and stamps (part, row, 2)."""
    n = len(batch)
    unpack = lambda column, kind: np.frombuffer(b"".join(batch[column]), kind).reshape(n, n_parts, -1).swapaxes(0, 1).copy()
    return (unpack("parts", np.int32).astype(np.int64), unpack("codes", np.uint8)[:, :, 0].astype(np.int64),
            unpack("bounds", np.float32), unpack("stamps", np.int8))


def _assign_round(batches: Iterator[pd.DataFrame], history: np.ndarray) -> Iterator[pd.DataFrame]:
    """New codes and bounds of all rows.  The first row of a batch also carries the batch's sums of
    components and numbers of parts by entry, and how many parts were measured in full."""
    n_parts, _, entries, width = history.shape
    for batch in batches:
        if batch.empty:
            continue
        parts, codes, bounds, stamps = _arrays(batch, n_parts)
        sums, scans = np.zeros((n_parts, entries, width + 1), np.int64), 0
        for p in range(n_parts):
            scans += assign_part(parts[p], codes[p], bounds[p], stamps[p], history[p])
            np.add.at(sums[p, :, :width], codes[p], parts[p])
            sums[p, :, width] = np.bincount(codes[p], minlength=entries)
        rows = lambda a, kind: [r.tobytes() for r in a.astype(kind).swapaxes(0, 1)]
        yield batch.assign(codes=rows(codes, np.uint8), bounds=rows(bounds, np.float32), stamps=rows(stamps, np.int8),
                           sums=[[*sums.ravel().tolist(), scans], *[None] * (len(batch) - 1)])


def _start(batches: Iterator[pd.DataFrame], n_parts: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({
                "vec_id": batch.vec_id, "label": batch.label, "parts": [v.tobytes() for v in _as_integers(batch.vector, n_parts)],
                "codes": bytes(n_parts), "bounds": bytes(8 * n_parts), "stamps": b"\xff" * (2 * n_parts), "sums": None})


def _finish(batches: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            parts, codes, _, _ = _arrays(batch, len(codebooks))
            error = sum(((x - book[c]) ** 2).sum(1) for x, book, c in zip(parts, codebooks, codes, strict=True))
            yield pd.DataFrame({"vec_id": batch.vec_id, "label": batch.label, "code": list(batch.codes), "error": error})


def learn_codes(vectors: DataFrame, n_parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Codebooks and codes of ``vectors`` (vec_id, vector, label).

    Returns the rows (vec_id, label, code, error), the codebooks (part, entry, component) and the
    number of parts measured in full in each round.  ``code`` has one byte for each part, ``error``
    is the squared distance between the vector and what its code stands for, in steps of 1/4096.

    Vectors must be usable (see :func:`usable_vectors`).  Those of another length than the one with
    the smallest id are left out; where the length is no multiple of ``n_parts``, zeros are added.
    The first entries are the parts of the vectors with the smallest ids (null last, ties by
    vector).  With fewer vectors than ``entries`` there are fewer entries, and without vectors there
    are none and no rows.  Components beyond 8192 in size count as that.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    spark, types = vectors.sparkSession, {c: vectors.schema[c].dataType for c in ("vec_id", "label")}
    by_id = (F.col("vec_id").asc_nulls_last(), "vector")
    length = vectors.orderBy(*by_id).select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == (length[0] if length else 0))
    # Ids and labels pass through Python as text, where a null does not turn them into fractions.
    named = vectors.select(F.col("vec_id").cast("string"), F.col("label").cast("string"), "vector")
    first = vectors.orderBy(*by_id).limit(entries).select("vector").toPandas()
    restored = lambda df: df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
    row = "vec_id string, label string, "
    if first.empty:
        return restored(spark.createDataFrame([], row + "code binary, error long")), np.zeros((n_parts, 0, 0), np.int64), []
    start = _as_integers(first.vector, n_parts).astype(np.int64)
    width = start.shape[1] // n_parts
    history = start.reshape(len(start), n_parts, width).swapaxes(0, 1)[:, None]  # (part, round, entry, component)
    state, scans = stored(named.mapInPandas(partial(_start, n_parts=n_parts), row + STATE), "vector-codes"), []
    for number in range(rounds + 1):
        before, state = state, stored(state.mapInPandas(partial(_assign_round, history=history), row + STATE), "vector-codes")
        remove_stored(before)
        total = state.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos")
        *sums, measured = [r.s for r in total.collect()]
        scans.append(measured)
        if number < rounds:
            sums = np.array(sums, np.int64).reshape(n_parts, -1, width + 1)
            counts, newest = sums[:, :, width:], history[:, -1]
            moved = np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), newest)
            history = np.concatenate([history, moved[:, None]], axis=1)
    coded = state.mapInPandas(partial(_finish, codebooks=history[:, -1]), row + "code binary, error long")
    return restored(coded), history[:, -1], scans


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``vector``, the approximate vector that ``code`` stands for."""
    @F.pandas_udf("array<float>")
    def decoded(code: pd.Series) -> pd.Series:
        return pd.Series([(codebooks[np.arange(len(codebooks)), list(c)].ravel() / SCALE).astype(np.float32) for c in code])

    return codes.withColumn("vector", decoded("code"))


def with_label_error(coded: DataFrame, salts: int = 64) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows of the same label, nulls together.

    The sums come back to their rows in ``salts`` copies, so that a label with most of the rows is
    spread over as many tasks.
    """
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(salts)))
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(sums, salted.label.eqNullSafe(sums.of) & (salted.salt == sums.part)).drop("salt", "of", "part")


def code_report(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable embedding, the error of its label, and the codebooks' digest."""
    vectors = usable_vectors(read_table(spark, root, "embeddings")).select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, codebooks, _ = learn_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(stored(coded, "vector-codes")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label")
