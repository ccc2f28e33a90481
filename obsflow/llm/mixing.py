"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as one line of words, which is cut
into blocks of equal length.  The mix is a sequence of slots, one block each.  Slot ``k`` goes
to the source whose share of the cumulative weights holds the ``k``-th van der Corput point
(the bits of ``k`` in reverse), so every stretch of the mix has nearly the target proportions.
The ``r``-th slot of a source takes its ``r``-th block, starting over after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import ROW_KEY, read_table, running_start, stored, whole_rows, with_row_key, word_count

SLOTS_PER_ROW = 65536


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Words wanted of every source: (source, source_no, source_size, target).

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` times
    all words by them.  No target exceeds ``most_repeats`` times its source; what a source
    cannot give is shared by weight among the others.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_per_weight", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
        .withColumn("room", F.col("source_size") * float(most_repeats))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
    )
    # Words per unit of weight if exactly the sources with less room were full.  It rises while
    # such sources really are full and falls afterwards, so its maximum is the fair level.
    level = (
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(by_room), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0)))
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _slots_before(point: Column, bits: Column, limit: Column) -> Column:
    """How many slots before that of ``point`` have a van der Corput point below ``limit``.

    The earlier slots fall into one run per set bit ``j`` of the point; the points of such a run
    are ``point mod 2^j`` plus all multiples of ``2^(j+1)``, which can be counted directly.
    """
    def run(total: Column, j: Column) -> Column:
        rest = F.call_function("mod", point, F.call_function("shiftleft", F.lit(1).cast("long"), j))
        step = F.call_function("shiftleft", F.lit(2).cast("long"), j)
        count = F.floor((F.greatest(limit - rest, F.lit(0)) + step - 1).cast("decimal(20,0)") / step).cast("long")
        is_set = F.call_function("shiftright", point, j).bitwiseAND(F.lit(1)) == 1
        return total + F.when(is_set, count).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), bits - 1), F.lit(0).cast("long"), run)


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """One row per slot of the mix: (source_no, rank, slot), ``rank`` counting a source's slots
    in slot order."""
    by_source = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        targets.withColumn("slots", F.ceil(F.floor("target") / block_words))
        .withColumn("low", F.coalesce(F.sum("slots").over(by_source), F.lit(0)))
        .withColumn("bits", F.length(F.bin(F.greatest(F.sum("slots").over(Window.partitionBy()) - 1, F.lit(0)))))
        .where("slots > 0")
    )
    # Two steps, so that a source with most of the slots does not unfold in one task.
    runs = quotas.select("source_no", "low", "slots", "bits", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_ROW).cast("long"))).alias("first"))
    points = runs.repartition("source_no", "first").select("source_no", "low", "slots", "bits", F.explode(
        F.sequence("first", F.least(F.col("first") + SLOTS_PER_ROW, "slots") - 1)).alias("i")).withColumn(
        "point", F.col("low") + F.col("i"))
    reversed_bits = F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0")))
    upper = _slots_before(F.col("point"), F.col("bits"), F.col("low") + F.col("slots"))
    lower = _slots_before(F.col("point"), F.col("bits"), F.col("low"))
    return points.select("source_no", (upper - lower).alias("rank"),
                         F.conv(reversed_bits, 2, 10).cast("long").alias("slot"))


def document_sizes(docs: DataFrame, *keep: str) -> DataFrame:
    """Words of every row of ``docs`` with a row number, written once so that it stays fixed."""
    sizes = docs.select("doc_id", "source", *keep, word_count(F.col("text")).alias("size"))
    return stored(sizes.withColumn("row_id", F.monotonically_increasing_id()), "mix-sizes")


def mix(sizes: DataFrame, targets: DataFrame, block_words: int = 4096, most_repeats: int = 2,
        seed: int = 11) -> DataFrame:
    """The mix as pieces of documents: (slot, row_id, lap, first_word, words).

    ``slot`` is the place in the mix, ``lap`` counts the passes over the source, ``first_word``
    is where the piece starts in its document.  Every source gives exactly its target rounded
    down to whole words.  Documents without words are in no piece, and repeated rows count as
    separate documents.  The same rows and seed always give the same mix.
    """
    placed = running_start(
        sizes.join(targets, sizes.source.eqNullSafe(targets.source))
        .select("row_id", "source_no", "source_size", "size", F.floor("target").alias("quota"),
                F.xxhash64(F.lit(seed), sizes.doc_id, sizes.size).alias("place")),
        "source_no", "place", "size")
    first = F.col("lap") * F.col("source_size") + F.col("start")
    laps = (
        placed.where("size > 0")
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .withColumn("first", first).withColumn("end", F.least(F.col("first") + F.col("size"), "quota"))
        .where("first < end")
    )
    ranks = F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = laps.withColumn("rank", F.explode(ranks)).withColumn(
        "from", F.greatest("first", F.col("rank") * block_words)).withColumn(
        "to", F.least("end", (F.col("rank") + 1) * block_words))
    return pieces.join(slot_schedule(targets, block_words), ["source_no", "rank"]).select(
        "slot", "row_id", "lap", (F.col("from") - F.col("first")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("words"))


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, next to the target of the
    document's source."""
    sizes = document_sizes(read_table(spark, root, "documents"))
    targets = stored(source_targets(sizes), "mix-targets")
    taken = mix(sizes, targets).groupBy("row_id").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(taken, "row_id", "left").join(targets.withColumnRenamed("source", "name"),
                                                 F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source", "size", "source_size", "target",
                F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document that the mix takes twice is there twice; a pass of which the mix takes less than
    half the words is left out.  Documents without words are in no mix.
    """
    sizes = document_sizes(with_row_key(docs), *ROW_KEY)
    targets = stored(source_targets(sizes), "mix-targets")
    passes = mix(sizes, targets).groupBy("row_id", "lap").agg(F.sum("words").alias("words"))
    copies = (
        passes.join(sizes, "row_id").where(F.col("words") * 2 >= F.col("size"))
        .groupBy(*ROW_KEY).agg(F.count("*").cast("int").alias("copies"))
    )
    # Repeated rows are one group here, and the mix has as many of them as it takes of all.
    rows = whole_rows(docs).groupBy(*ROW_KEY).agg(F.first("row").alias("row"))
    return rows.join(copies, list(ROW_KEY)).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
