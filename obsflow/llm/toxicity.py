"""Toxicity scores from gradient-boosted trees over dense features of the text.

A lexicon of word beginnings is learned from labelled documents: those far more frequent in toxic
than in other ones.  Every text is described by how densely it uses the lexicon, also close to
the second person, and by its capitals, punctuation and obfuscated words.  Boosted trees score
these features, and isotonic regression on labelled documents that the trees have not seen turns
the scores into probabilities.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, stored, word_count

# Labelled rows used for learning at most; a random choice by id where there are more.
LEARNING_ROWS = 12_000
STEM_LENGTHS = (4, 6, 8)
LEXICON_SIZE = 400
THRESHOLD = 0.3
# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "ti", "usted", "ustedes", "vosotros"]
FEATURES = ["lexicon", "lexicon_density", "second_person", "capitals", "punctuation", "exclamations", "obfuscation"]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept away from learning, for a quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, most: int = LEARNING_ROWS) -> DataFrame:
    """(text, label, tuning) of at most ``most`` labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id"))).where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("double").alias("label")).dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id")).limit(most)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label", (F.pmod(F.hash("doc_id"), F.lit(4)) == 0).alias("tuning")), "toxicity-sample")


def learn_lexicon(sample: DataFrame, least_share: float = 0.02, least_log_odds: float = 2.5) -> list[str]:
    """Word beginnings that mark toxic documents, at most ``LEXICON_SIZE``: each is in three toxic
    documents and in ``least_share`` of them at least."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= min(STEM_LENGTHS)))
    beginnings = lambda n: F.transform(words, lambda w: F.left(w, F.lit(n)))
    stems = F.array_distinct(F.flatten(F.array(*map(beginnings, STEM_LENGTHS))))
    toxic, clean = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = (
        sample.select("label", F.explode(stems).alias("stem")).groupBy("stem")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .where(F.col("toxic") >= max(3.0, least_share * toxic)).withColumn("odds", odds).where(F.col("odds") >= least_log_odds)
        .orderBy(F.desc("odds"), "stem").limit(LEXICON_SIZE)
    )
    found = {r.stem for r in best.collect()}
    return sorted(s for s in found if not any(s[:n] in found for n in STEM_LENGTHS if n < len(s)))


def text_features(text: Column, lexicon: list[str]) -> dict[str, Column]:
    """The columns of ``FEATURES`` for a text; all are 0 for an empty one."""
    listed = "(?:" + "|".join(map(re.escape, lexicon)) + r")" if lexicon else r"(?!)"
    person = r"(?<!\p{L})(?:" + "|".join(SECOND_PERSON) + r")(?!\p{L})"
    lower, size = F.lower(text), F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.regexp_count(lower, F.lit(pattern)).cast("double")
    without = lambda letters: (F.length(text) - F.length(F.translate(text, letters, ""))).cast("double")
    hits = count(rf"(?<!\p{{L}}){listed}")
    near = F.when(hits > 0, count(rf"{person}(?:[^\p{{L}}]+\p{{L}}+){{0,3}}[^\p{{L}}]+{listed}")).otherwise(0.0)
    return {
        "lexicon": hits, "lexicon_density": hits * 100 / F.greatest(word_count(text), F.lit(1)), "second_person": near,
        "capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, "punctuation": without(".,;:-()\"'") / size,
        "exclamations": without("!?") / size, "obfuscation": count(r"\p{L}[0-9@$*!]+\p{L}") * 100 / size,
    }


class ToxicityModel:
    """A lexicon, boosted trees and their calibration; scores texts with :meth:`score`."""

    def __init__(self, sample: DataFrame):
        rows = sample.groupBy("tuning", "label").count().collect()
        total = sum(r["count"] for r in rows)
        self.rate = sum(r["count"] for r in rows if r.label == 1) / total if total else 0.0
        self.trees = self.calibration = None
        if len(rows) < 4:  # both labels are needed on both sides
            return
        self.lexicon = learn_lexicon(sample.where("NOT tuning"))
        described = stored(self._describe(sample), "toxicity-features")
        self.trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(described.where("NOT tuning"))
        margins = self._margin(described.where("tuning"))
        self.calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margins)

    def _describe(self, rows: DataFrame) -> DataFrame:
        described = rows.withColumns(text_features(F.col("text"), self.lexicon)).drop("text")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described).drop(*FEATURES)

    def _margin(self, described: DataFrame) -> DataFrame:
        scored = self.trees.transform(described).withColumn("margin", vector_to_array("rawPrediction")[1])
        return scored.drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """(row, score): all columns of ``docs`` as a struct, and the probability that its text is
        toxic.  A null text counts as empty.  Without labels of both kinds to learn from, every
        score is the share of toxic labels."""
        rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(float(self.rate)).alias("score"))
        scored = self.calibration.transform(self._margin(self._describe(rows)))
        return scored.select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    return ToxicityModel(learning_rows(docs, labels))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity_model(docs, read_table(spark, root, "labels")).score(docs)
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with unchanged columns."""
    return toxicity_model(docs, labels).score(docs).where(F.col("score") < THRESHOLD).select("row.*")
