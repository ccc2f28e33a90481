"""Small made-up document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

# Columns as in a document table, and extra ones named like columns that operators add.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "size int, row string, start int, row_id string, component_id string, fingerprint string, kept int")


def documents(spark, rows):
    """A document table of (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1]),
             7, "x", 7, "x", "x", "x", 7) for r in rows]
    return spark.createDataFrame(full, COLUMNS).repartition(3)


def prose(rng: random.Random, words: int) -> str:
    """Invented words without meaning."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))
