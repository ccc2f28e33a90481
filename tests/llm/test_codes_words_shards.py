"""Vector codes, spelling variants and shards against direct computations on small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import sharding, spelling, vector_codes
from tests.llm.docs import documents, prose


def save(df, root, name):
    df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def plain_codes(rows, n_parts=8, entries=16, rounds=6):
    """Codes, errors and the digest of the codebooks, measuring every distance in every round."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(rows[0][1]) // n_parts
    parts = [[[math.floor(4096 * x) for x in r[1][p * width:(p + 1) * width]] for r in rows] for p in range(n_parts)]
    books = [[list(x) for x in part[:entries]] for part in parts]

    def nearest(x, book):
        distances = [sum((a - b) ** 2 for a, b in zip(x, e, strict=True)) for e in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for part, book in zip(parts, books, strict=True):
            codes = [nearest(x, book)[0] for x in part]
            for k in range(len(book)):
                if own := [x for x, c in zip(part, codes, strict=True) if c == k]:
                    book[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [[nearest(x, book) for x in part] for part, book in zip(parts, books, strict=True)]
    errors = [sum(part[i][1] for part in found) for i in range(len(rows))]
    by_label = defaultdict(int)
    for row, error in zip(rows, errors, strict=True):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{part[i][0]:02x}" for part in found), errors[i], by_label[r[2]], digest)
                  for i, r in enumerate(rows))


def test_codes_equal_those_of_full_searches(spark, scratch):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(16)] for _ in range(30)]
    rows = [(2**53 + 3 * i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([None, 1, 1, 1, 2**53 + 1])) for i in range(600)]
    rows += [(i, rows[i][1], 7) for i in range(40)]  # equal vectors, also among the first entries
    rows += [(-5, None, 1), (-4, [], 1), (-3, [None] * 16, 1), (-2, [float("nan")] * 16, None), (-1, [float("inf")] + [0.0] * 15, 1)]
    save(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long").repartition(5), scratch, "embeddings")
    found = vector_codes.code_report(spark, scratch)
    assert sorted(tuple(r)[:5] for r in found.collect()) == plain_codes(rows)


def test_bounds_save_most_measurements_and_codes_restore_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (16, 8, 4))
    picks = rng.integers(0, 16, (3000, 8))
    rows = [(i, (centres[p, range(8)] + rng.normal(0, 0.01, (8, 4))).ravel().tolist(), 1) for i, p in enumerate(picks)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")
    coded, books, scans = vector_codes.learn_codes(table)
    assert scans[0] == 8 * 3000 and scans[-1] < scans[0] / 4
    restored = dict(vector_codes.decode_vectors(coded, books).select("vec_id", "vector").collect())
    for r in coded.limit(50).collect():
        # Whole steps of 1/4096 are rounded down, which moves a component by one step at most.
        gap = np.linalg.norm(np.array(restored[r.vec_id]) - rows[r.vec_id][1])
        assert abs(gap - math.sqrt(r.error) / 4096) < 32 / 4096


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<double>, label int"
    coded, books, scans = vector_codes.learn_codes(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0 and scans == []
    # Vectors of 3 components get zeros; the one of 2 is left out; ids may be null or repeated.
    rows = [(1, [0.5, 0.25, -0.5], None), (None, [0.5, 0.25, 9e9], 1), (4, [0.0, 1.0], 1), (1, [0.5, 0.25, -0.5], None)]
    coded, books, _ = vector_codes.learn_codes(spark.createDataFrame(rows, schema))
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0)]


LETTER_TEXTS = [(1, "Beispiel beispiel BEISPIEL, beispiele! beispeil"), (2, None), (3, ""), (4, "ÄPFELCHEN äpfelchen Äpfelchen größenwahn"),
                (None, "beispiel " * 40 + "beisspiel beisspiel"), (6, "y" * 5000 + " " + "y" * 5000 + " " + "y" * 5001 + " " + "y" * 5001)]


def plain_words(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def plain_groups(counts):
    """Forms and roots from a comparison of all pairs of words."""
    def edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in counts if edit(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_spelling_groups_match_all_pairs(spark, scratch):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdeéß", k=rng.randint(7, 9))) for _ in range(12)]
    texts = LETTER_TEXTS + [(i, " ".join(rng.choices(base, weights=[3**k for k in range(12)], k=400))) for i in range(10, 70)]
    save(documents(spark, texts), scratch, "documents")
    found = sorted((tuple(r) for r in spelling.spelling_report(spark, scratch).collect()))
    expected = plain_groups(plain_words(texts))
    assert found == expected
    assert any(r[1] for r in found)


def test_forms_are_followed_to_the_last_word(spark):
    # Each word is near the next one, which is ten times as frequent.
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    words = spark.createDataFrame([(w, 10**k) for k, w in enumerate(chain)] + [("zzzzzzz", 5)], "word string, n long")
    found = {r.word: (r.form, r.root) for r in spelling.spelling_groups(words).collect()}
    assert found == {w: (chain[k + 1] if k < 5 else None, chain[-1]) for k, w in enumerate(chain)} | {"zzzzzzz": (None, "zzzzzzz")}
    assert spelling.spelling_groups(words.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{"a": 1000, "b": 301, None: 77, "c": 1, "d": 1}, {"a": 5}, {}])
def test_shards_match_the_mixture(spark, scratch, counts):
    rng = random.Random(2)
    rows = [(i, prose(rng, 3) if i % 9 else None, source) for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    rng.shuffle(rows)
    save(documents(spark, rows), scratch, "documents")
    found = sharding.shard_report(spark, scratch).collect()
    texts = dict(r[:2] for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len(t or "") + 8, zlib.crc32((t or "").encode())) for i, t in texts.items())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(24)]
    assert set(slots) <= set(range(24)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mixture = Counter((r.source, r.shard) for r in found)
    for source, n in counts.items():
        assert all(abs(mixture[source, k] - n / 24) <= 2 for k in range(24))
    again = sharding.shard_report(spark, scratch).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in found}


def test_written_shards_hold_all_rows_in_order(spark, scratch):
    rows = [(i, f"text {i}", "web" if i % 3 else None) for i in range(200)] + [(7, "text 7", "web")] * 3 + [(None, None, None)] * 2
    docs = documents(spark, rows)
    sharding.write_shards(docs, f"{scratch}/shards", shards=5)
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter(map(tuple, back.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    sizes = [r["count"] for r in back.groupBy("shard").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    sharding.write_shards(documents(spark, []), f"{scratch}/none")
    assert back.where(F.col("shard") > 4).count() == 0
