"""Exact duplicates, token packing and toxicity on small tables."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm import exact_dedup, packing, toxicity
from obsflow.llm.tokens import ByteBpe
from obsflow.session import new_work_dir
from tests.llm.docs import documents, prose

ROWS = [(5, "a b"), (3, "a\t\n b"), (9, "a b "), (4, "a  b "), (7, None), (6, ""), (8, " "), (2, "A b"), (3, "a\t\n b"), (None, "a b"),
        (None, "only without id"), (10, "x y"), (11, "x y"), (12, "w " * 60000), (13, "w\n" * 60000)]


def plain_groups(rows):
    """Smallest id and size of every row's group of equal texts."""
    groups = defaultdict(list)
    normal = lambda t: "".join(" " if a in " \t\n\x0b\x0c\r" else a for i, a in enumerate(t or "")
                               if a not in " \t\n\x0b\x0c\r" or i == 0 or t[i - 1] not in " \t\n\x0b\x0c\r")
    for i, t in rows:
        groups[normal(t)].append(i)
    first = lambda ids: min((i for i in ids if i is not None), default=None)
    return Counter((i, first(groups[normal(t)]), len(groups[normal(t)])) for i, t in rows)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_duplicate_groups_match_plain_grouping(spark, digest):
    # The second digest makes different texts collide, which the full bytes must sort out.
    found = exact_dedup.duplicate_groups(documents(spark, ROWS), digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == plain_groups(ROWS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_texts_without_a_copy_are_not_shuffled_for_the_comparison(spark, scratch):
    documents(spark, [*ROWS, *((i, f"only once {i}") for i in range(100, 200))]).write.parquet(f"{scratch}/docs")
    found = exact_dedup.contents(spark.read.parquet(f"{scratch}/docs"), lambda text: F.substring(text, 1, 3))
    found.groupBy("digest").agg(F.count("*").alias("group_size")).write.parquet(f"{scratch}/sizes")
    mixed = exact_dedup.mixed_digests(found, spark.read.parquet(f"{scratch}/sizes"))
    with exact_dedup.settings(spark, exact_dedup.FILTER_CONF):
        lines = mixed._jdf.queryExecution().optimizedPlan().toString().splitlines()
        digests = sorted(r.digest for r in mixed.collect())
    # The plan is listed from the result down to the files: the filter comes before the texts are grouped.
    grouped = max(i for i, line in enumerate(lines) if "Aggregate [digest" in line and "content" in line)
    assert any("might_contain" in line for line in lines[grouped:])
    assert digests == ["a b", "onl"]  # "a b" and "a b "; the texts that begin with "onl"


def test_settings_hold_inside_the_block_only(spark):
    before = {key: spark.conf.get(key, None) for key in exact_dedup.FILTER_CONF}
    with pytest.raises(ZeroDivisionError), exact_dedup.settings(spark, exact_dedup.FILTER_CONF):
        assert {key: spark.conf.get(key) for key in exact_dedup.FILTER_CONF} == exact_dedup.FILTER_CONF
        1 / 0
    assert {key: spark.conf.get(key, None) for key in exact_dedup.FILTER_CONF} == before


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ROWS)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [3, 4, 6, 8, 2, None, 10, 11, 12]))
    assert exact_dedup.without_copies(documents(spark, [])).count() == 0


def test_later_arrivals_meet_earlier_ones(spark, scratch):
    state = new_work_dir(spark, "test-state")
    arrive = lambda rows: exact_dedup.contents(documents(spark, rows)).drop("content").write.mode("append").parquet(f"{scratch}/in")
    schema = exact_dedup.contents(documents(spark, [])).drop("content").schema
    for rows in ([(5, "a"), (6, "b")], [(2, "a"), (7, "a")], [(9, "b")]):
        arrive(rows)
        exact_dedup.track_digests(spark.readStream.schema(schema).parquet(f"{scratch}/in"), state)
    found = {(r["first"].doc_id, r.group_size) for r in exact_dedup.tracked_digests(spark, state).collect()}
    assert found == {(2, 3), (6, 2)}


def test_token_ids_are_those_of_the_tokenizer():
    rng = random.Random(6)
    texts = ["", " ", "  ", "   ", "a", " a", "  a", "a ", "a  ", "a\n b", "a\n \nb", "a \nb", "it's, 5.5. é   x", "x<|endoftext|> y",
             "　 a", "a 　b   c", "\x1c \x1d a", "a,. b,", "1. 2, ²."]
    texts += ["".join(rng.choices("ab .,\n\t' é1", k=rng.randint(1, 40))) for _ in range(3000)]
    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = [ids for _, part in ByteBpe(folder).encode_batches(pa.array(texts)) for ids in part]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids, repr(text)


def test_cutting_patterns_hold_exactly_the_demand():
    rng = np.random.default_rng(1)
    for sizes in ([1], [256], [3, 100, 129, 256], sorted(rng.choice(np.arange(1, 257), 60, replace=False).tolist())):
        demand = rng.integers(1, 400, len(sizes))
        plan = packing.cutting_patterns(np.array(sizes), demand, 256)
        assert sum(p * n for p, n in plan).tolist() == demand.tolist()
        assert all(p @ np.array(sizes) <= 256 for p, _ in plan)
    assert packing.cutting_patterns(np.array([], int), np.array([], int), 256) == []


def test_packing_places_every_id_once(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([0, 1, 20, 200, 900, 3000])) for _ in range(150)]
    rows = list(enumerate([*texts, None, ""])) + [(0, texts[0]), (None, "no id")]
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for i, t in rows:
        ids = [*slow.encode(t or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 2048):
            part = ids[at:at + 2048]
            expected[i, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids)] += 1
    found = packing.pack_layout(documents(spark, rows)).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(parts[-1]), 0)], strict=True))
        assert parts[0][0] == 0 and sum(parts[-1]) <= 2048
    tokens = sum(r.length for r in found)
    assert len(sequences) <= tokens / 2048 * 1.03 + 2
    assert packing.pack_layout(documents(spark, [])).count() == 0


def test_toxicity_finds_held_out_documents(spark):
    # Invented insults for the test.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, rng.randint(20, 120)).split()
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zwurk", "zwurking", "plonkhead", "Plonkish"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic), None))
    rows += [(2000, None), (2001, ""), (2002, "x " * 100000), (None, "zwurk plonkhead zwurk"), rows[0]]
    table = spark.createDataFrame([*labels, (2000, None, None), labels[0]], "doc_id long, toxic int, label double")
    docs = documents(spark, rows)
    model = toxicity.toxicity_model(docs, table)
    # Beginnings that the forms of an insult share, wherever in a text it stands.
    assert [w for w in model.lexicon if w[:2] in ("pl", "zw")] == ["plon", "zwur"]
    scored = model.score(docs).select("row.doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    hidden = {i for i, *_ in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored if r.doc_id in hidden]
    assert np.mean(right) > 0.97
    kept = toxicity.without_toxic(docs, table)
    assert kept.columns == docs.columns
    assert not {r.doc_id for r in kept.collect()} >= {None}


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = documents(spark, [(1, "a"), (3, None)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_model(docs, none).score(docs).collect()] == [0.0, 0.0]
    assert toxicity.without_toxic(documents(spark, []), none).count() == 0
