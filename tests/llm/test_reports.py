"""The reports over whole tables, and the pipeline, column by column on small tables.

Ids lie above 2^53, where a double no longer holds every integer, and stand next to null ids.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from obsflow.llm import embedding_dedup, exact_dedup, licences, packing, repeats, simhash, toxicity, url_rules
from tests.llm.docs import documents, prose
from tests.llm.test_dedup_and_packing import plain_groups
from tests.llm.test_graph_joins import URLS, components_of, plain_fingerprint, plain_verdict
from tests.llm.test_repeats import plain_removal

BIG = 2**53 + 1
RNG = random.Random(12)
PASSAGE = prose(RNG, 40)
# Made-up credentials and insults for the test.
ROWS = [(BIG + 2 * i, f"{prose(RNG, 30)}{' zwurk plonkhead zwurk' if i % 5 == 0 else ''}", RNG.choice(["a", "b", None])) for i in range(200)]
ROWS += [(BIG + 1000, f"token = 'abcdefgh1234' {'0a' * 20} {PASSAGE}", "a"), (BIG + 1002, f"{PASSAGE}\nLicensed under CC BY-NC 4.0.", "a"),
         (BIG + 1004, PASSAGE, "b"), (BIG + 1006, PASSAGE + "\n", "c"), (None, PASSAGE + " x", None), (BIG + 1008, None, "a"), (BIG + 1010, "", "b")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, ROWS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("zwurk" in r[1]), 1) for r in ROWS[:200]]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    pages = [(None if i == 3 else BIG + 2 * i, u, "") for i, u in enumerate(URLS)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1).write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(autouse=True)
def one_partition(spark):
    """Rows with and without id meet in one batch."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows_of(df, columns):
    assert df.columns[:len(columns.split())] == columns.split()
    return Counter(tuple(r)[:len(columns.split())] for r in df.collect())


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_toxicity(spark, root):
    found = rows_of(toxicity.toxicity_report(spark, root), "doc_id held_out score predicted")
    assert Counter(r[:2] for r in found.elements()) == Counter((i, i is not None and zlib.crc32(str(i).encode()) % 4 == 2) for i, *_ in ROWS)
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, _, score, predicted in found)
    toxic = {i for i, t, _ in ROWS if "zwurk" in (t or "")}
    assert np.mean([(i in toxic) == bool(p) for i, held, _, p in found if held]) > 0.9


def test_page_verdicts(spark, root):
    found = rows_of(url_rules.page_verdicts(spark, root), "page_id host path rule verdict")
    assert found == Counter((None if i == 3 else BIG + 2 * i, *plain_verdict(u, url_rules.CRAWL_RULES)) for i, u in enumerate(URLS))
    assert {"allow", "block"} == {r[4] for r in found}


def test_licences(spark, root):
    found = {r.doc_id: r.licences for r in licences.licence_report(spark, root).collect()}
    assert found == {i: ["CC-BY-NC-4.0"] if "CC BY-NC" in (t or "") else [] for i, t, _ in ROWS}


def test_exact_copies(spark, root):
    found = rows_of(exact_dedup.duplicate_report(spark, root), "doc_id keep_id group_size kept text_sha256")
    digest = {i: sha(re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, _ in ROWS}
    groups = plain_groups([r[:2] for r in ROWS])
    assert found == Counter((i, keep, n, i == keep, digest[i]) for i, keep, n in groups.elements())


def test_embedding_groups(spark, scratch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.02])
    rows = [(BIG + 2 * i, v.tolist(), i % 2 if i % 7 else None) for i, v in enumerate(vectors)] + [(BIG + 999, None, 1), (BIG + 1001, [0.0] * 16, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1).write.parquet(f"{scratch}/embeddings.parquet")
    unit = [None if v is None or not any(v) else np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a != b and rows[a][2] is not None and rows[a][2] == rows[b][2]
             and unit[a] is not None and unit[b] is not None and unit[a] @ unit[b] >= 0.98]
    part, count = components_of(range(len(rows)), links), Counter(a for a, _ in links)
    assert links
    found = rows_of(embedding_dedup.embedding_report(spark, scratch), "vec_id n_links component_id kept")
    assert found == Counter((rows[i][0], count[i], rows[part[i]][0], part[i] == i) for i in range(len(rows)))


def test_packing(spark, root):
    found = packing.packing_report(spark, root).collect()
    assert packing.packing_report(spark, root).columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    tokens = defaultdict(int)
    for r in found:
        tokens[r.doc_id, r.doc_tokens] += r.length
    assert {i for i, _ in tokens} == {i for i, *_ in ROWS} and all(n == total for (_, n), total in tokens.items())
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_simhash(spark, root):
    prints = {(i, t): plain_fingerprint(t) for i, t, _ in ROWS}
    values = sorted(set(prints.values()))
    part = components_of(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4])
    smallest = {}
    for (i, _), f in prints.items():
        if i is not None:
            smallest[part[f]] = min(i, smallest.get(part[f], i))
    found = rows_of(simhash.simhash_report(spark, root), "doc_id fingerprint component_id")
    assert found == Counter((i, f"{f:016x}", smallest.get(part[f])) for (i, _), f in prints.items())


def test_repeated_passages(spark, root):
    kept = plain_removal([r[:2] for r in ROWS])
    found = rows_of(repeats.repeat_report(spark, root), "doc_id n_bytes n_removed n_spans kept_sha256")
    size = lambda t: len((t or "").encode())
    assert Counter((r[0], r[1], r[2], r[4]) for r in found.elements()) == Counter(
        (i, size(t), size(t) - len(kept[i, t]), sha(kept[i, t])) for i, t, _ in ROWS)
    assert all((r[2] > 0) == (r[3] > 0) for r in found) and any(r[3] for r in found)


def test_pipeline(spark, root):
    packed = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in packed}
    clean = {i for i, t, _ in ROWS if t and "zwurk" not in t}
    # Toxic documents go, and of the two texts that are only the passage one stays.
    assert not any("zwurk" in (t or "") for i, t, _ in ROWS if i in kept)
    assert len(kept & {BIG + 1004, BIG + 1006}) <= 1
    assert len(kept) > 0.5 * len(clean)


def test_pipeline_without_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
