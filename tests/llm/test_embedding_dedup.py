"""Embedding near duplicates against comparison of all pairs."""

import numpy as np
import pytest

from obsflow.llm import embedding_dedup
from obsflow.llm.hnsw import SmallWorld
from tests.llm.test_graph_joins import components_of


def clustered(rng, n, dims=16):
    """Random directions, half of them with close companions."""
    base = rng.normal(size=(n, dims))
    near = np.repeat(base[:n // 8], 4, axis=0) + rng.normal(size=(n // 8 * 4, dims)) * rng.choice([0.02, 0.05], (n // 8 * 4, 1))
    return np.concatenate([base[:n - len(near)], near])


def test_graph_finds_the_closest_vectors():
    vectors = clustered(np.random.default_rng(1), 3000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _ = SmallWorld(vectors).search(vectors, 32)
    best = np.argsort(-(vectors @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), best.tolist(), strict=True)]) > 0.9
    linked = embedding_dedup.find_links(SmallWorld(vectors), vectors, 0.98)
    truth = vectors @ vectors.T >= 0.98
    assert not (linked & ~truth).any() and (linked & truth).sum() >= 0.99 * truth.sum()


def test_rare_links_between_large_shards_are_found():
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(20, 64))
    shards = topics[rng.integers(0, 20, (3, 3000))] + rng.normal(size=(3, 3000, 64)) * 0.25
    shards /= np.linalg.norm(shards, axis=2, keepdims=True)
    audited = np.linspace(0, 2999, embedding_dedup.AUDITED).astype(int)
    rare = np.setdiff1d(np.arange(7, 3000, 20), audited)  # no audited query has a link
    graph, missed, links = SmallWorld(shards[0]), 0, 0
    for other in shards[1:]:
        other[rare] = shards[0, rng.choice(3000, len(rare), False)] + rng.normal(size=(len(rare), 64)) * 0.01
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        truth = other @ shards[0].T >= 0.98
        found = embedding_dedup.find_links(graph, other, 0.98)
        assert not truth[audited].any() and not (found & ~truth).any()
        missed, links = missed + (truth & ~found).sum(), links + truth.sum()
    assert links > 250 and missed <= 0.01 * links


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_groups_match_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", shard_rows)
    vectors = [v.tolist() for v in clustered(np.random.default_rng(2), 300).astype(np.float32)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, vectors[4], 0) for i in range(50)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, vectors[4], None),
             (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [float("inf")] + [1.0] * 15, 0), (2008, [x * 2 for x in vectors[4]], 0)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, node string, copies int")
    good = [r for r in rows if r[0] < 2000 or r[0] == 2008]
    unit = np.array([r[1] for r in good], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in good]
    part = components_of([r[0] for r in rows], [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near), strict=True)])
    count = dict(zip(ids, near.sum(axis=1).tolist(), strict=True))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(table).collect()}
    assert found == {i: (count.get(i, 0), part[i], part[i] == i) for i, *_ in rows}


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.embedding_groups(table).count() == 0
