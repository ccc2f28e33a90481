"""Near duplicates among embeddings, found through small-world graphs.

Vectors are compared within their label.  Each label is dealt into shards of bounded size, and
every shard gets its own graph.  The vectors of every shard are looked up in every shard of
their label, so that two shards are searched both ways.  Beams are widened until an audit against
direct comparison finds nearly all of the nearest neighbours, whether these are linked or not.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table, stored
from obsflow.llm.components import connected_components, unite
from obsflow.llm.hnsw import SmallWorld

SHARD_ROWS = 8192
BEAM = 32
RECALL = 0.99
AUDITED = 64
NEAREST = 10
# Comparing a query with this many vectors takes no longer than one more place in its beam.
DIRECT = 64
QUERIES_AT_ONCE = 512


def find_links(graph: SmallWorld, queries: np.ndarray, least: float) -> np.ndarray:
    """Which nodes have a cosine of ``least`` or more with which query, as a boolean matrix.

    The audit compares some queries with all nodes; until the graph finds nearly all of their
    nearest neighbours, the beam is widened for every query.  A query whose whole beam is linked
    may have more links and gets a wider beam.  Once a beam would take longer than comparing with
    the whole shard, direct comparison replaces it.
    """
    n, beam = len(graph.vectors), BEAM
    audited = queries[np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))]
    count = min(NEAREST, n)
    # Cosines of equal vectors may differ in the last digits.
    farthest = np.partition(audited @ graph.vectors.T, n - count, axis=1)[:, n - count, None] - 1e-9
    while beam * DIRECT <= n and (graph.search(audited, beam)[1][:, :count] >= farthest).mean() < RECALL:
        beam *= 2
    linked = np.zeros((len(queries), n), bool)
    todo = np.arange(len(queries))
    while len(todo):
        wider = []
        for at in range(0, len(todo), QUERIES_AT_ONCE):
            part = todo[at:at + QUERIES_AT_ONCE]
            if beam * DIRECT > n:
                linked[part] = queries[part] @ graph.vectors.T >= least
                continue
            ids, near = graph.search(queries[part], beam)
            row, column = np.nonzero(near >= least)
            linked[part[row], ids[row, column]] = True
            wider.append(part[near[:, -1] >= least])
        todo, beam = np.concatenate([*wider, np.empty(0, int)]).astype(int), beam * 2
    return linked


def _build(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # very large or small numbers would overflow when squared
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = SmallWorld(vectors).links
    return pd.DataFrame({
        "label": group["label"].iloc[:1], "dims": group["dims"].iloc[:1], "shard": group["shard"].iloc[:1],
        "nodes": [group["node"].to_numpy(np.int64).tobytes()], "copies": [group["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "links": [links.tobytes()]})


def _search(least: float):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for unit in group.itertuples():
            read = lambda data, kind: np.frombuffer(data, kind)
            nodes, copies = read(unit.nodes, np.int64), read(unit.copies, np.int64)
            vectors = read(unit.vectors, np.float64).reshape(len(nodes), -1)
            graph = SmallWorld(vectors, read(unit.links, np.int32).reshape(-1, len(nodes), 16))
            same = unit.shard == unit.other
            others, other_copies = (nodes, copies) if same else (read(unit.other_nodes, np.int64), read(unit.other_copies, np.int64))
            other_vectors = vectors if same else read(unit.other_vectors, np.float64).reshape(len(others), -1)
            linked = find_links(graph, other_vectors, least)
            if not same:
                other_graph = SmallWorld(other_vectors, read(unit.other_links, np.int32).reshape(-1, len(others), 16))
                linked |= find_links(other_graph, vectors, least).T
            else:
                linked |= linked.T
                np.fill_diagonal(linked, False)
            counts = [(others, linked @ copies)] + ([] if same else [(nodes, other_copies @ linked)])
            # One tree of links per component is enough for the components of the whole table.
            parent = np.arange(len(nodes) + (0 if same else len(others)))
            shift = 0 if same else len(nodes)
            for at in range(0, len(linked), QUERIES_AT_ONCE):
                i, j = np.nonzero(linked[at:at + QUERIES_AT_ONCE])
                parent = unite(parent, i + at + shift, j)
            names = nodes if same else np.concatenate([nodes, others])
            counts = np.concatenate([c for _, c in (counts if same else counts[::-1])])
            kept = counts > 0
            out.append(pd.DataFrame({"node": names[kept], "root": names[parent[kept]], "links": counts[kept]}))
        return pd.concat(out)

    return search


def embedding_groups(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows of one label are linked if the cosine of their embeddings is ``least`` or more.  Rows
    without label or embedding, zero vectors and those with null or non-finite components link
    with nothing; neither do vectors of different lengths.  Equal vectors are one node of the
    graph, which stands for all of them, so large groups of copies are not expanded into pairs.
    """
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = stored(vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "usable", F.coalesce(usable, F.lit(False))), "vectors")
    distinct = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn(
        "node", F.monotonically_increasing_id()).withColumn("dims", F.size("embedding")), "distinct-vectors")
    shards = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))
    graphs = stored(dealt.select("label", "dims", "shard", "node", "copies", "embedding").groupBy("label", "dims", "shard").applyInPandas(
        _build, f"label {dict(rows.dtypes)['label']}, dims int, shard int, nodes binary, copies binary, vectors binary, links binary"), "vector-graphs")
    others = graphs.select("label", "dims", F.col("shard").alias("other"), F.col("nodes").alias("other_nodes"),
                           F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors"), F.col("links").alias("other_links"))
    found = stored(graphs.join(others, ["label", "dims"]).where("shard <= other").groupBy("label", "dims", "shard", "other").applyInPandas(
        _search(least), "node long, root long, links long"), "vector-links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = nodes.join(first, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("usable"))
    joined = rows.join(known, ["label", "embedding", "usable"], "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id",
                         (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return embedding_groups(read_table(spark, root, "embeddings"))
