"""Hierarchical navigable small-world graphs over unit vectors, searched many queries at a time."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 32
BATCH = 256


def _diverse(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every node of ``own``, up to ``NEIGHBOURS`` of the candidates in its row of ``ids``
    (-1: none): from the closest on, those closer to the node than to any chosen before."""
    near = np.where(ids >= 0, np.einsum("nd,ncd->nc", vectors[own], vectors[ids]), -np.inf)
    order = np.argsort(-near, axis=1)
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    among = np.einsum("ncd,nkd->nck", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        covered = (chosen[:, :c] & (among[:, c, :c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = (ids[:, c] >= 0) & ~covered & (chosen.sum(axis=1) < NEIGHBOURS)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :NEIGHBOURS]
    out = np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(ids, first, 1), -1)
    return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)


class SmallWorld:
    """A graph over the rows of ``vectors``; ``links[level]`` has every node's neighbours."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None):
        self.vectors, n = vectors, len(vectors)
        if links is not None:
            self.links = links
            return
        draw = np.random.default_rng(n).random(n)
        level = np.floor(-np.log(1 - draw) / np.log(NEIGHBOURS)).astype(int)
        level[0] = level.max()  # searches enter at the first node
        self.links = np.full((level[0] + 1, n, NEIGHBOURS), -1, np.int32)
        for at in range(0, n, BATCH):
            self._insert(np.arange(at, min(at + BATCH, n)), level)

    def _insert(self, batch: np.ndarray, level: np.ndarray) -> None:
        start = np.zeros(len(batch), int)
        alike = self.vectors[batch] @ self.vectors[batch].T
        for at in range(len(self.links) - 1, -1, -1):
            ids, _ = self._walk(at, self.vectors[batch], start, BUILD_BEAM)
            start, on = ids[:, 0], np.flatnonzero(level[batch] >= at)
            # Nodes of one batch cannot find each other in the graph yet, so compare them directly.
            close = np.argsort(-alike[np.ix_(on, on)], axis=1)[:, :NEIGHBOURS + 1]
            found = np.concatenate([ids[on], batch[on][close]], axis=1)
            found = np.sort(np.where(found == batch[on][:, None], -1, found), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            self.links[at, batch[on]] = _diverse(self.vectors, batch[on], found)
            self._link_back(at, batch[on])

    def _link_back(self, at: int, new: np.ndarray) -> None:
        source, target = np.repeat(new, NEIGHBOURS), self.links[at, new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, int(count.max(initial=0)), NEIGHBOURS):  # a popular node takes several turns
            more = np.flatnonzero(count > low)
            column = low + np.arange(NEIGHBOURS)
            index = first[more][:, None] + column
            extra = np.where(column < count[more][:, None], source[np.minimum(index, len(source) - 1)], -1)
            both = np.sort(np.concatenate([self.links[at, nodes[more]], extra], axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            self.links[at, nodes[more]] = _diverse(self.vectors, nodes[more], both)

    def _walk(self, level: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The closest nodes found from ``start`` and their cosines, closest first: each step
        visits the neighbours of every query's best node not yet visited from."""
        n, rows = len(queries), np.arange(len(queries))
        ids, near = np.full((n, beam), -1), np.full((n, beam), -np.inf)
        ids[:, 0], near[:, 0] = start, np.einsum("nd,nd->n", queries, self.vectors[start])
        done, seen = np.zeros((n, beam), bool), np.zeros((n, len(self.vectors) + 1), bool)
        seen[rows, start] = True
        while True:
            open_near = np.where(done | (ids < 0), -np.inf, near)
            best = open_near.argmax(axis=1)
            live = np.flatnonzero(open_near[rows, best] > -np.inf)
            if not len(live):
                return ids, near
            done[live, best[live]] = True
            around = self.links[level, ids[live, best[live]]]
            fresh = (around >= 0) & ~seen[live[:, None], around]
            seen[live[:, None], around] = True
            cosine = np.where(fresh, np.einsum("nd,nkd->nk", queries[live], self.vectors[around]), -np.inf)
            all_near = np.concatenate([near[live], cosine], axis=1)
            order = np.argsort(-all_near, axis=1)[:, :beam]
            near[live] = np.take_along_axis(all_near, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], np.where(fresh, around, -1)], axis=1), order, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], np.zeros(around.shape, bool)], axis=1), order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` closest nodes of every query (-1: fewer) and their cosines."""
        start = np.zeros(len(queries), int)
        for level in range(len(self.links) - 1, 0, -1):
            start = self._walk(level, queries, start, 4)[0][:, 0]
        return self._walk(0, queries, start, beam)
