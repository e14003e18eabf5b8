"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
LEVEL_SHARE = 16  # each level holds one in so many of the nodes below it
BATCH = 512


class SmallWorldGraph:
    """Levels of linked nodes; a search enters at the sparse top and descends to the level that holds all.

    Levels are built from the top down, so each is entered through the finished
    one above it. Nodes join in batches: a batch searches the graph so far and
    its own members, keeps diverse neighbours, and is linked back from them.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.levels = levels or []
        if levels is None:
            sizes = [len(vectors)]
            while sizes[-1] > LEVEL_SHARE * 4:
                sizes.append(sizes[-1] // LEVEL_SHARE)
            for depth, size in enumerate(reversed(sizes)):
                self._add_level(size, sizes[-depth] if depth else 0, NEIGHBOURS * (1 + (size == len(vectors))))

    def _add_level(self, size: int, above: int, width: int) -> None:
        links = np.full((size, width), -1, dtype=np.int32)
        bounds = [0, max(min(size, BATCH), above), *range(max(min(size, BATCH), above) + BATCH, size, BATCH), size]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if start == end:
                continue
            new, sims = np.arange(start, end), self.vectors[start:end] @ self.vectors[start:end].T
            np.fill_diagonal(sims, -2)
            near = np.argsort(-sims, axis=1)[:, :width]
            ids, sims = new[near], np.take_along_axis(sims, near, axis=1)
            if start:
                found, alike = self._descend(self.vectors[start:end], 2 * width, self.levels, links)
                ids, sims = np.hstack((found, ids)), np.hstack((alike, sims))
            links[start:end] = chosen = self._diverse(ids, sims, width)
            self._link_back(links, new, chosen)
        # In a dense cluster some nodes are dropped by all their neighbours; the nearest free node takes each back.
        links = np.hstack((links, np.full((size, 1), -1, dtype=np.int32)))
        lost = np.setdiff1d(np.arange(size), links)
        free = np.setdiff1d(np.arange(size), lost)
        for node in lost[:len(free)]:
            host = int((self.vectors[free] @ self.vectors[node]).argmax())
            links[free[host], -1] = node
            free = np.delete(free, host)
        self.levels.append(links)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Offer each new node to its neighbours, which keep the most useful links."""
        width = links.shape[1]
        source, target = np.repeat(new, width), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target, sims = source[order], target[order], sims[order]
        nodes, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offered = np.full((len(nodes), width), -1, dtype=np.int64)
        near = rank < width
        offered[np.searchsorted(nodes, target[near]), rank[near]] = source[near]
        for i in range(0, len(nodes), BATCH):
            rows = nodes[i:i + BATCH]
            offers = offered[i:i + BATCH]
            offers[(offers[:, :, None] == links[rows][:, None, :]).any(axis=2)] = -1
            ids = np.hstack((links[rows], offers))
            alike = np.einsum("rkd,rd->rk", self.vectors[ids], self.vectors[rows])
            links[rows] = self._diverse(ids, np.where(ids < 0, -2, alike), width)

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, width: int) -> np.ndarray:
        """The nearest candidates, preferring those that no nearer chosen one stands before."""
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        between = self.vectors[ids] @ self.vectors[ids].transpose(0, 2, 1)
        kept = np.zeros(ids.shape, dtype=bool)
        for j in range(ids.shape[1]):
            kept[:, j] = ~(kept & (between[:, j] > sims[:, j, None])).any(axis=1)
        best = np.argsort(-(sims + 4.0 * (kept & (sims > -2))), axis=1, kind="stable")[:, :width]
        chosen = np.where(np.take_along_axis(sims, best, axis=1) > -2, np.take_along_axis(ids, best, axis=1), -1)
        padding = np.full((len(ids), width - chosen.shape[1]), -1, dtype=chosen.dtype)
        return np.hstack((chosen, padding)).astype(np.int32)

    def _descend(self, queries: np.ndarray, beam: int, above: list[np.ndarray],
                 last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for links in above:
            entries = np.maximum(self._beam(queries, entries, 8, links)[0][:, :4], 0)
        return self._beam(queries, entries, beam, last)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` most similar nodes found for each query, best first, -1 where fewer were found."""
        found = [self._descend(queries[i:i + BATCH], beam, self.levels[:-1], self.levels[-1])
                 for i in range(0, len(queries), BATCH)]
        return np.vstack([ids for ids, _ in found]), np.vstack([sims for _, sims in found])

    def _beam(self, queries: np.ndarray, entries: np.ndarray, beam: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the best nodes not yet expanded until the beam holds no others."""
        n = len(queries)
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(links) + 1), dtype=bool)  # the last column stands for a missing link
        seen[:, -1] = True
        ids = np.full((n, beam), -1, dtype=np.int64)
        sims = np.full((n, beam), -2, dtype=np.float32)
        done = np.ones((n, beam), dtype=bool)

        def take(active: np.ndarray, new: np.ndarray) -> None:
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            alike = np.einsum("rkd,rd->rk", self.vectors[new], queries[active])
            alike[new < 0] = -2
            every = np.hstack((sims[active], alike))
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            ids[active] = np.take_along_axis(np.hstack((ids[active], new)), best, axis=1)
            sims[active] = np.take_along_axis(every, best, axis=1)
            done[active] = np.take_along_axis(np.hstack((done[active], new < 0)), best, axis=1)

        take(rows[:, 0], entries)
        while len(active := np.flatnonzero(~done.all(axis=1))):
            step = np.argsort(done[active], axis=1, kind="stable")[:, :max(2, beam // 16)]
            nodes = np.where(np.take_along_axis(done[active], step, axis=1), -1,
                             np.take_along_axis(ids[active], step, axis=1))
            done[active[:, None], step] = True
            take(active, np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(len(active), -1).astype(np.int64))
        return ids, sims
