"""A hierarchical navigable small-world graph over one shard of unit vectors.

Searches and insertions run for a few hundred vectors at a time, so the work
is in matrix operations and not in a loop per vector.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
BATCH = 512


def _choose(near: np.ndarray, sims: np.ndarray, m: np.ndarray, count: int) -> np.ndarray:
    """The diverse part of each row's candidates, at most ``count``, padded with -1.

    A candidate stays if it is closer to the row's vector than to every
    candidate kept before it, so links also lead out of tight groups.
    """
    order = np.argsort(-sims, axis=1, kind="stable")
    near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
    v = m[near]
    between = v @ v.transpose(0, 2, 1)
    closest = np.full(sims.shape, -2.0, dtype=m.dtype)
    chosen = np.zeros(sims.shape, dtype=bool)
    for j in range(near.shape[1]):
        take = (near[:, j] >= 0) & np.isfinite(sims[:, j]) & (closest[:, j] < sims[:, j]) & (chosen.sum(axis=1) < count)
        chosen[:, j] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, :, j]), closest)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
    return np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(near, first, 1), -1)


class Graph:
    """Links per level and node; level 0 holds every node with twice the degree."""

    def __init__(self, m: np.ndarray, links: np.ndarray | None = None):
        self.m = m.astype(np.float32)
        n = len(m)
        draws = np.random.default_rng(0).random(n)  # fixed, so a rerun task builds the same graph
        self.level = np.minimum(4, (-np.log(np.maximum(draws, 1e-12)) / np.log(DEGREE)).astype(int))
        self.order = np.argsort(-self.level, kind="stable")
        self.top = int(self.level.max(initial=0))
        self.links = np.full((self.top + 1, n, 2 * DEGREE), -1, dtype=np.int32) if links is None else links

    def _beam(self, q: np.ndarray, start: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one level, keeping the ``width`` best nodes of each query."""
        near = np.concatenate([start, np.full((len(q), max(0, width - start.shape[1])), -1, dtype=np.int64)], axis=1)[:, :width]
        sims = np.where(near >= 0, np.einsum("ijk,ik->ij", self.m[near], q), -np.inf)
        done = near < 0
        active = np.arange(len(q))
        while len(active):
            open_sims = np.where(done[active], -np.inf, sims[active])
            best = open_sims.argmax(axis=1)
            going = np.isfinite(open_sims[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            step = self.links[level, near[active, best]].astype(np.int64)
            fresh = (step >= 0) & ~(step[:, :, None] == near[active][:, None, :]).any(axis=2)
            got = np.where(fresh, np.einsum("ijk,ik->ij", self.m[step], q[active]), -np.inf)
            all_near = np.concatenate([near[active], np.where(fresh, step, -1)], axis=1)
            all_sims = np.concatenate([sims[active], got], axis=1)
            all_done = np.concatenate([done[active], ~fresh], axis=1)
            keep = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, keep, 1)
            sims[active] = np.take_along_axis(all_sims, keep, 1)
            done[active] = np.take_along_axis(all_done, keep, 1)
        return near, sims

    def search(self, q: np.ndarray, width: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nodes near each query (-1 where fewer) and their cosines."""
        q = q.astype(np.float32)
        start = np.full((len(q), 1), self.order[0], dtype=np.int64)
        for level in range(self.top, down_to, -1):
            near, sims = self._beam(q, start, level, 4)
            start = near
        return self._beam(q, start, down_to, width)

    def build(self, width: int) -> Graph:
        """Insert every node, highest levels first, in batches that at most double the graph."""
        at = 1
        while at < len(self.m):
            batch = self.order[at : at + min(at, BATCH)]
            together = self.m[batch] @ self.m[batch].T
            np.fill_diagonal(together, -np.inf)
            for level in range(self.top, -1, -1):
                here = self.level[batch] >= level
                new = batch[here]
                if not len(new):
                    continue
                near, sims = self.search(self.m[new], width, level)
                peers = np.where(here[None, :], together[here], -np.inf)
                some = np.argsort(-peers, axis=1)[:, :DEGREE]
                near = np.concatenate([near, batch[some]], axis=1)
                sims = np.concatenate([sims, np.take_along_axis(peers, some, 1)], axis=1)
                chosen = _choose(near, sims, self.m, DEGREE)
                self.links[level, new, :DEGREE] = chosen
                self._link_back(level, new, chosen)
            at += len(batch)
        return self

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        """Add the reverse links; nodes with too many keep the diverse ones."""
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        while len(target):  # a node that many new ones chose takes them a few at a time
            now = nth < DEGREE
            nodes, row = np.unique(target[now], return_inverse=True)
            extra = np.full((len(nodes), DEGREE), -1, dtype=np.int64)
            extra[row, nth[now]] = source[now]
            near = np.concatenate([self.links[level, nodes].astype(np.int64), extra], axis=1)
            sims = np.where(near >= 0, np.einsum("ijk,ik->ij", self.m[near], self.m[nodes]), -np.inf)
            self.links[level, nodes] = _choose(near, sims, self.m, 2 * DEGREE)
            source, target, nth = source[~now], target[~now], nth[~now] - DEGREE
