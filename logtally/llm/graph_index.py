"""A hierarchical navigable small-world graph over the vectors of one shard.

Vectors are put in random order; level 0 holds all of them and each level above
the first sixteenth of the one below.  A level's links are one flat array with a row of
neighbour positions per vector (-1: none).  Inserting and searching take many
vectors at a time, so that each step is one numpy call for all of them.
"""

from __future__ import annotations

import numpy as np

LINKS = 12  # links that a new vector gets; twice as many are kept
BREADTH = 64  # candidates kept while looking for the neighbours of a new vector
LEVEL_RATIO = 16
TOP = 128  # a level of at most so many vectors is searched whole
BATCH = 256


def _diverse(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates up to ``most`` that are closer to the row's vector than to any chosen before, then the nearest others."""
    order = np.argsort(-scores, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    points = vectors[ids]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        nearest = np.where(chosen, between[:, i], -np.inf).max(axis=1)
        chosen[:, i] = np.isfinite(scores[:, i]) & (scores[:, i] > nearest)
    rank = np.where(chosen, 0, 1) + np.where(np.isfinite(scores), 0, 2)
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    kept = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(ids, first, 1), -1)
    return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` nearest vectors that each query reaches from its ``start`` positions: (positions, inner products), -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no link
    seen[:, -1] = True
    ids = np.full((n, breadth), -1)
    scores = np.full((n, breadth), -np.inf, np.float32)
    open_ = np.zeros((n, breadth), bool)
    fresh = start
    while True:
        known = seen[rows[:, None], fresh]
        seen[rows[:, None], fresh] = True
        found = np.where(known, -np.inf, (vectors[fresh] @ queries[rows][:, :, None])[:, :, 0]) if n else scores
        all_scores = np.concatenate([scores, found.astype(np.float32)], axis=1)
        best = np.argpartition(-all_scores, breadth - 1, axis=1)[:, :breadth]
        ids = np.take_along_axis(np.concatenate([ids, fresh], axis=1), best, 1)
        scores = np.take_along_axis(all_scores, best, 1)
        open_ = np.take_along_axis(np.concatenate([open_, ~known], axis=1), best, 1) & np.isfinite(scores)
        if not open_.any():
            break
        nearest = np.where(open_, scores, -np.inf).argmax(axis=1)
        going = open_[rows, nearest]
        open_[rows, nearest] = False
        fresh = np.where(going[:, None], links[ids[rows, nearest]], -1)
    return np.where(np.isfinite(scores), ids, -1), scores


def _descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, breadth: int) -> np.ndarray:
    """Where to start below ``levels`` (the highest first), which all hold the first vectors of the order; without any, at all of the up to TOP vectors."""
    if not levels:
        return np.tile(np.arange(len(vectors)), (len(queries), 1))
    start = np.argsort(-(queries @ vectors[: len(levels[0])].T), axis=1)[:, :4]
    for links in levels[1:]:
        ids, scores = _beam(vectors, links, queries, start, breadth)
        start = np.take_along_axis(ids, np.argsort(-scores, axis=1)[:, :4], 1)
    return start


def _build_level(vectors: np.ndarray, size: int, above: list[np.ndarray]) -> np.ndarray:
    links = np.full((size, 2 * LINKS), -1)
    at = 0
    while at < size:
        end = min(size, at + (TOP if at == 0 else min(BATCH, max(32, at // 4))))
        new = vectors[at:end]
        mutual = new @ new.T
        np.fill_diagonal(mutual, -np.inf)
        near = np.argsort(-mutual, axis=1)[:, :LINKS]
        ids, scores = near + at, np.take_along_axis(mutual, near, 1)
        if at:
            start = np.minimum(_descend(vectors, above, new, 8), at - 1)
            reached, values = _beam(vectors, links[:at], new, start, BREADTH)
            ids, scores = np.concatenate([ids, reached], axis=1), np.concatenate([scores, values], axis=1)
        chosen = _diverse(vectors, ids, scores, LINKS)
        links[at:end, :LINKS] = chosen
        # Links back, where a vector with too many keeps a diverse choice of the nearest.
        source, target = np.repeat(np.arange(at, end), LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, counts = np.unique(target, return_index=True, return_counts=True)
        for some in np.split(np.arange(len(owners)), range(BATCH, len(owners), BATCH)):
            back = np.full((len(some), int(counts[some].max(initial=0))), -1)
            row = np.repeat(np.arange(len(some)), counts[some])
            back[row, np.arange(len(row)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])] = source[first[some[0]] : first[some[-1]] + counts[some[-1]]] if len(some) else 0
            back[(back[:, :, None] == links[owners[some]][:, None, :]).any(axis=2)] = -1
            both = np.concatenate([links[owners[some]], back], axis=1)
            values = np.where(both >= 0, (vectors[both] @ vectors[owners[some]][:, :, None])[:, :, 0], -np.inf)
            links[owners[some]] = _diverse(vectors, both, values, 2 * LINKS)
        at = end
    return links


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The levels of a graph over vectors in random order, the highest first; all vectors should have one length."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP:
        sizes.append(sizes[-1] // LEVEL_RATIO)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        levels.append(_build_level(vectors, size, levels).astype(np.int32))
    return levels


def search(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of up to ``breadth`` vectors near each query, the nearest first; -1 where fewer."""
    found = [(np.zeros((0, breadth), int), np.zeros((0, breadth), np.float32))]
    for at in range(0, len(queries), BATCH):
        some = queries[at : at + BATCH]
        ids, scores = _beam(vectors, levels[-1], some, _descend(vectors, levels[:-1], some, 8), breadth)
        order = np.argsort(-scores, axis=1, kind="stable")
        found.append((np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)))
    return tuple(np.concatenate(parts) for parts in zip(*found))
