"""The E8 lattice: nearest points and neighbours of many vectors at once."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest integer vectors with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row of eight numbers: all integers or all halves, even sum."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead to a point's neighbours."""
    out = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            out.append(v)
    out += [np.array(s) / 2 for s in product((1, -1), repeat=8) if sum(s) % 4 == 0]
    return np.array(out)


NEIGHBOURS = _shortest()


def cells(x: np.ndarray, probes: int) -> np.ndarray:
    """Per row its nearest point and the ``probes`` neighbours of it that are closest to the row,
    as (rows, 1 + probes, 8)."""
    home = nearest_points(x)
    toward = (x - home) @ NEIGHBOURS.T
    best = np.argsort(-toward, axis=1, kind="stable")[:, :probes]
    return np.concatenate((home[:, None], home[:, None] + NEIGHBOURS[best]), axis=1)
